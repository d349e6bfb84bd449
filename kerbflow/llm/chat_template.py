"""Chat template for rendering turns as training text and parsing them back.

Control tokens inside a text are escaped with a backslash after their first character, so ``</s>``
becomes ``<\\/s>``. A token that already has backslashes there gets one more. Nothing else is
changed, and no text can be mistaken for a marker.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

START_TOKEN = "<s>"
# Opening and closing markers for each role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Other roles are rendered by name, with markers before the name, before the text and after it.
_FALLBACK_MARKERS = ("[ROLE]", "[TURN]", "[/TURN]")

_CLOSING_MARKERS = [closer for _, closer in ROLE_MARKERS.values()] + [
    _FALLBACK_MARKERS[-1]
]
_CONTROL_TOKENS = [
    START_TOKEN,
    *_FALLBACK_MARKERS,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
]
_CONTROL_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*+(?:{'|'.join(re.escape(control[1:]) for control in _CONTROL_TOKENS)}))"
)


def escape(text: Column) -> Column:
    """Escape the control tokens in ``text``."""
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_SUFFIX_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_SUFFIX_LOOKAHEAD}", "$1")


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn with its role markers. Neither argument may be null."""
    role_cases = [
        F.when(role == name, F.concat(F.lit(opener), escape(text), F.lit(closer)))
        for name, (opener, closer) in ROLE_MARKERS.items()
    ]
    role_prefix, text_prefix, closer = map(F.lit, _FALLBACK_MARKERS)
    fallback = F.concat(role_prefix, escape(role), text_prefix, escape(text), closer)
    return F.coalesce(*role_cases, fallback)


def _parse_turn(piece: Column) -> Column:
    def strip_prefix(opener: str) -> Column:
        return F.substr(piece, F.lit(len(opener) + 1))

    def make_turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    role_cases = [
        F.when(piece.startswith(opener), make_turn(F.lit(name), strip_prefix(opener)))
        for name, (opener, _) in ROLE_MARKERS.items()
    ]
    parts = F.split(strip_prefix(_FALLBACK_MARKERS[0]), re.escape(_FALLBACK_MARKERS[1]))
    return F.coalesce(*role_cases, make_turn(unescape(parts[0]), parts[1]))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted window into an array of (``role``, ``text``) structs."""
    pieces = F.split(
        F.substr(formatted, F.lit(len(START_TOKEN) + 1)),
        "|".join(map(re.escape, _CLOSING_MARKERS)),
    )
    return F.transform(F.filter(pieces, lambda piece: piece != ""), _parse_turn)
