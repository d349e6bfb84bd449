"""Regexes and validation for standard PII formats, plus format variants for data augmentation."""

import re
from collections.abc import Sequence

import numpy as np

from kerbflow.llm.span_tagger import Span

KINDS = ("email", "ip", "card", "phone")

# Per kind: prefilter characters (every match contains one) and the regex. A match counts only if
# its capture group matched; otherwise it consumes a non-matching run, keeping the search linear.
_PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
    ),
    "ip": ("0123456789", re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")),
    "card": ("0123456789", re.compile(r"[0-9]((?:[ -]?[0-9])+)")),
    "phone": ("+", re.compile(r"\+[0-9]([ ().0-9-]+[0-9])")),
}
_DIGIT_COUNTS = {"card": range(14, 20), "phone": range(10, 16)}


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid(kind: str, value: str, check_digit: bool) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in value.split("."))
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    if kind in _DIGIT_COUNTS and len(_extract_digits(value)) not in _DIGIT_COUNTS[kind]:
        return False
    return kind != "card" or not check_digit or passes_luhn(_extract_digits(value))


def pattern_spans(text: str, check_digit: bool = True) -> list[Span]:
    """Return each kind's leftmost matches that are valid, sorted by start, then ``KINDS`` order.

    If ``check_digit`` is false, card numbers are validated by length only.
    """
    spans = [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern) in _PATTERNS.items()
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if match[1] and _is_valid(kind, match[0], check_digit)
    ]
    return sorted(spans, key=lambda span: span.start)


def _format_variants(kind: str, value: str) -> list[str]:
    if kind == "email":
        return [
            value.replace("@", at) for at in ("[at]", "(at)", " [at] ", " (at) ", " @ ")
        ]
    if kind == "ip":
        return [value.replace(".", "[.]")]
    digits = _extract_digits(value)
    if kind == "card":
        return [separator.join(re.findall(".{1,4}", digits)) for separator in " -"]
    if kind == "phone":
        area = digits[-10:-7]
        exchange = digits[-7:-4]
        line = digits[-4:]
        national = [f"({area}) {exchange}-{line}", f"{area}-{exchange}-{line}"]
        return [*national, f"+{digits}", f"+{digits[:-10]} {area} {exchange} {line}"]
    return [value]


def augment_spans(
    text: str, spans: Sequence[Span], rng: np.random.Generator
) -> tuple[str, list[Span]]:
    """Randomly reformat each span (e.g. ``[at]`` for ``@``) and return the new text and spans."""
    parts = []
    new_spans = []
    read_pos = 0
    write_pos = 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= read_pos:
            variants = _format_variants(kind, text[start:end])
            value = variants[rng.integers(len(variants))]
            write_pos += start - read_pos
            new_spans.append(Span(kind, write_pos, write_pos + len(value)))
            parts += [text[read_pos:start], value]
            read_pos, write_pos = end, write_pos + len(value)
    return "".join([*parts, text[read_pos:]]), new_spans
