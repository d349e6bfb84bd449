"""Detects licences by sentence matching, following German, Manabe and Inoue (2010).

Each text is converted to a sequence of known licence sentence ids, and ordered rules are matched
against that sequence. Line wrapping, comment markers and copyright holder names do not affect the
result, while a missing or added clause does. The scan is a single projection with no shuffle.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.annotation import DocumentAnnotator
from kerbflow.llm.licence_rules import (
    KEYWORDS,
    OPENING_NOTICE,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
)
from kerbflow.llm.text import bind_once, text_or_empty, split_words

NO_TERMS = "none"

_SENTENCE_BREAK = r"[.!?]\s|\n[^\p{L}\p{N}\n]*+\n"
# A "License:" field counts as a grant on any line, not just at the start of a sentence.
_LICENCE_FIELD = r"\n[^\p{L}\p{N}\n]*+license *:(?!\s*v)"
# Sentinel character that never occurs in a normalised sentence.
_MARK = "|"


def _normalise_sentence(sentence: Column) -> Column:
    normalised = F.regexp_replace(
        F.regexp_replace(sentence, "licenc", "licens"), "©", " copyright "
    )
    normalised = F.regexp_replace(
        normalised, _LICENCE_FIELD, " license released under "
    )
    return F.trim(F.regexp_replace(normalised, r"[^\p{L}\p{N}]+", " "))


def _find_match_starts(sentence: Column, pattern: str) -> Column:
    """Return the word indexes at which matches of ``pattern`` start in a normalised sentence."""
    bounded_pattern = rf"\b(?:{pattern})\b"
    words = F.split(F.regexp_replace(sentence, bounded_pattern, f"{_MARK}$0"), " ")
    starts = F.transform(words, lambda word, i: F.when(word.contains(_MARK), i))
    return F.when(sentence.rlike(bounded_pattern), F.array_compact(starts)).otherwise(
        F.array()
    )


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the ids matched in a normalised sentence; missing full stops can yield several."""

    def find_matches(rank: int, sentence_id: str) -> Column:
        pattern_fields = F.lit(rank).alias("rank"), F.lit(sentence_id).alias("name")
        starts = _find_match_starts(sentence, SENTENCE_PATTERNS[sentence_id])
        return F.transform(
            starts, lambda start: F.struct(start.alias("at"), *pattern_fields)
        )

    def dedup_by_position(matches: Column) -> Column:
        return F.filter(
            matches,
            lambda match, i: ~match["at"].eqNullSafe(F.get(matches, i - 1)["at"]),
        )

    matches = F.sort_array(
        F.concat(
            *[find_matches(rank, name) for rank, name in enumerate(SENTENCE_PATTERNS)]
        )
    )
    return bind_once(matches, dedup_by_position)["name"]


def sentence_sequence(text: Column) -> Column:
    """Encode the known sentences of ``text`` in order as `` Identifier:n``, with ``n`` 0-based."""

    def encode_sentence(sentence: Column, sentence_idx: Column) -> Column:
        has_keyword = reduce(or_, [sentence.contains(keyword) for keyword in KEYWORDS])
        sentence_ids = F.when(
            has_keyword, bind_once(_normalise_sentence(sentence), _match_sentence_ids)
        )
        tokens = F.transform(
            sentence_ids, lambda name: F.format_string(" %s:%s", name, sentence_idx)
        )
        return F.array_join(tokens, "")

    return F.array_join(
        F.transform(F.split(F.lower(text), _SENTENCE_BREAK), encode_sentence), ""
    )


def _sequence_pattern(rule: str) -> str:
    return "".join(
        rf"(?: (?:{item.rstrip('?')}):\d++){'?' if item.endswith('?') else ''}"
        for item in rule.split()
    )


def _matches(sequence: Column) -> Column:
    """Return the licence matches. Each rule in turn rewrites its sentences to `` #rule:start``."""
    notice = _sequence_pattern(OPENING_NOTICE)
    copyright_pattern = _sequence_pattern(OPENING_NOTICE.split()[0])
    # Collapse consecutive copyright notices into the first one.
    sequence = F.regexp_replace(
        sequence, f"({notice})(?:{copyright_pattern}*?{notice})++", "$1"
    )
    prefix = rf"(?= \w+:(\d+))(?:{notice})?"
    for rule_idx, (_, _, rule) in enumerate(RULES):
        sequence = F.regexp_replace(
            sequence, prefix + _sequence_pattern(rule), f" #{rule_idx}:$1"
        )
    names, terms, _ = (F.lit(list(column)) for column in zip(*RULES))

    def parse_match(marker: Column) -> Column:
        rule_idx, sentence_idx = (
            F.split(marker, ":")[part].cast("int") for part in (0, 1)
        )
        return F.struct(
            names[rule_idx].alias("licence"),
            terms[rule_idx].alias("terms"),
            sentence_idx.alias("sentence"),
        )

    return F.transform(split_words(sequence, r"(?<=#)\d+:\d+"), parse_match)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Annotate ``docs`` with their sorted ``licences`` and the most restrictive ``terms``.

    As evidence, ``licence_sentences`` lists the known sentences in order, and ``licence_matches``
    lists each ``licence`` with its ``terms`` and the index of its first ``sentence``. A grant that
    matches no rule is ``Unknown``; a bare mention or a negated grant does not match. Null, empty
    and unlicensed texts get empty arrays and the terms ``none``.

    Long texts are not truncated, duplicate rows get the same result, and earlier rules take
    precedence. Conflicting input columns are overwritten, and empty input gives empty output.
    """
    annotator = DocumentAnnotator(docs)
    sequence = annotator.compute(sentence_sequence(text_or_empty()))
    matches = annotator.compute(_matches(sequence))
    matched_terms = F.array_intersect(F.lit(list(reversed(TERMS))), matches["terms"])
    return annotator.finish(
        licences=F.sort_array(F.array_distinct(matches["licence"])),
        terms=F.coalesce(F.get(matched_terms, 0), F.lit(NO_TERMS)),
        licence_sentences=split_words(sequence, r"\w+(?=:)"),
        licence_matches=matches,
    )
