"""Quality filtering: removes per-host boilerplate lines and rejects short or repetitive documents.

Menus, footers and cookie notices are detected by their document frequency within a host rather
than by their wording. Only line hashes are shuffled to compute the frequencies.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.annotation import DocumentAnnotator, document_key
from kerbflow.llm.text import (
    WHITESPACE,
    bind_once,
    split_lines,
    index_range,
    total,
    text_or_empty,
    remove_lines,
    split_words,
)
from kerbflow.operators.joins import join_skewed
from kerbflow.session import materialize

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_PHRASE_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`assess_quality`.

    A line is boilerplate if it appears in more than ``max_line_documents`` and more than
    ``max_line_share`` of its host's documents, or in more than ``line_ceiling`` of them
    regardless of host size. A document is flagged as ``depleted`` if boilerplate makes up more than
    ``max_removed_share`` of its non-whitespace characters.
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_line_documents: int = 3
    max_line_share: float = 0.01
    max_removed_share: float = 0.5
    line_ceiling: int = 19


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, which are found by sorting n-gram hashes."""

    def hash_ngram(start: Column) -> Column:
        ngram_words = [words[start + n] for n in range(_PHRASE_WORDS)]
        return F.struct(F.xxhash64(*ngram_words).alias("hash"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(ngrams, i - 1)["hash"], F.get(ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(_PHRASE_WORDS))

        return total(F.transform(starts, count_new_words))

    ngrams = F.sort_array(
        F.transform(index_range(F.size(words) - _PHRASE_WORDS + 1), hash_ngram)
    )
    return bind_once(bind_once(ngrams, find_duplicate_starts), count_covered_words)


def text_measures(text: Column) -> Column:
    """Compute the ``MEASURES`` of ``text`` as a struct.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` the words covered by duplicate trigrams.
    """
    non_blank = F.filter(
        split_lines(text), lambda line: F.btrim(line, F.lit(WHITESPACE)) != ""
    )

    def compute_measures(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            bind_once(
                non_blank, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
            ),
            _count_repeated_words(words),
        )
        return F.struct(
            *[value.cast("long").alias(name) for name, value in zip(MEASURES, values)]
        )

    return bind_once(split_words(text), compute_measures)


def _hash_lines(docs: DataFrame, host: Column) -> DataFrame:
    """Hash each non-blank line after normalizing case, whitespace and numbers."""
    stripped_text = F.regexp_replace(
        F.replace(text_or_empty(), F.lit(" ")), r"[\t\x0B\f\r]", ""
    )
    lines = docs.select(
        document_key(host),
        host.alias("host"),
        F.posexplode(split_lines(stripped_text)).alias("line_no", "line"),
    )
    return lines.filter(F.col("line") != "").select(
        "doc",
        "host",
        "line_no",
        F.length("line").alias("chars"),
        F.xxhash64(F.regexp_replace(F.lower("line"), "[0-9]+", "0")).alias("line_hash"),
    )


def _find_boilerplate(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the line numbers and lengths of the boilerplate in each document that has any."""
    doc_count = F.count_distinct("doc.content")
    host_counts = lines.groupBy("host").agg(doc_count.alias("host_documents"))
    line_counts = lines.groupBy("host", "line_hash").agg(doc_count.alias("documents"))
    line_counts = line_counts.filter(
        F.col("documents") > min(rules.max_line_documents, rules.line_ceiling)
    )
    threshold = F.least(
        rules.max_line_share * F.col("host_documents"), F.lit(rules.line_ceiling)
    )
    boilerplate = (
        join_skewed(line_counts, host_counts, ["host"])
        .filter(F.col("documents") > threshold)
        .select("host", "line_hash")
    )
    return (
        join_skewed(
            lines,
            materialize(boilerplate, "boilerplate"),
            ["host", "line_hash"],
            "left_semi",
        )
        .groupBy("doc")
        .agg(F.collect_set(F.struct("line_no", "chars")).alias("lines"))
    )


def _compute_quality_columns(
    docs: DataFrame, host: Column | str, rules: QualityRules
) -> tuple[DocumentAnnotator, dict[str, Column]]:
    host = F.col(host) if isinstance(host, str) else host
    lines = materialize(_hash_lines(docs, host), "host-lines")
    annotator = DocumentAnnotator(docs)
    measures = annotator.compute(text_measures(text_or_empty()))
    removed_lines = annotator.look_up(
        _find_boilerplate(lines, rules), document_key(host)
    )["lines"]
    removed_chars = F.coalesce(total(removed_lines["chars"]), F.lit(0))
    is_repetitive = (
        measures["n_repeat_words"] > rules.max_repeat_share * measures["n_words"]
    )
    base_failed = (measures["n_words"] < rules.min_words) | is_repetitive
    has_excess_boilerplate = (
        removed_chars > rules.max_removed_share * measures["word_chars"]
    )
    return annotator, {name: measures[name] for name in MEASURES} | {
        "base_failed": base_failed,
        "n_removed_lines": F.coalesce(F.array_size(removed_lines), F.lit(0)).cast(
            "long"
        ),
        "depleted": has_excess_boilerplate,
        "kept": ~base_failed & ~has_excess_boilerplate,
        "clean_text": remove_lines(text_or_empty(), removed_lines["line_no"]),
    }


def assess_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the :func:`text_measures` columns, ``clean_text`` and the ``kept`` flag to ``docs``.

    A document is kept unless it is too short or repetitive (``base_failed``) or has too much
    boilerplate (``depleted``). ``n_removed_lines`` counts its boilerplate lines. ``host`` may be
    any column, such as the host part of a URL.

    Duplicate texts and rows count once per host, so a frequently crawled page is not mistaken for
    boilerplate. Null is treated as a separate host. Null and empty texts have all-zero measures
    and fail; long texts are not truncated. A value equal to a threshold passes. Conflicting input
    columns are overwritten, and empty input produces empty output.
    """
    annotator, columns = _compute_quality_columns(docs, host, rules)
    return annotator.finish(**columns)


def filter_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass :func:`assess_quality`, with the cleaned text as ``text``."""
    annotator, columns = _compute_quality_columns(docs, host, rules)
    annotator.keep(columns["kept"])
    return annotator.finish(text=columns["clean_text"])
