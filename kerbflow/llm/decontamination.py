"""Detects benchmark contamination in a corpus and removes the matching spans or documents.

The hashes of the benchmark's word n-grams (windows) are broadcast. Each document window is looked
up during the scan, and hash matches are verified against the text. Only verified hits are shuffled.

Windows are deduplicated before the broadcast, so one shared by many items (such as a common
instruction prefix) matches only once. Each window carries a fingerprint of its set of items, which
is expanded to item ids only once per document.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.annotation import DocumentAnnotator, document_key
from kerbflow.llm.text import (
    bind_once,
    lower_ascii,
    index_range,
    text_or_empty,
    hash128,
    remove_positions,
    word_count,
    split_words,
)
from kerbflow.operators.joins import join_skewed
from kerbflow.session import materialize

# Words are delimited by non-alphanumeric ASCII characters. They are listed individually because
# Java then uses a single lookup table, which is several times faster than a union of ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Documents are scanned in segments of this many windows to bound the row size.
_SEGMENT_SIZE = 256
# Overhead per broadcast table entry, excluding the window text.
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class ContaminationRules:
    """Settings for contamination detection.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    A document is contaminated if matching windows cover at least ``min_hit_percent`` of its words.
    If the benchmark's windows exceed ``max_broadcast_bytes``, they are split into batches of about
    that size, and the corpus is scanned for one batch at a time.
    """

    window_words: int = 13
    min_hit_percent: float = 5
    max_broadcast_bytes: int = 64 * 1024 * 1024


def _normalized_words() -> Column:
    return split_words(lower_ascii(text_or_empty()), _WORD_PATTERN)


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        starts = index_range(F.greatest(F.size(words) - window_words + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.slice(words, start + 1, window_words)
        )

    item_windows = (
        benchmark.select(
            "item_id",
            F.explode(bind_once(_normalized_words(), build_windows)).alias("words"),
        )
        .filter(F.size("words") > 0)
        .select(
            "item_id",
            F.size("words").alias("window_length"),
            F.xxhash64("words").alias("window_hash"),
            F.concat_ws(" ", "words").alias("window"),
        )
    )
    return materialize(item_windows.distinct(), "item-windows")


def _deduplicate_windows(item_windows: DataFrame) -> DataFrame:
    """Return one row per window, with an ``item_set`` fingerprint of the items containing it."""
    high, low = map(F.bit_xor, hash128(F.col("item_id")))
    item_set = F.struct(high.alias("high"), low.alias("low")).alias("item_set")
    windows = item_windows.groupBy("window", "window_length", "window_hash").agg(
        item_set
    )
    return materialize(windows, "windows")


def _match_windows(
    docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the ``doc``, ``start``, ``length`` and ``item_set`` of every match of ``windows``."""
    segment_words = _SEGMENT_SIZE + max(lengths) - 1

    def split_segments(words: Column) -> Column:
        starts = index_range(F.size(words), _SEGMENT_SIZE)
        return F.transform(
            starts,
            lambda offset: F.struct(
                F.size(words), offset, F.slice(words, offset + 1, segment_words)
            ),
        )

    n_windows = F.least(F.size("words") - F.col("length") + 1, F.lit(_SEGMENT_SIZE))
    segments = F.inline(bind_once(_normalized_words(), split_segments)).alias(
        "n_words", "offset", "words"
    )
    doc_windows = (
        docs.select(document_key(), "text")
        .select("doc", segments)
        .withColumn("length", F.explode(F.lit(lengths)))
        .withColumn("at", F.explode(index_range(n_windows)))
    )
    ngram = F.slice("words", F.col("at") + 1, F.col("length"))
    # A plain equality would become part of the join key and build the string for every window.
    text_matches = F.array_contains(F.array("window"), F.concat_ws(" ", ngram))
    hash_matches = F.xxhash64(ngram) == F.col("window_hash")
    hits = doc_windows.join(F.broadcast(windows), hash_matches & text_matches)
    start = F.col("offset") + F.col("at")
    return hits.select("doc", "n_words", start.alias("start"), "length", "item_set")


def _find_hits(
    docs: DataFrame, windows: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Run :func:`_match_windows` per broadcast-sized batch and union the materialized hits."""
    total_bytes, lengths = windows.agg(
        F.sum(F.octet_length("window") + _ENTRY_BYTES), F.collect_set("window_length")
    ).first()
    n_batches = math.ceil((total_bytes or 1) / rules.max_broadcast_bytes)
    batch_id = F.pmod("window_hash", F.lit(n_batches))
    lengths = sorted(lengths) or [rules.window_words]
    hits = [
        materialize(
            _match_windows(docs, windows.filter(batch_id == batch), lengths),
            "benchmark-hits",
        )
        for batch in range(n_batches)
    ]
    return reduce(DataFrame.unionByName, hits)


def _compute_coverage(hits: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Compute ``hit_words`` and the ``contaminated`` flag for each document with a hit."""
    hit_positions = F.transform(
        F.collect_set(F.struct("start", "length")),
        lambda hit: F.sequence(hit["start"], hit["start"] + hit["length"] - 1),
    )
    threshold = float(rules.min_hit_percent) * F.col("n_words")
    return (
        hits.groupBy("doc", "n_words")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(hit_positions))).alias("hit_words")
        )
        .withColumn("contaminated", 100.0 * F.size("hit_words") >= threshold)
    )


def _collect_item_ids(
    hits: DataFrame, windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Collect the sorted ``item_ids`` for each document with a hit."""
    representatives = windows.groupBy("item_set").agg(F.min("window").alias("window"))
    members = join_skewed(item_windows, representatives, ["window"]).select(
        "item_set", "item_id"
    )
    matched_sets = hits.select("doc", "item_set").distinct()
    return (
        join_skewed(matched_sets, materialize(members, "item-sets"), ["item_set"])
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Run :func:`_compute_coverage` for ``docs`` without resolving the matched item ids."""
    windows = _deduplicate_windows(_build_item_windows(benchmark, rules.window_words))
    return _compute_coverage(_find_hits(docs, windows, rules), rules)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Annotate ``docs`` with their overlap with ``benchmark`` (``item_id`` and ``text``).

    Adds ``n_words``, the zero-based positions ``hit_words``, their count ``n_hit``, the sorted
    ``item_ids`` and ``contaminated``. Matching ignores ASCII punctuation and ASCII case.

    Texts that are null or have no words never match, on either side. Duplicate items count once. An
    item with a null id produces hits but is omitted from ``item_ids``. The threshold is inclusive.
    Long texts are scanned in full, and duplicate rows get the same result. Input columns with
    conflicting names are overwritten. An empty corpus returns no rows, and an empty benchmark flags
    no documents.
    """
    item_windows = _build_item_windows(benchmark, rules.window_words)
    windows = _deduplicate_windows(item_windows)
    hits = _find_hits(docs, windows, rules)
    overlaps = _compute_coverage(hits, rules).join(
        _collect_item_ids(hits, windows, item_windows), "doc"
    )
    annotator = DocumentAnnotator(docs)
    n_words = annotator.compute(word_count(text_or_empty(), _WORD_PATTERN))
    overlap = annotator.look_up(overlaps, document_key())
    hit_words = F.coalesce(overlap["hit_words"], F.array())
    return annotator.finish(
        n_words=n_words,
        n_hit=F.size(hit_words).cast("long"),
        hit_words=hit_words,
        item_ids=F.coalesce(overlap["item_ids"], F.array()),
        contaminated=F.coalesce(overlap["contaminated"], F.lit(False)),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, unchanged."""
    # Once the keys are materialized, Spark knows their size and avoids shuffling texts if they are few.
    contaminated = (
        _find_overlaps(docs, benchmark, rules)
        .filter("contaminated")
        .select("doc", "contaminated")
    )
    annotator = DocumentAnnotator(docs)
    annotator.keep(
        annotator.look_up(
            materialize(contaminated, "contaminated"), document_key()
        ).isNull()
    )
    return annotator.finish()


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows."""
    annotator = DocumentAnnotator(docs)
    hit_words = annotator.look_up(
        _find_overlaps(docs, benchmark, rules), document_key()
    )["hit_words"]
    text = F.col("text")
    prefix = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    remaining_words = remove_positions(
        split_words(text, f"{_WORD_PATTERN}[{_SEPARATORS}]*"), hit_words
    )
    return annotator.finish(
        text=F.when(hit_words.isNull(), text).otherwise(
            F.concat_ws("", prefix, remaining_words)
        )
    )
