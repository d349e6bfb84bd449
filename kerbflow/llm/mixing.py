"""Mixes corpus sources according to target weights.

Each source gets a word budget, filled first by full epochs over the source and then by weighted
sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an exponential
sampling key divided by its quality, and the lowest keys are selected until the budget is used up.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.annotation import DocumentAnnotator, document_key
from kerbflow.llm.prefix_sums import with_prefix_sum
from kerbflow.llm.text import index_range, text_or_empty, word_count
from kerbflow.operators.ranking import with_global_row_number
from kerbflow.session import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Number of sampling key ranges per source. Each range can be sorted in a separate task.
_NUM_KEY_RANGES = 4096
_MIN_QUALITY = 0.01


def cycling_weights(*weights: float) -> Weighting:
    """Assign ``weights`` round-robin to the sources, in code point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_global_row_number(sources, [F.col("source").asc_nulls_last()])
        weight = F.array(*map(F.lit, weights))[
            ((F.col("place") - 1) % len(weights)).cast("int")
        ]
        return numbered.withColumn("weight", weight).drop("place")

    return add_weights


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Null and unlisted sources get ``default``."""
    cases = [
        F.when(F.col("source") == name, float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(default))
    )


def prose_quality(text: Column) -> Column:
    """Score plain prose as 1, decaying by a factor of e per 10% of the text that is symbols."""
    symbol_count = F.regexp_count(text, F.lit(r"[#*$%&|<>=_~^{}\\]|[!?]{2}"))
    return F.exp(-10 * symbol_count / F.greatest(F.length(text), F.lit(1)))


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to ``sources``, which must have ``source_size`` and ``weight``.

    The budget, ``budget_share`` times the total word count, is split by weight. Each source is
    capped at ``max_epochs`` times its size, and the excess is redistributed to any uncapped ones.
    """
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * float(max_epochs)
    rate = 0.0
    while rate < math.inf:
        is_capped = weight * rate > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_rate = (
            (budget_share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else math.inf
        )
        if next_rate <= rate:
            break
        rate = next_rate
    target = F.when(weight > 0, F.least(cap, weight * rate)).otherwise(0.0)
    return sources.withColumn("target", target)


def _allocate_copies(
    unique_docs: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc"), 12) + 0.5) / 2.0**52
    keyed = unique_docs.withColumn("key", -F.log(uniform) / F.col("quality"))
    key_range = F.floor(_NUM_KEY_RANGES * (1 - 1 / (1 + F.col("key"))))
    ranked = with_prefix_sum(
        keyed, targets, "source", key_range, ["key", "doc"], "words"
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")
    is_sampled = F.col("before") + F.col("words") / 2 < remainder
    copies = (
        F.when(F.col("size") > 0, epochs + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    return ranked.select("doc", "size", "source_size", "target", copies.alias("copies"))


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.5,
    max_epochs: float = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies``, the number of times each document appears in the mix, to ``docs``.

    Also adds the document's word count (``size``), the words it contributes (``taken``), and its
    source's ``source_size`` and ``target`` (see :func:`compute_source_targets`). Documents are not
    split, so a source misses its target by at most half a document. ``quality`` is the sampling
    weight in the final partial epoch; it defaults to :func:`prose_quality`, and null values get
    the minimum weight.

    Sampling and tie-breaking depend only on ``seed``, id, text and source. Null is treated as a
    separate source. Texts without words are never selected. Duplicate rows all count towards the
    budget and are sampled as a unit. Conflicting input columns are overwritten, and empty input
    produces empty output.
    """
    quality = (
        prose_quality(text_or_empty()) if quality is None else quality.cast("double")
    )
    doc_key = document_key(F.col("source"))
    doc_stats = docs.select(
        doc_key,
        "source",
        word_count(text_or_empty()).alias("size"),
        F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(_MIN_QUALITY)).alias("quality"),
    )
    unique_docs = materialize(
        doc_stats.groupBy("doc", "source", "size").agg(
            F.sum("size").alias("words"), F.max("quality").alias("quality")
        ),
        "mix-units",
    )
    sources = weighting(
        unique_docs.groupBy("source").agg(F.sum("words").alias("source_size"))
    )
    targets = compute_source_targets(
        materialize(sources, "mix-sources"), budget_share, max_epochs
    )
    annotator = DocumentAnnotator(docs)
    allocation = annotator.look_up(
        _allocate_copies(unique_docs, targets, seed), doc_key
    )
    return annotator.finish(
        **{
            name: allocation[name]
            for name in ("size", "source_size", "target", "copies")
        },
        taken=allocation["size"] * allocation["copies"],
    )


def build_mixed_corpus(plan: DataFrame) -> DataFrame:
    """Explode the output of :func:`plan_mix` into one row per copy, with a zero-based ``epoch``."""
    return plan.withColumn("epoch", F.explode(index_range(F.col("copies")))).drop(
        "copies", "taken"
    )
