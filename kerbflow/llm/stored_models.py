"""Kneser-Ney models that are too large for one process, estimated and applied as a Spark table.

The table stores the parameters of :class:`CharacterModel`. Each row is an n-gram or, if
``is_context`` is set, a context. It has an ``order``, its packed symbols as ``key``, and a
``values`` map from language to discounted probability (n-grams) or backoff weight (contexts).
``peak`` is the maximum count of any highest-order n-gram whose probability depends on the row.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.kneser_ney import (
    BITS_PER_SYMBOL,
    NGRAM_ORDER,
    NUM_SYMBOLS,
    CharacterModel,
    HashArray,
    estimate_discount,
)
from kerbflow.operators.joins import join_skewed
from kerbflow.session import materialize

_ORDERS = range(1, NGRAM_ORDER + 1)


def _ngram_suffix(length: int) -> Column:
    return F.col("gram").bitwiseAND(
        (1 << BITS_PER_SYMBOL * length) - 1 if length < NGRAM_ORDER else -1
    )


def _ngram_context() -> Column:
    return F.shiftrightunsigned("gram", BITS_PER_SYMBOL)


def estimate_model_table(counts: DataFrame) -> DataFrame:
    """Estimate the models for all languages from the counts ``n`` per ``lang`` and ``gram``."""
    n = F.col("n")
    max_count = F.max("peak").alias("peak")
    levels = [counts.withColumns({"peak": n, "order": F.lit(NGRAM_ORDER)})]
    for order in reversed(_ORDERS[:-1]):
        by_suffix = levels[-1].groupBy("lang", _ngram_suffix(order).alias("gram"))
        level = by_suffix.agg(F.count("*").alias("n"), max_count).withColumn(
            "order", F.lit(order)
        )
        levels.append(materialize(level, "continuation-counts"))
    ngrams = reduce(DataFrame.unionByName, levels).withColumn(
        "context", _ngram_context()
    )
    discounts = ngrams.groupBy("lang", "order").agg(
        estimate_discount(F.count_if(n == 1), F.count_if(n == 2)).alias("discount")
    )
    key_cols = ["lang", "order", "context"]
    discount = F.col("discount")
    total = F.col("total")
    contexts = ngrams.groupBy(*key_cols).agg(
        F.sum(n).alias("total"), F.count("*").alias("kinds"), max_count
    )
    contexts = materialize(
        contexts.join(F.broadcast(discounts), ["lang", "order"]), "contexts"
    )
    discounted_probs = join_skewed(ngrams, contexts.drop("peak"), key_cols).select(
        "order", F.lit(False), "gram", "lang", (n - discount) / total, "peak"
    )
    backoff_weights = contexts.select(
        "order",
        F.lit(True),
        "context",
        "lang",
        discount * F.col("kinds") / total,
        "peak",
    )
    entries = discounted_probs.union(backoff_weights).toDF(
        "order", "is_context", "key", "lang", "value", "peak"
    )
    values = F.map_from_entries(
        F.collect_list(F.struct("lang", F.col("value").cast("float")))
    )
    return entries.groupBy("order", "is_context", "key").agg(
        values.alias("values"), max_count
    )


def collect_top_ngrams(
    table: DataFrame, languages: Sequence[str], max_values: int
) -> dict[str, CharacterModel]:
    """Collect pruned models from ``table`` with at most ``max_values`` parameters in total.

    A highest-order n-gram present in any of these models has its exact probability in all of them,
    because every row it depends on has a ``peak`` at least as high as its own. Other n-grams
    require :func:`look_up_bits`.
    """
    bucketed = table.withColumn("rarity", F.floor(-16 * F.log2("peak")))
    buckets = sorted(bucketed.groupBy("rarity").agg(F.sum(F.size("values"))).collect())
    cumulative_sizes = accumulate(size for _, size in buckets)
    top_buckets = [
        bucket.rarity
        for bucket, size in zip(buckets, cumulative_sizes)
        if size <= max_values
    ]
    entries = bucketed.where(F.col("rarity").isin(top_buckets)).select(
        "order", "is_context", "key", F.explode("values").alias("lang", "value")
    )
    entries_pdf = entries.toArrow().to_pandas()
    keys = entries_pdf["key"].to_numpy().view(np.uint64)
    values = entries_pdf["value"].to_numpy()
    group_indices = entries_pdf.groupby(["lang", "is_context", "order"]).indices

    def build_arrays(lang: str, is_context: bool) -> tuple[HashArray, ...]:
        indices_by_order = [
            group_indices.get((lang, is_context, order), []) for order in _ORDERS
        ]
        return tuple(
            HashArray.of(keys[indices], values[indices]) for indices in indices_by_order
        )

    return {
        lang: CharacterModel(build_arrays(lang, False), build_arrays(lang, True))
        for lang in languages
    }


def look_up_bits(
    table: DataFrame, languages: Sequence[str], ngrams: DataFrame
) -> DataFrame:
    """Return each distinct ``gram`` with its surprisal (``bits``) per language, sorted by language.

    Equivalent to :meth:`CharacterModel.bits`, but computes each distinct suffix only once.
    """

    def map_or_empty(col_name: str) -> Column:
        return F.coalesce(col_name, F.create_map().cast("map<string, float>"))

    backoff_probs = F.map_zip_with(
        "lower", map_or_empty("leftovers"), lambda _, p, x: p * F.nvl(x, F.lit(1.0))
    )
    probs = F.map_zip_with(
        backoff_probs, map_or_empty("shares"), lambda _, p, x: p + F.nvl(x, F.lit(0.0))
    )
    uniform = F.map_from_arrays(
        F.lit(list(languages)), F.lit([1 / NUM_SYMBOLS] * len(languages))
    )
    ngrams = materialize(ngrams.select("gram").distinct(), "wanted-grams")
    scored = None
    for order in _ORDERS:
        entries = table.where(F.col("order") == order)
        discounted_probs = (
            entries.where("NOT is_context")
            .select("key", "values")
            .toDF("gram", "shares")
        )
        backoff_weights = (
            entries.where("is_context")
            .select("key", "values")
            .toDF("context", "leftovers")
        )
        suffixes = ngrams.select(_ngram_suffix(order).alias("gram")).distinct()
        suffixes = suffixes.withColumns(
            {"context": _ngram_context(), "shorter": _ngram_suffix(order - 1)}
        )
        suffixes = join_skewed(suffixes, discounted_probs, ["gram"], "left")
        suffixes = join_skewed(suffixes, backoff_weights, ["context"], "left")
        if scored is None:
            suffixes = suffixes.withColumn("lower", uniform)
        else:
            suffixes = join_skewed(
                suffixes, scored.toDF("shorter", "lower"), ["shorter"]
            )
        scored = suffixes.select("gram", probs.alias("chances"))
    probs_by_lang = F.sort_array(F.map_entries("chances"))["value"]
    bits = scored.select(
        "gram", F.transform(probs_by_lang, lambda prob: -F.log2(prob)).alias("bits")
    )
    return materialize(bits, "gram-bits")
