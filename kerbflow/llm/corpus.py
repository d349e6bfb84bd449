"""Reads the tables in a corpus directory and selects training data from them."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.sources.inputs import input_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with all stored columns, including those in ``TABLE_SCHEMAS``."""
    return spark.read.parquet(input_path(data_dir, name))


def is_held_out(folds: int = 5) -> Column:
    """Return whether a row's ``doc_id`` hashes to the evaluation fold. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(0)


def sample_training_texts(
    docs: DataFrame,
    max_documents: int,
    max_chars: int,
    allowed_ids: DataFrame | None = None,
) -> DataFrame:
    """Sample up to ``max_documents`` distinct non-empty texts totaling at most ``max_chars``.

    Whole texts are selected in hash order, so the sample is deterministic. Texts longer than a
    tenth of ``max_chars`` sort last so that they do not displace shorter ones. ``allowed_ids``
    restricts the sample to its ``doc_id`` values. The hash is returned in the ``draw`` column.
    """
    candidates = docs.withColumns(
        {"draw": F.xxhash64("text"), "length": F.length("text")}
    )
    candidates = candidates.filter(F.col("length").between(1, max_chars))
    if allowed_ids is not None:
        candidates = candidates.join(allowed_ids.select("doc_id").distinct(), "doc_id")
    sort_key = F.struct((F.col("length") > max_chars / 10).alias("is_long"), "draw")
    ranked = (
        candidates.select(sort_key.alias("place"), "length").distinct().orderBy("place")
    )
    top_rows = ranked.limit(max_documents).collect()
    running_totals = accumulate(row.length for row in top_rows)
    sampled_keys = [
        row.place for row, total in zip(top_rows, running_totals) if total <= max_chars
    ]
    is_sampled = (
        sort_key <= F.struct(*map(F.lit, sampled_keys[-1]))
        if sampled_keys
        else F.lit(False)
    )
    return candidates.filter(is_sampled).dropDuplicates(["draw"]).drop("length")
