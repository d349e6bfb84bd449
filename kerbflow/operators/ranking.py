"""Top-N and row numbering operators that avoid shuffling a whole group or table to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.session import materialize

Order = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``place``.

    Spark applies the group limit in every map task, so each task shuffles at most ``n`` rows per
    key, however many rows the key has.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key."""
    return top_n_per_key(df, key_cols, order_by, 1).drop("place")


def global_top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows overall, with ``place`` prepended. Only those rows are sorted."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def with_global_row_number(df: DataFrame, order_by: Order) -> DataFrame:
    """Prepend ``place``, a consecutive 1-based row number following ``order_by``.

    Each range partition of a distributed sort numbers its own rows, then is offset by the sizes of
    the preceding partitions. Range bounds are sampled, so the sorted rows are materialized first; a
    retried task could otherwise see different bounds from the ones that were counted.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "range_no": F.spark_partition_id(),
                "row_id": F.monotonically_increasing_id(),
            }
        ),
        "sorted",
    )
    cumulative_window = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    partition_offsets = (
        sorted_df.groupBy("range_no")
        .agg(F.count("*").alias("size"), F.max("row_id").alias("last_id"))
        .select(
            "range_no",
            (F.sum("size").over(cumulative_window) - F.col("last_id")).alias("shift"),
        )
    )
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    return sorted_df.join(F.broadcast(partition_offsets), "range_no").select(
        (F.col("row_id") + F.col("shift")).alias("place"), *df.columns
    )
