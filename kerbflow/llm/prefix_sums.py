"""Running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.operators.joins import join_skewed


def with_prefix_sum(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    block: Column,
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` within each ``key``, to ``df``.

    ``block`` splits each key's rows into ranges and must be non-decreasing in ``order_by`` order.
    Blocks are sorted and summed independently; only their totals are combined in a single task.
    ``groups`` has one row per key; its columns are joined without an extra shuffle of ``df``.
    Null is treated as a regular key.
    """

    def sum_preceding(partition_col: str, *order_cols: str) -> Column:
        window = Window.partitionBy(partition_col).orderBy(*order_cols)
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(value_col)

    df = df.withColumn("stretch", F.struct(key, block.alias("block")))
    block_totals = df.groupBy("stretch", key).agg(F.sum(value_col).alias(value_col))
    offsets = block_totals.select(
        "stretch", key, sum_preceding(key, "stretch.block").alias("offset")
    )
    return (
        df.join(join_skewed(offsets, groups, [key]).drop(key), "stretch")
        .withColumn("before", F.col("offset") + sum_preceding("stretch", *order_by))
        .drop("stretch", "offset")
    )
