"""Processes each sensor's rows in time order without sending a whole sensor to one task.

Rows are first compared within time blocks. Only the boundary rows, at most two per block, are then
compared across the sensor's blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbflow.functions.times import minutes, window_start
from kerbflow.operators.blocks import BLOCK_KEY, Blocks


def _running_count(flag: Column, window: WindowSpec) -> Column:
    return F.count_if(flag).over(window.rowsBetween(Window.unboundedPreceding, 0))


def find_value_runs(
    readings: DataFrame, value_cols: Sequence[str], blocks: Blocks, min_length: int = 1
) -> DataFrame:
    """Find each sensor's maximal runs of consecutive readings with equal ``value_cols``.

    ``readings`` has one row per ``sensor_id`` and ``event_time``. The result has ``sensor_id``,
    ``run_start``, ``run_end``, ``readings`` and the values, for runs of at least ``min_length``.
    """
    value = F.struct(*value_cols)
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("event_time")
    prev_value = F.col("value_before")
    next_value = F.col("value_after")
    with_adjacent_values = (
        blocks.assign(readings)
        .withColumn("value_before", F.lag(value).over(block_window))
        .withColumn("value_after", F.lead(value).over(block_window))
    )
    if min_length > 1:
        is_singleton = F.coalesce(
            (prev_value != value) & (next_value != value), F.lit(False)
        )
        with_adjacent_values = with_adjacent_values.filter(~is_singleton)

    partial_runs = (
        with_adjacent_values.withColumn(
            "piece", _running_count(~prev_value.eqNullSafe(value), block_window)
        )
        .groupBy(*BLOCK_KEY, "piece", *value_cols)
        .agg(
            F.min("event_time").alias("run_start"),
            F.max("event_time").alias("run_end"),
            F.count("*").alias("readings"),
            F.bool_or(prev_value.isNull() | next_value.isNull()).alias("at_edge"),
        )
        .filter(F.col("at_edge") | (F.col("readings") >= min_length))
        .withColumn("inner_block", F.when(~F.col("at_edge"), F.col("block")))
    )

    # Boundary runs share one partition per sensor; interior runs stay partitioned by block.
    cross_block_window = Window.partitionBy("sensor_id", "inner_block").orderBy(
        "run_start"
    )
    is_continuation = (F.col("piece") == 1) & F.lag(value).over(
        cross_block_window
    ).eqNullSafe(value)
    return (
        partial_runs.withColumn("continues", is_continuation)
        .withColumn("run", _running_count(~F.col("continues"), cross_block_window))
        .groupBy("sensor_id", "inner_block", "run", *value_cols)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("readings").alias("readings"),
        )
        .filter(F.col("readings") >= min_length)
        .select("sensor_id", "run_start", "run_end", "readings", *value_cols)
    )


def with_position_and_next(df: DataFrame, time_col: str, blocks: Blocks) -> DataFrame:
    """Add each row's 1-based ``position`` within its sensor, and the ``next_time``.

    ``df`` has one row per ``sensor_id`` and ``time_col``, and is read twice.
    """
    with_block = blocks.assign(df, time_col)
    cross_block_window = Window.partitionBy("sensor_id").orderBy("block")
    block_summaries = (
        with_block.groupBy(*BLOCK_KEY)
        .agg(F.count("*").alias("size"), F.min(time_col).alias("first_time"))
        .select(
            *BLOCK_KEY,
            (F.sum("size").over(cross_block_window) - F.col("size")).alias(
                "rows_before"
            ),
            F.lead("first_time").over(cross_block_window).alias("next_block_time"),
        )
    )
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy(time_col)
    return with_block.join(block_summaries, BLOCK_KEY).select(
        *df.columns,
        (F.col("rows_before") + F.row_number().over(block_window)).alias("position"),
        F.coalesce(F.lead(time_col).over(block_window), "next_block_time").alias(
            "next_time"
        ),
    )


def merge_spans(spans: DataFrame, gap_minutes: int, *aggregates: Column) -> DataFrame:
    """Merge a sensor's spans, ``first_time`` to ``last_time``, at most ``gap_minutes`` apart.

    ``aggregates`` are applied twice, so each must keep its column's name and be mergeable, like
    a sum or a minimum. Spans that start in the same ``gap_minutes`` block always merge, so they are
    pre-aggregated before the shuffle, leaving at most one span per sensor and block.
    """
    agg_exprs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *aggregates,
    ]
    block = window_start("first_time", gap_minutes).alias("block")
    sensor_window = Window.partitionBy("sensor_id").orderBy("first_time")
    prev_max_end = F.max("last_time").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("sensor_id", block)
        .agg(*agg_exprs)
        .withColumn(
            "after_gap", F.col("first_time") > prev_max_end + minutes(gap_minutes)
        )
        .withColumn("chain", _running_count(F.col("after_gap"), sensor_window))
        .groupBy("sensor_id", "chain")
        .agg(*agg_exprs)
        .drop("chain")
    )
