"""Additive reading totals, and the means and congestion scores derived from them.

Most jobs start by aggregating readings to ``readings``, ``vehicles`` and ``speed_cents`` per
sensor and time window. Spark partially aggregates these before the shuffle, so even the busiest
sensor ends up with at most one row per window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import (
    divide_half_up,
    from_cents,
    quotient_sort_key,
    to_cents,
)
from kerbflow.functions.congestion import congestion_level, index_cents
from kerbflow.functions.times import minutes, window_start
from kerbflow.rules import DEFAULT_RULES, Rules
from kerbflow.sources.schemas import INDEX_TYPE, MEAN_COUNT_TYPE, SPEED_TYPE

TOTAL_COLUMNS = ("readings", "vehicles", "speed_cents")


def total_aggregates(speed_cents: Column | None = None) -> list[Column]:
    """Return aggregates for a group's totals. The speed defaults to the ``avg_speed`` column."""
    if speed_cents is None:
        speed_cents = to_cents(F.col("avg_speed"))
    return [
        F.count("*").alias("readings"),
        F.sum("vehicle_count").alias("vehicles"),
        F.sum(speed_cents).alias("speed_cents"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up pre-aggregated totals."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def max_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return a max aggregate for each column, aliased to the original name."""
    return [F.max(name).alias(name) for name in columns]


def window_totals(
    readings: DataFrame,
    length_minutes: int,
    *extra_keys: str,
    greatest: Sequence[str] = ()
) -> DataFrame:
    """Aggregate stored readings by ``sensor_id``, ``extra_keys`` and tumbling ``window_start``."""
    start = window_start("event_time", length_minutes).alias("window_start")
    return readings.groupBy("sensor_id", *extra_keys, start).agg(
        *total_aggregates(), *max_aggregates(greatest)
    )


def mean_vehicles() -> Column:
    """Return the unrounded mean vehicle count from the total columns."""
    return F.col("vehicles") / F.col("readings")


def mean_speed() -> Column:
    """Return the unrounded mean speed from the total columns."""
    return F.col("speed_cents").cast("double") / (F.col("readings") * 100)


def max_by_mean_vehicles(*tiebreakers: str) -> Column:
    """Return an aggregate that selects the totals with the highest exact mean vehicle count.

    The result is a struct of those totals and the ``tiebreakers`` columns, whose lowest values win.
    """
    sort_key = quotient_sort_key(-F.col("vehicles"), F.col("readings"))
    return F.min(F.struct(sort_key.alias("quietness"), *tiebreakers, *TOTAL_COLUMNS))


def mean_index_cents(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the rounded congestion index, in hundredths, from the total columns."""
    return index_cents(
        F.col("speed_cents"), F.col("vehicles"), F.col("readings"), rules
    )


def score_windows(
    windows: DataFrame, rules: Rules = DEFAULT_RULES, *extra_cols: str
) -> DataFrame:
    """Convert totals per junction and window to window table rows, keeping the ``readings`` count.

    The index is computed from the exact means, and the level from the rounded index.
    """
    reading_count = F.col("readings")
    avg_vehicles_cents = divide_half_up(F.col("vehicles") * 100, reading_count)
    avg_speed_cents = divide_half_up(F.col("speed_cents"), reading_count)
    return windows.select(
        "sensor_id",
        "junction_name",
        "window_start",
        (F.col("window_start") + minutes(rules.window_minutes)).alias("window_end"),
        from_cents(avg_vehicles_cents, MEAN_COUNT_TYPE).alias("avg_vehicle_count"),
        from_cents(avg_speed_cents, SPEED_TYPE).alias("avg_speed"),
        from_cents(mean_index_cents(rules), INDEX_TYPE).alias("congestion_index"),
        "readings",
        *extra_cols,
    ).withColumn("congestion_level", congestion_level(F.col("congestion_index"), rules))
