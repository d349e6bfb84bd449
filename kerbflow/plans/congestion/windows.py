"""Congestion windows at the streaming job's granularity, and coarser rollups."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.congestion import congestion_level
from kerbflow.functions.times import minutes, whole_seconds_between
from kerbflow.operators.ranking import first_per_key
from kerbflow.operators.totals import (
    mean_index_cents,
    mean_speed,
    mean_vehicles,
    rollup_aggregates,
    score_windows,
    window_totals,
)
from kerbflow.rules import DEFAULT_RULES, Rules
from kerbflow.sources import layouts
from kerbflow.sources.inputs import read_date_range, read_input
from kerbflow.sources.tables import output_table

# window_start comes first because Spark sorts on a key prefix, and sensor id prefixes barely differ.
WINDOW_KEY = ["window_start", "sensor_id", "junction_name"]
WINDOW_LABELS = ["sensor_id", "junction_name", "window_start"]
WINDOW_FIELDS = [
    *WINDOW_LABELS,
    "window_end",
    "avg_vehicle_count",
    "avg_speed",
    "congestion_index",
    "congestion_level",
]


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each window, treating a null ``processed_at`` as oldest."""
    return first_per_key(
        versions, WINDOW_KEY, [F.desc_nulls_last("processed_at"), F.desc("id")]
    )


def build_windows(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build congestion windows from stored readings, including late-arriving data."""
    return score_windows(
        window_totals(readings, rules.window_minutes, "junction_name"), rules
    )


def roll_up_windows(
    readings: DataFrame,
    lengths_hours: Sequence[int] = (1, 6, 24),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Roll up hourly totals into congestion metrics per junction for each window length."""
    if any(24 % hours for hours in lengths_hours):
        raise ValueError("window lengths must divide a day")
    hours_into_window = F.hour("window_start") % F.col("window_hours")
    return (
        window_totals(readings, 60, "junction_name")
        .withColumn("window_hours", F.explode(F.lit(list(lengths_hours))))
        .withColumn(
            "window_start", F.col("window_start") - minutes(60 * hours_into_window)
        )
        .groupBy("window_hours", *WINDOW_KEY)
        .agg(*rollup_aggregates())
        .select(
            "window_hours",
            *WINDOW_LABELS,
            "readings",
            mean_vehicles().alias("avg_vehicle_count"),
            mean_speed().alias("avg_speed"),
            (mean_index_cents(rules) / 100).alias("congestion_index"),
        )
        .withColumn(
            "congestion_level", congestion_level(F.col("congestion_index"), rules)
        )
    )


def interpolate_gaps(
    readings: DataFrame, max_gap_minutes: int = 30, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resample each sensor to regular windows, filling short gaps by linear interpolation."""
    step_minutes = rules.window_minutes
    window_spec = Window.partitionBy("sensor_id").orderBy("window_start")
    observed = window_totals(readings, step_minutes).select(
        "sensor_id",
        "window_start",
        mean_vehicles().alias("avg_vehicles"),
        mean_speed().alias("avg_speed"),
    )
    with_next = observed.withColumns(
        {
            f"next_{name}": F.lead(name).over(window_spec)
            for name in observed.columns[1:]
        }
    )
    gap_minutes = (
        whole_seconds_between(F.col("window_start"), F.col("next_window_start")) / 60
    )
    num_steps = F.when(
        gap_minutes <= max_gap_minutes, (gap_minutes / step_minutes).cast("int")
    ).otherwise(1)
    step = F.col("step")

    def interpolate(name: str):
        delta = (F.col(f"next_{name}") - F.col(name)) * step / F.col("steps")
        return F.when(step > 0, F.col(name) + delta).otherwise(F.col(name)).alias(name)

    return (
        with_next.withColumn("steps", num_steps)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
        .select(
            "sensor_id",
            (F.col("window_start") + minutes(step * step_minutes)).alias(
                "window_start"
            ),
            interpolate("avg_vehicles"),
            interpolate("avg_speed"),
            (step > 0).alias("filled"),
        )
    )


def rebuild_congestion_windows(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Rebuild the window table from stored readings, including those too late for streaming."""
    table = output_table(spark, out, "rebuilt_windows", layouts.WINDOWS)
    table.replace_partitions(
        build_windows(
            read_date_range(spark, data_dir, "traffic_raw", start_date, end_date)
        )
    )
    return table.read().select(*WINDOW_FIELDS)


def congestion_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly, six-hourly and daily congestion rollups per junction."""
    return roll_up_windows(read_input(spark, data_dir, "traffic_raw"))


def window_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 5-minute time series per sensor, interpolating gaps of up to 30 minutes."""
    return interpolate_gaps(read_input(spark, data_dir, "traffic_raw"))
