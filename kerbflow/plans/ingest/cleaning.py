"""Builds a cleaned readings table and reports the impact of cleaning on daily metrics."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import date_of, midnight, minutes
from kerbflow.operators.blocks import BLOCK_KEY, Blocks
from kerbflow.operators.joins import join_skewed
from kerbflow.operators.sequences import find_value_runs
from kerbflow.operators.timelines import with_last_event_as_of
from kerbflow.plans.reports.building import REPORT_KEY, daily_peaks
from kerbflow.rules import MINUTES_PER_DAY, PLAUSIBLE_SPEED, PLAUSIBLE_VEHICLES
from kerbflow.session import (
    default_settings,
    materialize,
    materialize_counting,
    temporary_tables,
    work_folder,
)
from kerbflow.sources import layouts
from kerbflow.sources.inputs import input_path, read_input
from kerbflow.sources.schemas import INPUT_SCHEMAS
from kerbflow.sources.tables import Table

REJECT_REASONS = ("repeated", "implausible", "misdated", "frozen")
# Classified readings are already clustered by date, so most are written without another shuffle.
CLEAN_READINGS = replace(layouts.READINGS, gather=False)
REJECTED_READINGS = layouts.partitioned_by_date(
    f"{INPUT_SCHEMAS['traffic_raw']}, reason string", "event_date", "event_time"
)

# Approximate number of readings that one task can sort in memory.
ROWS_PER_TASK = 500_000

# Keep input splits small: each task sorts its output, and readings are much larger decompressed.
_WRITE_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}

_READING_KEY = ["event_time", "sensor_id"]
_MEASURES = ["vehicle_count", "avg_speed"]
_PARTITION_KEY = [*BLOCK_KEY, "part"]


@dataclass(frozen=True)
class CleaningThresholds:
    """Inclusive bounds for a valid reading, and the minimum length of a frozen-value run."""

    vehicles: tuple[int, int] = PLAUSIBLE_VEHICLES
    speed: tuple[int, int] = PLAUSIBLE_SPEED
    clock_error_days: int = 30
    frozen_readings: int = 10


def _partition_by_block_range(readings: DataFrame) -> DataFrame:
    """Add ``block`` and range-partition by block, scaling the partition count with the row count.

    Splitting by time cannot fix skew from a stuck clock, so blocks too large for one task are
    salted by ``id``. The salt column, ``part``, is null in all other blocks.
    """
    # Rows with a null event_time also need a block.
    timestamped = readings.withColumn(
        "time", F.coalesce("event_time", midnight(date(1970, 1, 1)))
    )
    with_blocks = Blocks.fitted_to(readings, MINUTES_PER_DAY).assign(
        timestamped, "time"
    )
    block_sizes = with_blocks.groupBy(BLOCK_KEY).agg(
        F.ceil(F.count("*") / ROWS_PER_TASK).alias("parts")
    )
    oversized, num_oversized = materialize_counting(
        block_sizes.filter("parts > 1"), "large-blocks", F.lit(True)
    )
    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    return (
        join_skewed(
            with_blocks,
            oversized if num_oversized else oversized.limit(0),
            BLOCK_KEY,
            "left",
        )
        .select(
            *readings.columns, "block", F.pmod(F.xxhash64("id"), "parts").alias("part")
        )
        .repartitionByRange(
            max(parallelism, readings.count() // ROWS_PER_TASK + 1), *_PARTITION_KEY
        )
    )


def _flag_within_partitions(readings: DataFrame) -> DataFrame:
    """Flag duplicate and suspect readings using only rows with the same partition key.

    ``is_repeat`` marks a row if another has the same sensor and timestamp and a lower id. Other
    rows with a non-null key are suspect (``is_doubtful``), unless their block is unsalted and the
    previous and next readings in it both have different measures. ``is_break`` marks the first
    non-suspect reading after a run of suspect ones.
    """
    dedup_window = Window.partitionBy(*_PARTITION_KEY, "event_time").orderBy(
        F.asc_nulls_last("id")
    )
    first_id = F.first("id").over(
        dedup_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    has_key = F.isnotnull("sensor_id") & F.isnotnull("event_time")
    is_first_for_key = has_key & (F.row_number().over(dedup_window) == 1)
    is_duplicate = F.coalesce(has_key & (F.col("id") > first_id), F.lit(False))
    sequence_window = Window.partitionBy(*_PARTITION_KEY, "is_first").orderBy(
        "event_time"
    )
    value = F.struct(*_MEASURES)
    is_first = F.col("is_first")
    adjacent_differ = (F.lag(value).over(sequence_window) != value) & (
        F.lead(value).over(sequence_window) != value
    )
    is_singleton_run = F.coalesce(
        is_first & F.isnull("part") & adjacent_differ, F.lit(False)
    )
    return (
        _partition_by_block_range(readings)
        .withColumns({"is_first": is_first_for_key, "is_repeat": is_duplicate})
        .withColumn("is_doubtful", has_key & ~F.col("is_repeat") & ~is_singleton_run)
        .withColumn(
            "is_break",
            is_first
            & ~F.col("is_doubtful")
            & F.lag("is_doubtful").over(sequence_window),
        )
        .drop("block", "part")
    )


def _find_frozen_keys(deduplicated: DataFrame, min_readings: int) -> DataFrame:
    """Return the keys of readings in frozen-value runs, excluding the first of each run.

    Each reading joins to at most one run.
    """
    blocks = Blocks.fitted_to(deduplicated, MINUTES_PER_DAY)
    runs = materialize(
        find_value_runs(deduplicated, _MEASURES, blocks, min_readings), "frozen-runs"
    )
    candidates = deduplicated.join(runs, ["sensor_id", *_MEASURES], "left_semi").select(
        _READING_KEY
    )
    run_starts = runs.withColumnRenamed("run_start", "event_time")
    return (
        with_last_event_as_of(
            materialize(candidates, "suspects"), "event_time", run_starts, "run_start"
        )
        .join(runs, ["sensor_id", "run_start"])
        .filter("event_time > run_start AND event_time <= run_end")
        .select(_READING_KEY)
    )


def _resolve_suspect_rows(flagged: DataFrame, min_readings: int) -> DataFrame:
    """Return the suspect rows with ``is_repeat`` and ``is_frozen`` computed across partitions."""
    # Break rows get null measures, so suspect readings on either side do not merge into one run.
    first_measures = [
        F.min_by(F.when(F.col("is_doubtful"), F.col(m)), "id").alias(m)
        for m in _MEASURES
    ]
    first_id_if_duplicated = F.when(F.count("*") > 1, F.min("id")).alias("first_id")
    suspects_and_breaks = flagged.filter("(is_first AND is_doubtful) OR is_break")
    deduplicated = materialize(
        suspects_and_breaks.groupBy(_READING_KEY).agg(
            *first_measures, first_id_if_duplicated
        ),
        "first-copies",
    )
    frozen_keys = _find_frozen_keys(deduplicated, min_readings).withColumn(
        "is_frozen", F.lit(True)
    )
    faulty_keys = (
        deduplicated.select(*_READING_KEY, "first_id")
        .dropna()
        .join(frozen_keys, _READING_KEY, "full")
    )
    return (
        join_skewed(flagged.filter("is_doubtful"), faulty_keys, _READING_KEY, "left")
        .withColumns(
            {"is_repeat": F.col("id") > F.col("first_id"), "day": date_of("event_time")}
        )
        .hint("rebalance", "day")
        .drop("first_id", "day")
    )


def assign_reject_reasons(
    readings: DataFrame, limits: CleaningThresholds = CleaningThresholds()
) -> DataFrame:
    """Add ``reason``: the first matching entry in ``REJECT_REASONS``, or null for valid readings.

    All rows are shuffled once, and only suspect rows are shuffled again. The result is read from
    materialized tables that are clustered by date.
    """
    flagged = materialize(_flag_within_partitions(readings), "screened-readings")
    resolved = materialize(
        _resolve_suspect_rows(flagged, limits.frozen_readings), "settled-readings"
    )
    ingest_time = F.col("ingest_time")
    tolerance = minutes(limits.clock_error_days * MINUTES_PER_DAY)
    vehicles, speed = map(F.col, _MEASURES)
    reject_conditions = (
        F.col("is_repeat"),
        ~vehicles.between(*limits.vehicles) | ~speed.between(*limits.speed),
        ~F.col("event_time").between(ingest_time - tolerance, ingest_time + tolerance),
        F.col("is_frozen"),
    )
    reason = F.coalesce(*map(F.when, reject_conditions, REJECT_REASONS)).alias("reason")
    combined = flagged.filter("NOT is_doubtful").unionByName(
        resolved, allowMissingColumns=True
    )
    return combined.select(*readings.columns, reason)


def clean_readings(
    readings: DataFrame,
    valid_table: Table,
    rejected_table: Table,
    limits: CleaningThresholds = CleaningThresholds(),
) -> None:
    """Write each reading to either the valid or the rejected table, overwriting both tables."""
    with temporary_tables():
        classified = assign_reject_reasons(readings, limits)
        with default_settings(readings.sparkSession, _WRITE_SETTINGS):
            valid_table.replace_all(classified.filter(F.isnull("reason")))
        rejected_table.replace_all(classified.filter(F.isnotnull("reason")))


def summarise_cleaning_impact(
    valid_readings: DataFrame, rejected_readings: DataFrame
) -> DataFrame:
    """Return counts by outcome, and raw and cleaned totals and peak hours, per sensor and day."""
    all_readings = valid_readings.unionByName(
        rejected_readings, allowMissingColumns=True
    )
    summary = all_readings.groupBy(
        F.col("event_date").alias("report_date"), "sensor_id"
    ).agg(
        F.count_if(F.isnull("reason")).alias("kept"),
        *[
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in REJECT_REASONS
        ],
    )
    for prefix, readings in {"": valid_readings, "raw_": all_readings}.items():
        metrics = daily_peaks(readings).select(
            *REPORT_KEY, "total_vehicles_day", "peak_hour"
        )
        metrics = metrics.toDF(
            *REPORT_KEY, f"{prefix}total_vehicles", f"{prefix}peak_hour"
        )
        summary = summary.join(metrics, REPORT_KEY, "left")
    return summary


def clean_readings_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a data directory without duplicates, fault codes, misdated rows or frozen values."""
    out = out or work_folder(spark, "clean")
    valid_table = Table(
        spark, input_path(f"{out}/trusted", "traffic_raw"), CLEAN_READINGS
    )
    rejected_table = Table(spark, f"{out}/set_aside", REJECTED_READINGS)
    clean_readings(
        read_input(spark, data_dir, "traffic_raw"), valid_table, rejected_table
    )
    return summarise_cleaning_impact(valid_table.read(), rejected_table.read())
