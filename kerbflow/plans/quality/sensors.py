"""Sensor quality checks: outages, fault codes, stuck values, renames, clock skew, unlisted ids."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import divide_truncate
from kerbflow.functions.congestion import is_plausible
from kerbflow.functions.times import (
    date_of,
    minutes,
    seconds_between,
    whole_seconds_between,
    window_start,
)
from kerbflow.operators.blocks import Blocks
from kerbflow.operators.sequences import find_value_runs, with_position_and_next
from kerbflow.rules import DEFAULT_RULES, MINUTES_PER_DAY, Rules
from kerbflow.session import materialize
from kerbflow.sources.inputs import read_input


def find_outages(readings: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Find gaps longer than ``max_gap_minutes`` in each sensor's readings.

    ``back_at`` is null if the outage is ongoing as of the table's latest reading. An outage cannot
    fit inside a time block of ``max_gap_minutes``, so only the first and last timestamps of each
    block are shuffled.
    """
    block = window_start("event_time", max_gap_minutes).alias("block")
    bounds = F.min("event_time").alias("first_seen"), F.max("event_time").alias(
        "last_seen"
    )
    blocks = materialize(readings.groupBy("sensor_id", block).agg(*bounds), "blocks")
    max_event_time = blocks.agg(F.max("last_seen")).scalar()
    gap_end = F.col("until")
    return (
        blocks.withColumn(
            "back_at",
            F.lead("first_seen").over(Window.partitionBy("sensor_id").orderBy("block")),
        )
        .withColumn("until", F.coalesce("back_at", max_event_time))
        .filter(gap_end > F.col("last_seen") + minutes(max_gap_minutes))
        .select(
            "sensor_id",
            "last_seen",
            "back_at",
            divide_truncate(
                whole_seconds_between(F.col("last_seen"), gap_end), 60
            ).alias("silent_minutes"),
        )
    )


def compute_sensor_health(
    readings: DataFrame, sites: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute coverage and fault counts per sensor and day.

    Listed sensors with no readings on a day get a row of zeros.
    """
    is_late = F.col("ingest_time") > F.col("event_time") + minutes(
        rules.lateness_minutes
    )
    hourly_counts = readings.groupBy(
        "sensor_id", window_start("event_time", 60).alias("hour")
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(~is_plausible()).alias("implausible"),
        F.count_if(is_late).alias("late_readings"),
    )
    observed = hourly_counts.groupBy(
        "sensor_id", date_of("hour").alias("reading_date")
    ).agg(
        F.sum("readings").alias("readings"),
        F.count("*").cast("int").alias("hours_covered"),
        F.sum("implausible").alias("implausible"),
        F.sum("late_readings").alias("late_readings"),
    )
    observed = materialize(observed, "sensor-days")
    expected = sites.select(
        "sensor_id",
        observed.agg(F.collect_set("reading_date")).scalar().alias("calendar"),
    ).select(
        "sensor_id",
        F.explode("calendar").alias("reading_date"),
        F.lit(True).alias("listed"),
    )
    return (
        expected.join(observed, ["sensor_id", "reading_date"], "full")
        .fillna(0)
        .fillna(False)
    )


def first_copies(readings: DataFrame, *value_columns: str) -> DataFrame:
    """Deduplicate by sensor and event time, taking ``value_columns`` from the lowest-id row."""
    return readings.groupBy("event_time", "sensor_id").agg(
        *[F.min_by(name, "id").alias(name) for name in value_columns]
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Find each sensor's runs of identical count and speed, after deduplicating readings."""
    measures = ["vehicle_count", "avg_speed"]
    blocks = Blocks.fitted_to(readings, MINUTES_PER_DAY)
    return find_value_runs(
        first_copies(readings, *measures), measures, blocks, min_readings
    )


def build_name_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each sensor's junction name from deduplicated readings."""
    blocks = Blocks.fitted_to(readings, MINUTES_PER_DAY)
    runs = find_value_runs(
        first_copies(readings, "junction_name"), ["junction_name"], blocks
    )
    return with_position_and_next(
        materialize(runs, "names"), "run_start", blocks
    ).select(
        "sensor_id",
        F.col("position").cast("int").alias("version"),
        "junction_name",
        F.col("run_start").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        "readings",
    )


def estimate_clock_offsets(
    readings: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Estimate each sensor's clock offset in seconds and classify it as fast, slow or ok.

    Event time minus ingest time equals the clock offset minus the ingestion latency. Each day's
    lowest latency is close to zero, so the daily maximum approximates the offset. Taking the median
    across days makes the estimate robust to ingestion stalls.
    """
    observed_offset = seconds_between(F.col("ingest_time"), F.col("event_time"))
    offset = F.col("offset_seconds")
    status = F.when(offset > tolerance_seconds, "fast").when(
        offset < -tolerance_seconds, "slow"
    )
    return (
        readings.filter(F.isnotnull("ingest_time"))
        .groupBy("sensor_id", date_of("ingest_time"))
        .agg(F.max(observed_offset).cast("double").alias("lead"))
        .groupBy("sensor_id")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.median("lead").alias("offset_seconds"),
        )
        .withColumn("clock", status.otherwise("ok"))
    )


def find_unlisted_sensors(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Find sensor ids that have readings but are missing from ``sites``, with their likely match.

    ``listed_as`` is a listed id that differs only in case and surrounding spaces, or null.
    """
    normalized_id = F.lower(F.trim("sensor_id")).alias("spelling")
    listed = sites.groupBy(normalized_id).agg(F.min("sensor_id").alias("listed_as"))
    sensor_stats = readings.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    unlisted = sensor_stats.join(sites, "sensor_id", "left_anti").select(
        "*", normalized_id
    )
    return unlisted.join(listed, "spelling", "left").drop("spelling")


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods longer than an hour in which a sensor has no readings."""
    return find_outages(read_input(spark, data_dir, "traffic_raw"))


def sensor_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily coverage and fault counts for both listed and unlisted sensors."""
    readings = read_input(spark, data_dir, "traffic_raw")
    return compute_sensor_health(readings, read_input(spark, data_dir, "sensor_sites"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of ten or more readings in which a sensor's values did not change."""
    return find_stuck_runs(read_input(spark, data_dir, "traffic_raw"))


def junction_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's junction names with their validity periods."""
    return build_name_history(read_input(spark, data_dir, "traffic_raw"))


def sensor_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's clock offset.

    A fast clock advances the watermark, closing streaming windows early for all sensors.
    """
    return estimate_clock_offsets(read_input(spark, data_dir, "traffic_raw"))


def unlisted_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return misspelt and unknown sensor ids, which get separate report rows and no district."""
    readings = read_input(spark, data_dir, "traffic_raw")
    return find_unlisted_sensors(readings, read_input(spark, data_dir, "sensor_sites"))
