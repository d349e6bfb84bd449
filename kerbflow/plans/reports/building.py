"""Builds the nightly report: each sensor's peak hour, daily totals and police intervention flag."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import presets
from kerbflow.functions.arithmetic import divide_half_even, from_cents
from kerbflow.functions.times import date_of, in_zone
from kerbflow.operators.ranking import first_per_key
from kerbflow.operators.totals import (
    TOTAL_COLUMNS,
    max_by_mean_vehicles,
    max_aggregates,
    mean_speed,
    mean_vehicles,
    window_totals,
)
from kerbflow.rules import DEFAULT_RULES, Rules
from kerbflow.sources.inputs import read_input
from kerbflow.sources.schemas import MEAN_COUNT_TYPE, SPEED_TYPE

REPORT_KEY = ["report_date", "sensor_id"]
REPORT_VALUES = [
    "junction_name",
    "peak_hour",
    "peak_vehicle_count",
    "peak_avg_speed",
    "total_vehicles_day",
    "alert_count_day",
    "intervention_needed",
]
REPORT_FIELDS = [*REPORT_KEY, *REPORT_VALUES]


def hourly_totals(
    readings: DataFrame, zone: str = "UTC", greatest: Sequence[str] = ()
) -> DataFrame:
    """Compute totals per sensor, junction name, ``report_date`` and ``hour_of_day`` in ``zone``."""
    local_readings = readings.withColumn(
        "event_time", in_zone(F.col("event_time"), zone)
    )
    return window_totals(local_readings, 60, "junction_name", greatest=greatest).select(
        date_of("window_start").alias("report_date"),
        "sensor_id",
        "junction_name",
        F.hour("window_start").alias("hour_of_day"),
        *TOTAL_COLUMNS,
        *greatest,
    )


def daily_peaks(
    readings: DataFrame, zone: str = "UTC", greatest: Sequence[str] = ()
) -> DataFrame:
    """Compute each sensor's daily peak hour and total volume in a single scan of the readings.

    The peak is the hour and junction name with the highest unrounded mean vehicle count. Ties are
    broken by hour and then by name, both ascending. The peak's means are rounded half to even.
    """
    peak = max_by_mean_vehicles("hour_of_day", "junction_name").alias("peak")
    daily_totals = (
        hourly_totals(readings, zone, greatest)
        .groupBy(*REPORT_KEY)
        .agg(
            peak,
            F.sum("vehicles").alias("total_vehicles_day"),
            *max_aggregates(greatest),
        )
    )
    reading_count = F.col("peak.readings")
    mean_vehicles_cents = divide_half_even(F.col("peak.vehicles") * 100, reading_count)
    mean_speed_cents = divide_half_even(F.col("peak.speed_cents"), reading_count)
    return daily_totals.select(
        *REPORT_KEY,
        "peak.junction_name",
        F.col("peak.hour_of_day").alias("peak_hour"),
        from_cents(mean_vehicles_cents, MEAN_COUNT_TYPE).alias("peak_vehicle_count"),
        from_cents(mean_speed_cents, SPEED_TYPE).alias("peak_avg_speed"),
        reading_count.alias("peak_readings"),
        "total_vehicles_day",
        *greatest,
    )


def daily_alert_counts(
    alerts: DataFrame, zone: str = "UTC", greatest: Sequence[str] = ()
) -> DataFrame:
    """Count ``alerts`` per sensor and ``report_date`` in ``zone``."""
    day = date_of(in_zone(F.col("alert_time"), zone)).alias("report_date")
    return alerts.groupBy(day, "sensor_id").agg(
        F.count("*").alias("alerts"), *max_aggregates(greatest)
    )


def flag_interventions(
    peaks: DataFrame, alert_counts: DataFrame, rules: Rules
) -> DataFrame:
    """Join daily alert counts to ``peaks`` and flag the rows that need police intervention."""
    alert_count = F.coalesce("alerts", F.lit(0))
    return (
        peaks.join(alert_counts, REPORT_KEY, "left")
        .withColumn("alert_count_day", alert_count.try_cast("int"))
        .withColumn("intervention_needed", alert_count >= rules.intervention_alerts)
    )


def build_report(
    readings: DataFrame,
    alerts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    zone: str = "UTC",
) -> DataFrame:
    """Build one report row for each sensor and day that has readings."""
    peaks = daily_peaks(readings, zone)
    alert_counts = daily_alert_counts(alerts, zone)
    return flag_interventions(peaks, alert_counts, rules).select(*REPORT_FIELDS)


def get_latest_reports(stored_reports: DataFrame) -> DataFrame:
    """Return the latest stored row per date and sensor, treating a null id as the most recent."""
    return first_per_key(stored_reports, REPORT_KEY, [F.desc_nulls_first("id")])


def compute_availability(
    readings: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count readings and sensors for each date in an inclusive range and other dates with data."""
    daily_counts = readings.groupBy(date_of("event_time").alias("report_date")).agg(
        F.count("*").alias("readings"), F.count_distinct("sensor_id").alias("sensors")
    )
    date_spine = readings.sparkSession.range(
        0, (end_date - start_date).days + 1, numPartitions=1
    ).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("report_date")
    )
    return (
        daily_counts.join(date_spine, "report_date", "full")
        .fillna(0)
        .select(
            "report_date",
            F.col("report_date").between(start_date, end_date).alias("in_range"),
            "readings",
            "sensors",
            (F.col("readings") > 0).alias("available"),
        )
    )


def daily_availability(
    spark: SparkSession,
    data_dir: str,
    start_date: date = presets.BACKFILL_FIRST,
    end_date: date = presets.BACKFILL_LAST,
) -> DataFrame:
    """Check which dates have input data for the nightly job before running a backfill."""
    return compute_availability(
        read_input(spark, data_dir, "traffic_raw"), start_date, end_date
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each junction's mean volume and speed by date and hour."""
    return hourly_totals(read_input(spark, data_dir, "traffic_raw")).select(
        *REPORT_KEY,
        "junction_name",
        "hour_of_day",
        mean_vehicles().alias("avg_vehicles"),
        mean_speed().alias("avg_speed"),
        F.col("readings").alias("reading_count"),
    )


def daily_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's daily peak hour, with the number of readings in that hour."""
    return daily_peaks(read_input(spark, data_dir, "traffic_raw"))


def local_time_report(
    spark: SparkSession, data_dir: str, zone: str = presets.LOCAL_ZONE
) -> DataFrame:
    """Build the report in local time, so dates and peak hours match the police's time zone."""
    readings = read_input(spark, data_dir, "traffic_raw")
    return build_report(
        readings, read_input(spark, data_dir, "critical_traffic"), zone=zone
    )
