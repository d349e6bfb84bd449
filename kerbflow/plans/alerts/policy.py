"""Effectiveness metrics for the alert and police call-out rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import to_cents
from kerbflow.functions.congestion import (
    congestion_level,
    index_cents,
    is_plausible,
    is_below_alert_speed,
)
from kerbflow.functions.times import date_of
from kerbflow.plans.reports.building import REPORT_KEY, build_report, get_latest_reports
from kerbflow.rules import DEFAULT_RULES, Rules
from kerbflow.sources.inputs import read_input


def find_streaks(reports: DataFrame, min_days: int = 2) -> DataFrame:
    """Find runs of consecutive dates on which a sensor's stored report required intervention."""
    row_num = F.row_number().over(
        Window.partitionBy("sensor_id").orderBy("report_date")
    )
    return (
        get_latest_reports(reports)
        .filter("intervention_needed")
        .withColumn("streak", F.date_sub("report_date", row_num))
        .groupBy("sensor_id", "streak")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count("*").cast("int").alias("streak_days"),
            F.sum("alert_count_day").alias("total_alerts"),
            F.mode("peak_hour", deterministic=True).alias("usual_peak_hour"),
        )
        .filter(F.col("streak_days") >= min_days)
        .drop("streak")
    )


def sweep_thresholds(
    readings: DataFrame,
    speed_thresholds: Sequence[int] = (5, 10, 15, 20),
    alert_thresholds: Sequence[int] = (3, 5, 10, 20),
) -> DataFrame:
    """Count daily alerts and call-outs for each combination of speed and alert-count thresholds.

    All combinations are aggregated as columns in a single pass and only unpivoted at the end.
    """
    count_cols = {speed: f"below_{i}" for i, speed in enumerate(speed_thresholds)}
    daily_counts = readings.groupBy(
        date_of("event_time").alias("report_date"), "sensor_id"
    ).agg(
        *[
            F.count_if(F.col("avg_speed") < speed).alias(name)
            for speed, name in count_cols.items()
        ]
    )
    outcomes = [
        F.struct(
            F.lit(speed).alias("speed_threshold"),
            F.lit(min_alerts).alias("alert_threshold"),
            F.count("*").alias("sensors"),
            F.sum(name).alias("alerts"),
            F.count_if(F.col(name) >= min_alerts).alias("flagged_sensors"),
        )
        for speed, name in count_cols.items()
        for min_alerts in alert_thresholds
    ]
    return (
        daily_counts.groupBy("report_date")
        .agg(F.array(*outcomes).alias("outcomes"))
        .select("report_date", F.inline("outcomes"))
    )


def evaluate_deployments(
    readings: DataFrame, alerts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each call-out, compute the share of the next day's alerts in the reported peak hour."""
    call_outs = build_report(readings, alerts, rules).filter("intervention_needed")
    next_day_counts = alerts.groupBy(
        F.date_sub(date_of("alert_time"), 1).alias("report_date"),
        "sensor_id",
        F.hour("alert_time").alias("alert_hour"),
    ).count()
    peak_hour_alerts = F.when(
        F.col("alert_hour") == F.col("peak_hour"), F.col("count")
    ).otherwise(0)
    return (
        call_outs.join(next_day_counts, REPORT_KEY, "left")
        .groupBy(*REPORT_KEY, "peak_hour")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("next_day_alerts"),
            F.sum(peak_hour_alerts).alias("alerts_in_peak_hour"),
        )
        .withColumn("hit_rate", F.try_divide("alerts_in_peak_hour", "next_day_alerts"))
    )


def compare_alerts_with_levels(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count readings, and those that would trigger an alert, per day and congestion level.

    The alert rule only checks speed, so it fires on a slow but empty road and misses a congested
    one still moving at the critical speed. Readings with fault codes are excluded.
    """
    speed = F.col("avg_speed")
    index = index_cents(to_cents(speed), F.col("vehicle_count"), rules=rules) / 100
    return (
        readings.filter(is_plausible())
        .withColumn("index", index)
        .groupBy(
            date_of("event_time").alias("report_date"),
            congestion_level(F.col("index"), rules).alias("congestion_level"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_below_alert_speed(speed, rules)).alias("alerts"),
        )
        .withColumn("alert_share", F.col("alerts") / F.col("readings"))
    )


def intervention_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find junctions that required police intervention on consecutive days."""
    return find_streaks(read_input(spark, data_dir, "nightly_report"))


def alert_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily alerts and call-outs that alternative thresholds would have triggered."""
    return sweep_thresholds(read_input(spark, data_dir, "traffic_raw"))


def deployment_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well deploying police at the reported peak hour would cover next-day alerts."""
    readings = read_input(spark, data_dir, "traffic_raw")
    return evaluate_deployments(
        readings, read_input(spark, data_dir, "critical_traffic")
    )


def alert_level_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily agreement between the alert rule and congestion levels on what is critical."""
    return compare_alerts_with_levels(read_input(spark, data_dir, "traffic_raw"))
