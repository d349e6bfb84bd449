"""Quality checks for stored tables, whose writers can independently drop or replay batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.congestion import is_below_alert_speed
from kerbflow.functions.times import date_of
from kerbflow.rules import DEFAULT_RULES, Rules
from kerbflow.sources.inputs import read_input


def reconcile_alerts(
    readings: DataFrame, alerts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find missing or extra alerts by comparing them with readings per sensor and event time.

    A reading stored at exactly the critical speed may have been below it before rounding, so it
    allows an alert without requiring one.
    """
    speed = F.col("avg_speed")
    slow_count = F.col("slow_readings")
    boundary_count = F.col("edge_readings")
    alert_count = F.col("alerts")
    finding = F.when(alert_count < slow_count, "missing_alert").when(
        alert_count > slow_count + boundary_count, "extra_alert"
    )
    return (
        readings.filter(speed <= rules.critical_speed)
        .select("sensor_id", "event_time", "avg_speed")
        .unionByName(
            alerts.select("sensor_id", F.col("alert_time").alias("event_time")),
            allowMissingColumns=True,
        )
        .groupBy("sensor_id", "event_time")
        .agg(
            F.count_if(is_below_alert_speed(speed, rules)).alias("slow_readings"),
            F.count_if(speed == rules.critical_speed).alias("edge_readings"),
            F.count_if(speed.isNull()).alias("alerts"),
        )
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
    )


def measure_duplicate_inflation(
    readings: DataFrame, alerts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each sensor's daily totals before and after deduplication.

    ``false_intervention`` flags days that reach the police intervention threshold only because of
    duplicate alerts.
    """
    volumes = (
        readings.groupBy("sensor_id", "event_time")
        .agg(
            F.count("*").alias("copies"),
            F.sum("vehicle_count").alias("vehicles"),
            F.min_by("vehicle_count", "id").alias("first_count"),
        )
        .groupBy(date_of("event_time").alias("report_date"), "sensor_id")
        .agg(
            F.sum("copies").alias("readings"),
            F.count("*").alias("distinct_readings"),
            F.sum("vehicles").alias("total_vehicles"),
            F.sum("first_count").alias("distinct_vehicles"),
        )
    )
    alert_counts = alerts.groupBy(
        date_of("alert_time").alias("report_date"), "sensor_id"
    ).agg(
        F.count("*").alias("alerts"),
        F.count_distinct("alert_time").alias("distinct_alerts"),
    )
    threshold = rules.intervention_alerts
    return (
        volumes.join(alert_counts, ["report_date", "sensor_id"], "left")
        .fillna(0, ["alerts", "distinct_alerts"])
        .withColumn(
            "false_intervention",
            (F.col("alerts") >= threshold) & (F.col("distinct_alerts") < threshold),
        )
    )


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the readings table and the alert table."""
    readings = read_input(spark, data_dir, "traffic_raw")
    return reconcile_alerts(readings, read_input(spark, data_dir, "critical_traffic"))


def replay_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows inflate the daily totals and alert counts."""
    readings = read_input(spark, data_dir, "traffic_raw")
    return measure_duplicate_inflation(
        readings, read_input(spark, data_dir, "critical_traffic")
    )
