"""Traffic conditions before and after each alert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import whole_seconds_between
from kerbflow.operators.timelines import with_first_event_after, with_trailing_totals
from kerbflow.operators.totals import mean_speed, mean_vehicles
from kerbflow.sources.inputs import read_input

_ALERT_COLUMNS = ["id", "sensor_id", "alert_time"]


def summarize_pre_alert_traffic(
    alerts: DataFrame, readings: DataFrame, span_minutes: int = 15
) -> DataFrame:
    """Return each alert with its sensor's mean traffic over the preceding ``span_minutes``."""
    pre_alert_totals = with_trailing_totals(
        alerts.select(*_ALERT_COLUMNS), "alert_time", readings, span_minutes
    )
    return pre_alert_totals.select(
        *_ALERT_COLUMNS,
        F.coalesce("readings", F.lit(0)).alias("readings_before"),
        mean_vehicles().alias("avg_vehicles_before"),
        mean_speed().alias("avg_speed_before"),
    )


def measure_recovery(
    alerts: DataFrame, readings: DataFrame, recovery_speed: int = 25
) -> DataFrame:
    """Find when each alert's sensor next reports at least ``recovery_speed``, with no time limit."""
    free_flow_readings = readings.filter(F.col("avg_speed") >= recovery_speed)
    recoveries = with_first_event_after(
        alerts.select(*_ALERT_COLUMNS), "alert_time", free_flow_readings, "recovered_at"
    )
    return recoveries.withColumn(
        "recovery_seconds",
        whole_seconds_between(F.col("alert_time"), F.col("recovered_at")),
    )


def alert_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the 15 minutes before each alert to tell sudden stops from gradual build-ups."""
    alerts = read_input(spark, data_dir, "critical_traffic")
    return summarize_pre_alert_traffic(
        alerts, read_input(spark, data_dir, "traffic_raw")
    )


def alert_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long the junction took to return to free flow after each alert."""
    alerts = read_input(spark, data_dir, "critical_traffic")
    return measure_recovery(alerts, read_input(spark, data_dir, "traffic_raw"))
