"""Backfills alerts from batches dropped by the alert writer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.congestion import is_below_alert_speed
from kerbflow.operators.messages import to_alerts
from kerbflow.operators.ranking import first_per_key
from kerbflow.rules import DEFAULT_RULES, Rules
from kerbflow.sources import layouts
from kerbflow.sources.inputs import read_input
from kerbflow.sources.tables import output_table


def rebuild_missing_alerts(
    readings: DataFrame, alerts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one alert per sensor and timestamp that has a slow stored reading but no alert.

    Each alert is derived from the matching reading with the lowest ``id`` and reuses that ``id``.
    """
    reading_key = ["event_time", "sensor_id"]
    slow_readings = first_per_key(
        readings.filter(is_below_alert_speed(F.col("avg_speed"), rules)),
        reading_key,
        ["id"],
    )
    alert_keys = alerts.select("alert_time", "sensor_id").toDF(*reading_key).distinct()
    unmatched = slow_readings.join(alert_keys, reading_key, "left_anti")
    return to_alerts(
        unmatched.withColumn("exact_speed", F.col("avg_speed")), "id", rules=rules
    )


def restore_missing_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the missing alerts, including their index and text, to a table and return them."""
    table = output_table(spark, out, "restored_alerts", layouts.ALERTS)
    readings = read_input(spark, data_dir, "traffic_raw")
    restored = rebuild_missing_alerts(
        readings, read_input(spark, data_dir, "critical_traffic")
    )
    table.replace_all(restored)
    return table.read().select(*restored.columns).withColumnRenamed("id", "reading_id")
