"""Recovers quarantined messages that can be repaired without imputing a measurement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.congestion import is_below_alert_speed
from kerbflow.operators import messages as codec
from kerbflow.operators.joins import join_skewed
from kerbflow.operators.messages import MESSAGE_KEY, READING_FIELDS
from kerbflow.operators.payloads import quoted_count
from kerbflow.plans.ingest.loading import load_topic
from kerbflow.rules import DEFAULT_RULES, Rules
from kerbflow.session import materialize, temporary_tables, work_folder
from kerbflow.sources import layouts
from kerbflow.sources.inputs import read_input
from kerbflow.sources.schemas import (
    INPUT_SCHEMAS,
    JUNCTION_NAME_LENGTH,
    SENSOR_ID_LENGTH,
)
from kerbflow.sources.tables import Table, output_table

RECOVERED_READINGS = layouts.partitioned_by_date(
    f"{INPUT_SCHEMAS['traffic_raw']}, mended array<string>",
    "event_date",
    "event_time",
    "ingest_time",
)


def repair_messages(quarantined: DataFrame, sites: DataFrame) -> DataFrame:
    """Decode and repair quarantined messages, returning those that then pass validation.

    An invalid sensor id falls back to the message key, a junction name to the name in ``sites``,
    and an event time to the broker time. A quoted vehicle count is parsed as a number. The
    ``mended`` column lists the repaired fields.
    """
    field_checks = {
        "sensor_id": F.char_length("sensor_id") <= SENSOR_ID_LENGTH,
        "junction_name": F.char_length("junction_name") <= JUNCTION_NAME_LENGTH,
        "event_time": F.isnotnull("event_time"),
        "vehicle_count": F.isnotnull("vehicle_count"),
    }
    invalid_fields = [
        F.when(is_valid, None).otherwise(name)
        for name, is_valid in field_checks.items()
    ]
    cleaned = (
        codec.decode(quarantined)
        .filter("is_object")
        .withColumn("mended", F.array_compact(F.array(*invalid_fields)))
        .withColumns(
            {
                name: F.when(is_valid, F.col(name))
                for name, is_valid in field_checks.items()
            }
        )
        .withColumn("sensor_id", F.coalesce("sensor_id", "msg_key"))
    )
    site_names = sites.select("sensor_id", F.col("junction_name").alias("listed_name"))
    repaired = join_skewed(cleaned, site_names, ["sensor_id"], "left").withColumns(
        {
            "junction_name": F.coalesce("junction_name", "listed_name"),
            "event_time": F.coalesce("event_time", "broker_time"),
            "vehicle_count": F.coalesce("vehicle_count", quoted_count()),
        }
    )
    return repaired.filter(codec.reject_reason().isNull())


def recover_messages(
    quarantined: DataFrame,
    sites: DataFrame,
    readings: Table,
    alerts: Table,
    rules: Rules = DEFAULT_RULES,
) -> int:
    """Idempotently insert repaired readings and their alerts; return the number of new readings."""
    with temporary_tables():
        repaired = repair_messages(quarantined, sites).withColumn("id", codec.row_id())
        repaired = materialize(repaired.drop("msg_value"), "mended")
        slow_readings = repaired.filter(
            is_below_alert_speed(F.col("exact_speed"), rules)
        )
        alerts.insert_missing(codec.to_alerts(slow_readings, "id", rules=rules), ["id"])
        return readings.insert_missing(
            repaired.withColumn("avg_speed", codec.stored_speed()), ["id"]
        )


def quarantine_repair(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Reprocess the topic's quarantined messages and return the recovery status of each."""
    out = out or work_folder(spark, "repair")
    quarantined = load_topic(spark, data_dir, out).read()
    readings = output_table(spark, out, "recovered_readings", RECOVERED_READINGS)
    alerts = output_table(spark, out, "recovered_alerts", layouts.ALERTS)
    recover_messages(
        quarantined, read_input(spark, data_dir, "sensor_sites"), readings, alerts
    )
    is_recovered = F.isnotnull("mended")
    return (
        quarantined.withColumn("id", codec.row_id())
        .join(readings.read(), "id", "left")
        .join(alerts.read().select("id", "alert_time"), "id", "left")
        .select(
            *MESSAGE_KEY,
            is_recovered.alias("recovered"),
            *READING_FIELDS,
            F.when(is_recovered, F.isnotnull("alert_time")).alias("alerted"),
        )
    )
