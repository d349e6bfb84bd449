"""Removes duplicates caused by producer retries and replayed batches from stored readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.sources import layouts
from kerbflow.sources.inputs import read_date_range
from kerbflow.sources.schemas import INPUT_SCHEMAS
from kerbflow.sources.tables import output_table

DISTINCT_READINGS = layouts.partitioned_by_date(
    f"{INPUT_SCHEMAS['traffic_raw']}, copies bigint, conflicting boolean",
    "event_date",
    "event_time",
)


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the first stored row for each sensor and event time.

    ``copies`` counts the rows with that key, and ``conflicting`` is true if their values differ.
    """
    payload = F.struct("vehicle_count", "avg_speed", "junction_name")
    record = F.struct(
        "id", "ingest_time", "vehicle_count", "avg_speed", "junction_name"
    )
    return (
        readings.groupBy("event_time", "sensor_id")
        .agg(
            F.min(record).alias("first"),
            F.count("*").alias("copies"),
            (F.min(payload) != F.max(payload)).alias("conflicting"),
        )
        .select("sensor_id", "event_time", "first.*", "copies", "conflicting")
    )


def dedupe_stored_readings(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Write and return deduplicated readings for a date range (all dates by default)."""
    table = output_table(spark, out, "distinct_readings", DISTINCT_READINGS)
    readings = read_date_range(spark, data_dir, "traffic_raw", start_date, end_date)
    table.replace_partitions(deduplicate_readings(readings))
    return table.read().drop("event_date")
