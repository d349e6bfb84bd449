"""Compact streaming output tables, which accumulate small files with every micro-batch."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.dates import dates_between
from kerbflow.plans.congestion.windows import get_latest_versions
from kerbflow.session import work_folder
from kerbflow.sources.inputs import input_path
from kerbflow.sources.tables import Table
from kerbflow.streaming.live_job import OUTPUTS, LiveTables, drain


def archive_table(table: Table, path: str) -> Table:
    """Return the archive at ``path`` for a streaming ``table``, partitioned by date only."""
    if table.layout.partition_by[1:] != ("batch_id",):
        raise ValueError(f"{table.path} is not kept by date and batch")
    columns = table.layout.columns.removesuffix(", batch_id bigint")
    partition_cols = table.layout.partition_by[:1]
    layout = replace(
        table.layout, columns=columns, partition_by=partition_cols, key=(), gather=True
    )
    archive = Table(table.spark, path, layout)
    if archive.has_stream_progress():
        raise ValueError(
            f"{archive.path} belongs to a live job and cannot be an archive"
        )
    return archive


def compact(
    table: Table,
    path: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> int:
    """Compact a date range (default: all dates) into the archive at ``path``; return the row count.

    Each date is rebalanced into well-sized files, and change logs keep only the latest row per key.
    The source table is not modified, so a rerun picks up late-arriving data.
    """
    df = table.read_partitions(dates_between(table.partitions(), start_date, end_date))
    return archive_table(table, path).replace_partitions(df)


def _tables_by_name(tables: LiveTables) -> dict[str, Table]:
    return {
        "traffic_raw": tables.readings,
        "congestion_windows": tables.windows,
        "critical_traffic": tables.alerts,
    }


def archive_dates(
    tables: LiveTables,
    archive_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> dict[str, int]:
    """Compact a date range of the live tables into ``archive_dir``; return row counts by table.

    The nightly job and queries over long date ranges should use it as their data directory.
    """
    return {
        name: compact(table, input_path(archive_dir, name), start_date, end_date)
        for name, table in _tables_by_name(tables).items()
    }


def summarise_archive(tables: LiveTables, archive_dir: str) -> DataFrame:
    """Summarise the archived readings, windows and alerts by date and sensor."""
    key_cols = ["archive_date", "sensor_id"]
    readings, window_versions, alerts = (
        archive_table(table, input_path(archive_dir, name))
        .read()
        .withColumnRenamed(table.layout.partition_by[0], "archive_date")
        for name, table in _tables_by_name(tables).items()
    )
    readings = readings.groupBy(key_cols).agg(
        F.count("*").alias("readings"),
        F.sum("vehicle_count").alias("total_vehicles"),
        F.sum(F.col("avg_speed").cast("decimal(8,2)")).alias("speed_sum"),
        F.max("event_time").alias("last_event_time"),
    )
    is_critical = F.col("congestion_level") == "CRITICAL"
    windows = (
        get_latest_versions(window_versions)
        .groupBy(key_cols)
        .agg(
            F.count("*").alias("window_count"),
            F.count_if(is_critical).alias("critical_windows"),
        )
    )
    alerts = alerts.groupBy(key_cols).agg(F.count("*").alias("alerts"))
    return (
        readings.join(windows, key_cols, "left")
        .join(alerts, key_cols, "left")
        .fillna(0)
    )


def archive_live_tables(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Run the live job, compact its tables into a date-partitioned archive and return a summary."""
    out = out or work_folder(spark, "live")
    tables = drain(spark, data_dir, out, *OUTPUTS)
    archive_dates(tables, f"{out}/archive", start_date, end_date)
    return summarise_archive(tables, f"{out}/archive")
