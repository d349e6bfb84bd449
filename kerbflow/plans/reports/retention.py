"""Expires reports that are older than the retention period."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import presets
from kerbflow.functions.labels import report_file_date
from kerbflow.operators.dates import dates_between
from kerbflow.plans.reports.exporting import ReportFolder
from kerbflow.rules import DEFAULT_RULES
from kerbflow.sources import layouts
from kerbflow.sources.inputs import read_input
from kerbflow.sources.schemas import INPUT_SCHEMAS
from kerbflow.sources.tables import Layout, Table, output_table

log = logging.getLogger(__name__)

RETENTION_DAYS = DEFAULT_RULES.retention_days

ARCHIVE = Layout(f"{INPUT_SCHEMAS['report_lines']}, file_date date", ("file_date",))


def is_expired(date_col: Column, today: date, keep_days: int) -> Column:
    """Check whether ``date_col`` is more than ``keep_days`` before ``today``. Nulls never expire."""
    return date_col.isNotNull() & (date_col < today - timedelta(days=keep_days))


def expire_report_dates(
    reports: Table, today: date, keep_days: int = RETENTION_DAYS
) -> list[str]:
    """Retire expired report partitions and return their dates. No data is read or rewritten."""
    expired_dates = dates_between(
        reports.partitions(), None, today - timedelta(days=keep_days + 1)
    )
    reports.retire(expired_dates)
    log.info("%d dates have expired in %s", len(expired_dates), reports.path)
    return expired_dates


def expire_exports(
    exports: ReportFolder, today: date, keep_days: int = RETENTION_DAYS
) -> list[str]:
    """Retire CSV exports whose file name contains an expired date, and return their names."""
    file_names = F.lit(exports.names()).cast("array<string>")
    expired_col = F.filter(
        file_names, lambda name: is_expired(report_file_date(name), today, keep_days)
    )
    expired_names = (
        exports.spark.range(1, numPartitions=1).select(expired_col).first()[0]
    )
    exports.retire(expired_names)
    log.info("%d reports have expired in %s", len(expired_names), exports.path)
    return expired_names


def archive_unexpired_files(
    lines: DataFrame, archive: Table, today: date, keep_days: int = RETENTION_DAYS
) -> DataFrame:
    """Archive the unexpired files in ``lines`` and return each file's status and line counts."""
    file_date = report_file_date(F.col("file_name"))
    is_file_expired = is_expired(F.col("file_date"), today, keep_days)
    archive.replace_partitions(
        lines.withColumn("file_date", file_date).filter(~is_file_expired)
    )
    source_counts = lines.groupBy("file_name").agg(F.count("*").alias("line_count"))
    archived_counts = (
        archive.read().groupBy("file_name").agg(F.count("*").alias("lines_left"))
    )
    return (
        source_counts.join(archived_counts, "file_name", "left")
        .withColumn("file_date", file_date)
        .select(
            "file_name",
            "file_date",
            is_file_expired.alias("removed"),
            "line_count",
            "lines_left",
        )
        .fillna(0, ["lines_left"])
    )


def report_retention(
    spark: SparkSession,
    data_dir: str,
    today: date = presets.DAY_AFTER_RUN,
    keep_days: int = RETENTION_DAYS,
    out: str | None = None,
) -> DataFrame:
    """Archive the unexpired CSV reports and return a per-file retention summary."""
    archive = output_table(spark, out, f"archive-{today}-{keep_days}", ARCHIVE)
    return archive_unexpired_files(
        read_input(spark, data_dir, "report_lines"), archive, today, keep_days
    )


def report_table_retention(
    spark: SparkSession,
    data_dir: str,
    today: date = presets.TABLE_CLEANUP_DATE,
    keep_days: int = RETENTION_DAYS,
    out: str | None = None,
) -> DataFrame:
    """Drop expired partitions from a copy of the report table and return the remaining rows."""
    stored_df = read_input(spark, data_dir, "nightly_report")
    reports = output_table(spark, out, "reports", layouts.REPORTS)
    if reports.is_empty():
        reports.append(stored_df)
    expire_report_dates(reports, today, keep_days)
    return reports.read().select(*stored_df.columns)
