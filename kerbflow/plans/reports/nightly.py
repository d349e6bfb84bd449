"""Report table jobs: the nightly run, catch-up runs, backfills and restatements."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import presets
from kerbflow.functions.labels import REPORT_FILE_NAME
from kerbflow.functions.times import midnight, utc_now, utc_today
from kerbflow.operators.dates import between_dates, dates_between
from kerbflow.plans.reports.building import (
    REPORT_FIELDS,
    REPORT_KEY,
    REPORT_VALUES,
    build_report,
    daily_alert_counts,
    daily_peaks,
    flag_interventions,
    get_latest_reports,
)
from kerbflow.plans.reports.exporting import ReportFolder
from kerbflow.plans.reports.retention import expire_exports
from kerbflow.rules import DEFAULT_RULES, Rules
from kerbflow.session import cached, materialize, temporary_tables, work_folder
from kerbflow.sources import layouts
from kerbflow.sources.inputs import input_path, read_date_range, read_days, read_input
from kerbflow.sources.tables import Table

log = logging.getLogger(__name__)


class NoReadingsError(RuntimeError):
    """Raised when the report date has no readings, which suggests a stalled streaming job."""


@dataclass(frozen=True)
class ReportStore:
    """The report table and its CSV exports under a common base directory."""

    reports: Table
    exports: ReportFolder

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str) -> "ReportStore":
        """Return the store rooted at ``base_dir``."""
        return cls(
            Table(spark, input_path(base_dir, "nightly_report"), layouts.REPORTS),
            ReportFolder(spark, f"{base_dir}/exports"),
        )


def run_nightly(
    readings: DataFrame,
    alerts: DataFrame,
    store: ReportStore,
    run_date: date,
    today: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build, store and export the report for ``run_date``, then expire old exports.

    The job is idempotent: existing rows are preserved and the export is built from the stored rows,
    so it can be rerun after a failure in any step. Returns the stored rows for ``run_date``.
    """
    readings = between_dates(readings, "event_time", run_date, run_date)
    alerts = between_dates(alerts, "alert_time", run_date, run_date)
    with cached(build_report(readings, alerts, rules)) as report_df:
        sensor_count = report_df.count()
        if not sensor_count:
            raise NoReadingsError(f"there are no readings for {run_date}")
        inserted_count = store.reports.insert_missing(report_df, REPORT_KEY)
    log.info(
        "%s: %d sensors have readings, %d of them are new",
        run_date,
        sensor_count,
        inserted_count,
    )

    stored_df = get_latest_reports(store.reports.read_partitions([run_date]))
    store.exports.export(stored_df)
    expire_exports(store.exports, today, rules.retention_days)
    return stored_df


def backfill_missing_reports(
    data_dir: str,
    store: ReportStore,
    today: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> list[str]:
    """Backfill missing report exports, expire old ones, and return the new export names.

    A date is backfilled if it falls within the retention period before ``today`` (default: the
    current UTC date) and has readings but no export. All such dates are processed in one job.
    """
    today, existing_exports = today or utc_today(), set(store.exports.names())
    candidate_dates = (
        str(today - timedelta(days=offset))
        for offset in range(1, rules.retention_days + 1)
    )
    missing_dates = [
        day for day in candidate_dates if REPORT_FILE_NAME % day not in existing_exports
    ]
    with cached(
        build_report(
            *_read_inputs_for_days(store.reports.spark, data_dir, missing_dates), rules
        )
    ) as report_df:
        backfill_dates = store.reports.partitions_of(report_df)
        store.reports.insert_missing(report_df, REPORT_KEY)
    new_exports = store.exports.export(
        get_latest_reports(store.reports.read_partitions(backfill_dates))
    )
    expire_exports(store.exports, today, rules.retention_days)
    return new_exports


def backfill(
    readings: DataFrame, alerts: DataFrame, reports: Table, rules: Rules = DEFAULT_RULES
) -> int:
    """Rebuild and overwrite only the report partitions for dates in ``readings``, in one job."""
    return reports.replace_partitions(build_report(readings, alerts, rules))


def restate(
    stored_df: DataFrame,
    readings: DataFrame,
    alerts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the latest stored report rows, recomputing those affected by late-arriving data.

    Data is late if it was written after the report row or if either write time is null. Recomputed
    rows are flagged as ``restated`` and get a null ``id`` and a new ``generated_at``.
    """
    max_timestamp = midnight(date.max)
    readings = readings.withColumn(
        "ingest_time", F.coalesce("ingest_time", max_timestamp)
    )
    alerts = alerts.withColumn("created_at", F.coalesce("created_at", max_timestamp))
    peaks = daily_peaks(readings, greatest=["ingest_time"])
    alert_counts = daily_alert_counts(alerts, greatest=["created_at"])
    recomputed_df = flag_interventions(peaks, alert_counts, rules).select(
        *REPORT_KEY,
        F.struct(*REPORT_VALUES).alias("fresh"),
        F.greatest("ingest_time", "created_at").alias("last_written"),
    )
    is_late = F.isnull("generated_at") | (F.col("last_written") > F.col("generated_at"))
    is_stale = F.isnotnull("fresh") & is_late
    replacements = {name: F.col("fresh")[name] for name in REPORT_VALUES}
    replacements |= {"id": F.lit(None), "generated_at": utc_now()}
    return (
        get_latest_reports(stored_df)
        .join(recomputed_df, REPORT_KEY, "left")
        .select(
            *REPORT_KEY,
            *[
                F.when(is_stale, new_value).otherwise(F.col(name)).alias(name)
                for name, new_value in replacements.items()
            ],
            is_stale.alias("restated"),
        )
    )


def restate_stale_reports(
    data_dir: str,
    store: ReportStore,
    first: date | None = None,
    last: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> list[str]:
    """Overwrite and re-export only the partitions with stale rows, and return their dates.

    Only partitions from ``first`` to ``last`` are read. The export runs before the overwrite so
    that a retry after a failure still detects the rows as stale.
    """
    report_dates = dates_between(store.reports.partitions(), first, last)
    input_dfs = _read_inputs_for_days(store.reports.spark, data_dir, report_dates)
    with temporary_tables():
        restated_df = restate(
            store.reports.read_partitions(report_dates), *input_dfs, rules
        )
        restated_df = materialize(restated_df, "restated")
        stale_dates = sorted(
            store.reports.partitions_of(restated_df.filter("restated"))
        )
        corrected_df = restated_df.filter(F.col("report_date").isin(stale_dates))
        store.exports.export(corrected_df)
        store.reports.replace_partitions(corrected_df)
    return stale_dates


def _read_inputs_for_days(
    spark: SparkSession, data_dir: str, days: list[str]
) -> list[DataFrame]:
    return [
        read_days(spark, data_dir, name, days)
        for name in ("traffic_raw", "critical_traffic")
    ]


def read_report_inputs(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the readings and alerts for a date range."""
    readings = read_date_range(spark, data_dir, "traffic_raw", first, last)
    return readings, read_date_range(spark, data_dir, "critical_traffic", first, last)


def nightly_report_job(
    spark: SparkSession,
    data_dir: str,
    run_date: date = presets.RUN_DATE,
    today: date = presets.DAY_AFTER_RUN,
    out: str | None = None,
) -> DataFrame:
    """Run the nightly job end to end and return the report for ``run_date``."""
    store = ReportStore.at(spark, out or work_folder(spark, "nightly"))
    readings, alerts = read_report_inputs(spark, data_dir, run_date, run_date)
    return run_nightly(readings, alerts, store, run_date, today).select(*REPORT_FIELDS)


def nightly_report_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Backfill reports for a date range (default: all dates) and return the report table."""
    reports = ReportStore.at(spark, out or work_folder(spark, "backfill")).reports
    backfill(*read_report_inputs(spark, data_dir, first, last), reports)
    return reports.read().select(*REPORT_FIELDS)


def report_insert_new(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert missing (date, sensor) rows into a copy of the report table and return all rows."""
    reports = ReportStore.at(spark, out or work_folder(spark, "insert")).reports
    if reports.is_empty():
        reports.append(read_input(spark, data_dir, "nightly_report"))
    reports.insert_missing(
        build_report(*read_report_inputs(spark, data_dir)), REPORT_KEY
    )
    return reports.read().select(*REPORT_FIELDS, F.col("id").alias("stored_id"))


def report_restate_late(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the report table with its stale rows recomputed, and return it."""
    reports = ReportStore.at(spark, out or work_folder(spark, "restate")).reports
    stored_df = read_input(spark, data_dir, "nightly_report")
    input_dfs = _read_inputs_for_days(spark, data_dir, reports.partitions_of(stored_df))
    reports.replace_partitions(restate(stored_df, *input_dfs))
    return reports.read().select(*REPORT_FIELDS, F.isnull("id").alias("restated"))
