"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
import os
from argparse import Namespace
from collections.abc import Callable
from datetime import date, timedelta
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from kerbflow.catalog import SIDE_STREAMS, discover_queries
from kerbflow.functions.times import utc_today
from kerbflow.operators.messages import encode
from kerbflow.plans.ingest.migration import import_database, read_report_folder
from kerbflow.plans.reports import nightly as reports
from kerbflow.plans.reports.retention import expire_report_dates
from kerbflow.rules import Rules
from kerbflow.sources import relations
from kerbflow.sources.database import Database, DatabaseTable
from kerbflow.sources.inputs import (
    input_path,
    read_date_range,
    read_input,
    register_views,
    stream_input,
)
from kerbflow.sources.kafka import KafkaTopic
from kerbflow.sources.tables import output_table
from kerbflow.streaming.archiving import archive_dates, compact
from kerbflow.streaming.live_job import LiveTables, run_live_job
from kerbflow.streaming.metrics import BATCHES, batch_report

# Database credentials are read from environment variables to keep them off the command line.
CREDENTIAL_ENV_VARS = {"user": "KERBFLOW_DB_USER", "password": "KERBFLOW_DB_PASSWORD"}

_PARSERS = {date: date.fromisoformat, int: int, str: str}


class UsageError(ValueError):
    """Raised when arguments parse successfully but are invalid for the command."""


def _parse_rules(args: Namespace) -> Rules:
    try:
        return Rules(**{name: int(value) for name, value in args.rule})
    except (TypeError, ValueError) as error:
        raise UsageError(f"bad --rule: {error}") from error


def _resolve_today(args: Namespace) -> date:
    return args.today or utc_today()


def _build_database(args: Namespace) -> Database | None:
    if not args.jdbc_url:
        return None
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(args.jdbc_url, credentials)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, dict(args.kafka_option)).stream(spark)
    if args.data:
        return stream_input(spark, args.data, "sensor_messages", args.bytes_per_batch)
    raise UsageError("name the messages with --kafka or --data")


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


def _parse_query_argument(query_fn: Callable, name: str, raw_value: str) -> object:
    param = inspect.signature(query_fn).parameters.get(name)
    param_types = (
        (get_args(param.annotation) or [param.annotation]) if param else [None]
    )
    if param_types[0] not in _PARSERS:
        raise UsageError(f"{query_fn.__name__} has no setting {name}")
    try:
        return _PARSERS[param_types[0]](raw_value)
    except ValueError as error:
        raise UsageError(f"bad value for {name}: {error}") from error


def live(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the readings, congestion windows and alerts tables."""
    messages = _read_message_stream(spark, args)
    rules = _parse_rules(args)
    tables = LiveTables.at(spark, args.out, _build_database(args))
    metrics = output_table(spark, args.out, "batches", BATCHES)
    run_live_job(messages, tables, rules, live=not args.drain, metrics=metrics)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a side stream that updates its output table from the topic."""
    side_stream = SIDE_STREAMS[args.name]
    if side_stream.lookups and not args.data:
        raise UsageError(
            f"{args.name} needs --data with {', '.join(side_stream.lookups)}"
        )
    messages = _read_message_stream(spark, args)
    lookups = [read_input(spark, args.data, name) for name in side_stream.lookups]
    kwargs = {"rules": _parse_rules(args)} if side_stream.follows_rules else {}
    table = output_table(spark, args.out, args.name, side_stream.layout)
    side_stream.start(
        messages, *lookups, table, live=not args.drain, **kwargs
    ).awaitTermination()


def batches(spark: SparkSession, args: Namespace) -> None:
    """Show input, output and dropped row counts for each micro-batch of a live job."""
    tables = LiveTables.at(spark, args.data)
    batch_metrics = output_table(spark, args.data, "batches", BATCHES).read()
    report = batch_report(batch_metrics, tables.windows.read(), tables.alerts.read())
    _save_or_show(report.orderBy("started_at", ascending=False), args)


def nightly(spark: SparkSession, args: Namespace) -> None:
    """Build, store and export the report for one date, then expire old exports."""
    today = _resolve_today(args)
    run_date = args.date or today - timedelta(days=1)
    if args.archive:
        archive_dates(LiveTables.at(spark, args.data), args.archive, run_date, run_date)
    source_dir = args.archive or args.data
    readings, alerts = reports.read_report_inputs(spark, source_dir, run_date, run_date)
    store = reports.ReportStore.at(spark, args.out)
    report = reports.run_nightly(
        readings, alerts, store, run_date, today, _parse_rules(args)
    )
    if database := _build_database(args):
        DatabaseTable(spark, database, relations.REPORTS).insert_missing(report)


def catchup(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing nightly reports and expire old exports."""
    store = reports.ReportStore.at(spark, args.out)
    for name in reports.backfill_missing_reports(
        args.data, store, args.today, _parse_rules(args)
    ):
        print(f"made {name}")


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the report table for a range of dates."""
    readings, alerts = reports.read_report_inputs(
        spark, args.data, args.first, args.last
    )
    store = reports.ReportStore.at(spark, args.out)
    reports.backfill(readings, alerts, store.reports, _parse_rules(args))


def restate(spark: SparkSession, args: Namespace) -> None:
    """Restate stored and exported reports to include late-arriving data."""
    store = reports.ReportStore.at(spark, args.out)
    for day in reports.restate_stale_reports(
        args.data, store, args.first, args.last, _parse_rules(args)
    ):
        print(f"restated {day}")


def expire(spark: SparkSession, args: Namespace) -> None:
    """Remove dates older than the retention period from the report table."""
    table = reports.ReportStore.at(spark, args.out).reports
    for day in expire_report_dates(
        table, _resolve_today(args), _parse_rules(args).retention_days
    ):
        print(f"expired {day}")


def archive(spark: SparkSession, args: Namespace) -> None:
    """Compact a date range of the live tables or a side stream's table into an archive folder."""
    date_range = args.date or args.first, args.date or args.last
    if args.stream:
        table = output_table(
            spark, args.data, args.stream, SIDE_STREAMS[args.stream].layout
        )
        row_counts = {
            args.stream: compact(table, f"{args.out}/{args.stream}", *date_range)
        }
    else:
        row_counts = archive_dates(
            LiveTables.at(spark, args.data), args.out, *date_range
        )
    for name, row_count in row_counts.items():
        print(f"{name}: {row_count} rows")


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Import existing database tables or a folder of CSV reports into a data folder."""
    database = _build_database(args)
    if not (database or args.reports):
        raise UsageError("name the history with --jdbc-url or --reports")
    if database:
        for name, result in import_database(
            spark, database, args.out, dict(args.table)
        ).items():
            print(f"{name}: {result.added} new rows")
            for day, (expected, actual) in result.differences.items():
                print(
                    f"{name} differs on {day}: {expected} rows in the database, {actual} imported"
                )
    if args.reports:
        read_report_folder(spark, args.reports).write.parquet(
            input_path(args.out, "report_lines")
        )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish stored readings to Kafka as sensor messages."""
    readings = read_date_range(spark, args.data, "traffic_raw", args.first, args.last)
    KafkaTopic(args.kafka, args.topic, dict(args.kafka_option)).publish(
        encode(readings)
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data folder."""
    query_fn = discover_queries()[args.name]
    kwargs = {
        name: _parse_query_argument(query_fn, name, value) for name, value in args.set
    }
    _save_or_show(query_fn(spark, args.data, **kwargs), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement on the tables of a data folder."""
    register_views(spark, args.data)
    _save_or_show(spark.sql(args.statement), args)
