"""Parses archived CSV reports into typed rows and reconciles them with the report table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.labels import parse_hour_label, parse_yes_no, report_file_date
from kerbflow.functions.times import parse_iso_date
from kerbflow.operators.ranking import first_per_key
from kerbflow.plans.reports.building import (
    REPORT_FIELDS,
    REPORT_KEY,
    REPORT_VALUES,
    get_latest_reports,
)
from kerbflow.plans.reports.exporting import CSV_DIALECT, CSV_FIELDS
from kerbflow.plans.reports.retention import ARCHIVE
from kerbflow.session import cached, materialize, work_folder
from kerbflow.sources.inputs import read_input
from kerbflow.sources.schemas import MEAN_COUNT_TYPE, REPORT_COLUMNS, SPEED_TYPE
from kerbflow.sources.tables import Layout, Table, output_table

LINE_KEY = ["file_name", "line_no"]

IMPORTED_REPORTS = Layout(
    f"file_name string, line_no bigint, {REPORT_COLUMNS}", ("report_date",), gather=True
)

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(CSV_FIELDS) - 1}}}\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(?:\.[0-9]{1,2})?\z"


def _parse_number(text: Column, pattern: str, number_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(number_type))


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Parse archived CSV lines into typed report columns, flagging valid rows with ``is_good``.

    Empty lines and headers are skipped. Spark's CSV parser tolerates stray quotes and extra fields,
    and its casts round and trim, so formats are validated before conversion.
    """
    text = F.col("line_text")
    string_schema = ", ".join(f"{name} string" for name in CSV_FIELDS)
    record = F.col("record")
    fields = {
        "report_date": parse_iso_date(record["report_date"]),
        "sensor_id": F.nullif(record["sensor_id"], F.lit("")),
        "junction_name": F.nullif(record["junction_name"], F.lit("")),
        "peak_hour": parse_hour_label(record["peak_hour_label"]),
        "peak_vehicle_count": _parse_number(
            record["avg_vehicles_peak_hour"], _DECIMAL_PATTERN, MEAN_COUNT_TYPE
        ),
        "peak_avg_speed": _parse_number(
            record["avg_speed_peak_hour_kmh"], _DECIMAL_PATTERN, SPEED_TYPE
        ),
        "total_vehicles_day": _parse_number(
            record["total_vehicles_day"], _INTEGER_PATTERN, "bigint"
        ),
        "alert_count_day": _parse_number(
            record["critical_alerts_day"], _INTEGER_PATTERN, "int"
        ),
        "intervention_needed": parse_yes_no(record["intervention_needed"]),
    }
    csv_record = F.when(
        text.rlike(_RECORD_PATTERN), F.from_csv(text, string_schema, CSV_DIALECT)
    )
    return (
        lines.filter((text != "") & ~text.startswith("report_date,"))
        .withColumn("record", csv_record)
        .withColumns(fields)
        .withColumn("is_good", F.least(*[F.isnotnull(name) for name in fields]))
        .drop("record")
    )


def import_reports(lines: DataFrame, reports: Table, quarantine: Table) -> None:
    """Idempotently insert valid lines into ``reports`` and malformed lines into ``quarantine``."""
    with cached(parse_report_lines(lines)) as parsed:
        reports.insert_missing(parsed.filter("is_good"), LINE_KEY)
        with_file_date = parsed.withColumn(
            "file_date", report_file_date(F.col("file_name"))
        )
        quarantine.insert_missing(with_file_date.filter(~F.col("is_good")), LINE_KEY)


def reconcile_exports(lines: DataFrame, stored_reports: DataFrame) -> DataFrame:
    """Find mismatches between archived reports and the report table for dates present in both.

    For each date and sensor, the last valid line in that date's file is compared with the latest
    stored row. ``finding`` is ``not_exported``, ``not_stored`` or ``differs``, and ``fields`` lists
    the columns that differ.
    """
    matches_file_date = F.col("report_date") == report_file_date(F.col("file_name"))
    parsed = materialize(parse_report_lines(lines).drop("line_text"), "parsed-lines")
    valid_lines = parsed.filter(F.col("is_good") & matches_file_date)
    last_lines = first_per_key(valid_lines, REPORT_KEY, [F.desc("line_no")])

    def prepare_join_side(alias: str, df: DataFrame, other_df: DataFrame) -> DataFrame:
        overlap_df = df.join(
            other_df.select("report_date").distinct(), "report_date", "left_semi"
        )
        return overlap_df.select(*REPORT_KEY, F.struct(*REPORT_VALUES).alias(alias))

    exported, stored = F.col("line"), F.col("row")
    finding = F.when(exported.isNull(), "not_exported").when(
        stored.isNull(), "not_stored"
    )
    diff_fields = F.concat_ws(
        ",", *[F.when(exported[name] != stored[name], name) for name in REPORT_VALUES]
    )
    return (
        prepare_join_side("line", last_lines, stored_reports)
        .join(
            prepare_join_side("row", get_latest_reports(stored_reports), last_lines),
            REPORT_KEY,
            "full",
        )
        .filter(~exported.eqNullSafe(stored))
        .select(
            *REPORT_KEY,
            finding.otherwise("differs").alias("finding"),
            diff_fields.alias("fields"),
        )
    )


def report_csv_import(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Import the report archive into new tables, and return the valid rows."""
    out = out or work_folder(spark, "import")
    reports = output_table(spark, out, "imported_reports", IMPORTED_REPORTS)
    quarantine = output_table(spark, out, "damaged_lines", ARCHIVE)
    import_reports(read_input(spark, data_dir, "report_lines"), reports, quarantine)
    return reports.read().select(*LINE_KEY, *REPORT_FIELDS)


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the reports sent to the police and the report table."""
    lines = read_input(spark, data_dir, "report_lines")
    return reconcile_exports(lines, read_input(spark, data_dir, "nightly_report"))
