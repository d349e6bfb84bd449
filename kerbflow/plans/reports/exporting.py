"""Exports reports as CSV, one report per date."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions import labels
from kerbflow.plans.reports.building import get_latest_reports
from kerbflow.session import materialize, empty_dataframe, temporary_tables, work_folder
from kerbflow.sources.files import RETIRED_MARKER, Folder, escape_glob
from kerbflow.sources.inputs import read_input

# Column names and types of an exported report, in header order.
CSV_FIELDS = {
    "report_date": "date",
    "sensor_id": "string",
    "junction_name": "string",
    "peak_hour_label": "string",
    "avg_vehicles_peak_hour": "double",
    "avg_speed_peak_hour_kmh": "double",
    "total_vehicles_day": "bigint",
    "critical_alerts_day": "int",
    "intervention_needed": "string",
    "recommendation": "string",
}

# RFC 4180: quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CSV_COLUMNS = ", ".join(map(" ".join, CSV_FIELDS.items()))
_CSV_OPTIONS = {**CSV_DIALECT, "header": "true", "multiLine": "true", "lineSep": "\n"}

_MAX_NAME_BYTES = 255
_MAX_CONCURRENT_REPORTS = 16


def format_report_for_export(report: DataFrame) -> DataFrame:
    """Convert report rows to the export schema, with ``file_name`` as the first column."""
    return report.select(
        labels.report_file_name(F.col("report_date")).alias("file_name"),
        "report_date",
        "sensor_id",
        "junction_name",
        labels.hour_label(F.col("peak_hour")).alias("peak_hour_label"),
        F.col("peak_vehicle_count").cast("double").alias("avg_vehicles_peak_hour"),
        F.col("peak_avg_speed").cast("double").alias("avg_speed_peak_hour_kmh"),
        "total_vehicles_day",
        F.col("alert_count_day").alias("critical_alerts_day"),
        labels.format_yes_no(F.col("intervention_needed")).alias("intervention_needed"),
        labels.recommendation(F.col("intervention_needed")).alias("recommendation"),
    )


class ReportFolder:
    """A directory of exported reports, each stored at ``<path>/<name>``.

    A report is a subdirectory of part files, ordered by file name. It has one part file per
    ``rows_per_part`` rows, so only very large reports have more than one.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_part: int = 1_000_000
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()
        self._rows_per_part = rows_per_part

    @property
    def path(self) -> str:
        """The directory path."""
        return self._folder.path

    def names(self) -> list[str]:
        """List all reports not marked as retired, regardless of their name format."""
        folder = self._folder
        return [
            name for name in folder.entries() if not folder.has(name, RETIRED_MARKER)
        ]

    def export(self, report: DataFrame) -> list[str]:
        """Write or overwrite one CSV report per date in ``report``, and return their names."""

        def build_csv_writer(df: DataFrame) -> DataFrameWriter:
            writer = df.select(*CSV_FIELDS).write.mode("overwrite")
            return writer.format("csv").options(**_CSV_OPTIONS)

        return self._write_each(
            format_report_for_export(report), "sensor_id", build_csv_writer
        )

    def restore(self, lines: DataFrame) -> list[str]:
        """Restore reports from a ``report_lines`` table, skipping invalid file names.

        Fails if a report already exists, so that restored data can never overwrite one.
        """

        def build_text_writer(df: DataFrame) -> DataFrameWriter:
            return df.select(F.coalesce("line_text", F.lit(""))).write.format("text")

        is_valid_length = F.octet_length("file_name") <= _MAX_NAME_BYTES
        is_valid_name = is_valid_length & ~F.col("file_name").rlike(
            r"[/\x00]|^\.{0,2}\z"
        )
        return self._write_each(
            lines.filter(is_valid_name), "line_no", build_text_writer
        )

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the named reports (all by default), with ``file_name`` as the first column."""
        report_names = self.names() if names is None else names
        paths = [escape_glob(f"{self.path}/{name}") for name in report_names]
        if not paths:
            return empty_dataframe(self.spark, f"file_name string, {_CSV_COLUMNS}")
        df = self.spark.read.load(paths, "csv", _CSV_COLUMNS, **_CSV_OPTIONS)
        df = df.select(self._folder.entry_of_row().alias("file_name"), *CSV_FIELDS)
        # CSV does not distinguish empty strings from nulls, and these columns are never null.
        return df.fillna("", ["sensor_id", "junction_name"])

    def retire(self, names: Iterable[str]) -> None:
        """Delete the named reports if this instance wrote them; otherwise mark them for purging."""
        for name in names:
            self._folder.retire(name)

    def _write_each(
        self,
        df: DataFrame,
        sort_key: str,
        build_writer: Callable[[DataFrame], DataFrameWriter],
    ) -> list[str]:
        """Write each report in a separate Spark job.

        Rows are first materialized in ``file_name`` order, so each job reads only its own rows.
        """

        def write_report(name: str, row_count: int) -> str:
            report_df = sorted_df.filter(F.col("file_name") == name)
            partitioned_df = report_df.repartitionByRange(
                math.ceil(row_count / self._rows_per_part), sort_key
            )
            build_writer(partitioned_df.sortWithinPartitions(sort_key)).save(
                f"{self.path}/{name}"
            )
            return name

        with temporary_tables(), self._folder.adding():
            sorted_df = materialize(df.orderBy("file_name", sort_key), "reports")
            row_counts = sorted_df.groupBy("file_name").count().collect()
            with ThreadPoolExecutor(_MAX_CONCURRENT_REPORTS) as pool:
                return sorted(pool.map(lambda row: write_report(*row), row_counts))


def report_csv_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the latest stored row per date and sensor, and read the reports back."""
    exports = ReportFolder(spark, f"{out or work_folder(spark, 'output')}/exports")
    exports.export(get_latest_reports(read_input(spark, data_dir, "nightly_report")))
    return exports.read()
