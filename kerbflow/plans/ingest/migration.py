"""Migrates historical data from a legacy database and CSV reports into a data folder."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import pack_id
from kerbflow.plans.reports.exporting import ReportFolder
from kerbflow.session import materialize, temporary_tables
from kerbflow.sources import layouts
from kerbflow.sources.database import Database
from kerbflow.sources.files import Folder, escape_glob
from kerbflow.sources.inputs import input_path
from kerbflow.sources.tables import Table, exclude_retired_partitions

# Low bits of line_no that hold the position within a part file; the high bits hold the part number.
_POSITION_BITS = 40

_HISTORY_LAYOUTS = {
    "traffic_raw": layouts.partitioned_by_batch(layouts.READINGS),
    "critical_traffic": layouts.partitioned_by_batch(layouts.ALERTS),
    "congestion_windows": layouts.partitioned_by_batch(layouts.WINDOW_VERSIONS),
    "nightly_report": layouts.REPORTS,
}


@dataclass(frozen=True)
class ImportResult:
    """The number of rows ``added`` by an import, and any remaining row count mismatches.

    ``differences`` maps each mismatched date to its (database, target table) row counts.
    """

    added: int
    differences: Mapping[str | None, tuple[int, int]]


def _read_imported_rows(table: Table) -> DataFrame:
    """Read rows imported from a database, excluding those written by the live or nightly job."""
    df = table.read().filter(F.isnotnull("id"))
    return df.filter("batch_id = -1") if "batch_id" in df.columns else df


def _find_count_mismatches(
    source: DataFrame, table: Table
) -> dict[str | None, tuple[int, int]]:
    partition_date = F.col(table.layout.partition_by[0]).cast("string").alias("day")
    is_source = F.col("is_source")
    mismatches = (
        source.select(partition_date, F.lit(True).alias("is_source"))
        .union(_read_imported_rows(table).select(partition_date, F.lit(False)))
        .groupBy("day")
        .agg(
            F.count_if(is_source).alias("expected"),
            F.count_if(~is_source).alias("found"),
        )
        .filter("expected != found")
    )
    return {
        row.day: (row.expected, row.found)
        for row in mismatches.orderBy("day").collect()
    }


def import_rows(source: DataFrame, table: Table) -> ImportResult:
    """Append ``source`` rows whose ``id`` is not in the table, then compare row counts per date.

    Uses an anti join rather than a high-water mark, since a slow transaction can commit a low id
    after higher ones. The source is snapshotted, so concurrent inserts are not reported as
    mismatches. Retired date partitions are excluded.
    """
    with temporary_tables():
        snapshot = materialize(table.conform(source.drop("batch_id")), "snapshot")
        snapshot = exclude_retired_partitions(snapshot, Folder(table.spark, table.path))
        added = table.append(
            snapshot.join(_read_imported_rows(table).select("id"), "id", "left_anti")
        )
        return ImportResult(added, _find_count_mismatches(snapshot, table))


def import_database(
    spark: SparkSession,
    database: Database,
    out: str,
    table_names: Mapping[str, str] | None = None,
) -> dict[str, ImportResult]:
    """Incrementally import the four tables of ``database``, each of which has a serial ``id``.

    ``table_names`` optionally maps target table names to source table names. Rows of the three live
    tables are written as batch -1, so a live job can keep writing to ``out`` between imports.
    """
    return {
        name: import_rows(
            database.read(spark, (table_names or {}).get(name, name), split_by="id"),
            Table(spark, input_path(out, name), layout),
        )
        for name, layout in _HISTORY_LAYOUTS.items()
    }


def read_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV reports as rows of a ``report_lines`` table.

    A report is a single file, or a subfolder of numbered part files that each repeat the header.
    Large files are read in splits. Lines are numbered within each split, starting from its byte
    offset, so line numbers increase monotonically through the report but may have gaps.
    """
    lines = spark.read.text(escape_glob(folder), recursiveFileLookup=True)
    part_number = F.regexp_extract(
        "_metadata.file_name", "^part-([0-9]+)-", 1
    ).try_cast("bigint")
    split_window = Window.partitionBy("file_name", "part", "file_block_start").orderBy(
        "read_order"
    )
    return (
        lines.select(
            Folder(spark, folder).entry_of_row().alias("file_name"),
            F.zeroifnull(part_number).alias("part"),
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("read_order"),
            "value",
        )
        .filter(F.col("file_name").isin(ReportFolder(spark, folder).names()))
        .withColumn(
            "place", F.col("file_block_start") + F.row_number().over(split_window)
        )
        .filter("part = 0 OR place > 1")
        .select(
            "file_name",
            pack_id(F.col("part"), F.col("place"), _POSITION_BITS).alias("line_no"),
            F.col("value").alias("line_text"),
        )
    )
