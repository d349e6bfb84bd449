"""Tests for incremental imports of database rows into tables."""

import pytest
from kerbflow.plans.ingest.migration import ImportResult, import_rows
from kerbflow.sources import layouts
from kerbflow.sources.tables import Table
from tests.support.results import collect_sorted
from tests.support.rows import at, make_dataframe, reading, report_row


def test_incremental_import_adds_only_new_ids_and_reports_count_mismatches(
    spark, tmp_path
):
    table = Table(
        spark, f"{tmp_path}/readings", layouts.partitioned_by_batch(layouts.READINGS)
    )
    rows = [
        reading("2025-03-01 07:00", id=1),
        reading("07:00", id=5),
        reading("07:00", id=6),
    ]
    source_df = make_dataframe(spark, "traffic_raw", rows)
    assert import_rows(source_df.filter("id = 5"), table) == ImportResult(1, {})
    assert import_rows(source_df, table) == ImportResult(2, {})
    files_before = set(tmp_path.rglob("*.parquet"))
    assert import_rows(source_df.filter("id > 1"), table) == ImportResult(
        0, {"2025-03-01": (0, 1)}
    )
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert collect_sorted(table.read(), *source_df.columns) == collect_sorted(source_df)


def test_import_does_not_restore_expired_reports(spark, tmp_path):
    source_df = make_dataframe(spark, "nightly_report", [report_row()])
    import_rows(source_df, Table(spark, f"{tmp_path}/reports", layouts.REPORTS))
    table = Table(spark, f"{tmp_path}/reports", layouts.REPORTS)
    table.retire(table.partitions())
    assert import_rows(source_df, table) == ImportResult(0, {})
    assert table.read().isEmpty()
