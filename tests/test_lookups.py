"""Tests for partition pruning in lookups on date-partitioned tables."""

from datetime import timedelta
from pathlib import Path

import pytest
from kerbflow.plans.congestion.windows import build_windows
from kerbflow.plans.reports.nightly import report_restate_late
from kerbflow.sources import layouts
from kerbflow.sources.inputs import input_path, register_views
from kerbflow.sources.tables import Table
from tests.support.results import collect_sorted
from tests.support.rows import DAY, at, make_dataframe, reading, report_row

TIMES = [at("12:00") - timedelta(hours=12 * step) for step in range(8)]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """Write four date partitions of two readings each, then corrupt the oldest two partitions."""
    readings_df = make_dataframe(spark, "traffic_raw", map(reading, TIMES))
    tables = {
        "traffic_raw": (layouts.READINGS, readings_df),
        "congestion_windows": (layouts.WINDOWS, build_windows(readings_df)),
        "nightly_report": (
            layouts.REPORTS,
            make_dataframe(spark, "nightly_report", [report_row()]),
        ),
    }
    for name, (layout, df) in tables.items():
        Table(spark, input_path(tmp_path, name), layout).append(df)
    Path(input_path(tmp_path, "critical_traffic")).mkdir()
    for path in tmp_path.glob("*/*=2025-03-1[56]/part-*"):
        path.write_text("corrupted for the test")
    return str(tmp_path)


def test_restatement_reads_only_partitions_with_reports(spark, folder):
    assert collect_sorted(report_restate_late(spark, folder), "total_vehicles_day") == [
        (100,)
    ]


def test_date_filter_on_view_prunes_partitions(spark, folder):
    register_views(spark, folder)
    assert (
        spark.sql(f"SELECT id FROM traffic_raw WHERE event_date = '{DAY}'").count() == 2
    )
