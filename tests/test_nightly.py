"""Tests for the nightly job, its CSV exports and report table maintenance."""

import csv
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from kerbflow.plans.ingest.migration import read_report_folder
from kerbflow.plans.reports.building import REPORT_FIELDS, build_report
from kerbflow.plans.reports.exporting import CSV_FIELDS, ReportFolder
from kerbflow.plans.reports.importing import report_csv_import
from kerbflow.plans.reports.nightly import (
    NoReadingsError,
    ReportStore,
    backfill_missing_reports,
    nightly_report_backfill,
    restate,
    restate_stale_reports,
    run_nightly,
)
from kerbflow.plans.reports.retention import expire_report_dates, report_table_retention
from kerbflow.sources.inputs import read_input
from kerbflow.sources.tables import RetiredPartitionError
from tests.support.results import data_files, collect_sorted
from tests.support.rows import (
    DAY,
    alert,
    at,
    make_dataframe,
    reading,
    report_row,
    write_data_folder,
)

TODAY = DAY + timedelta(days=1)


@pytest.fixture
def store(spark, tmp_path) -> ReportStore:
    return ReportStore.at(spark, f"{tmp_path}/out")


def create_input_dfs(spark, readings, alerts=()):
    return make_dataframe(spark, "traffic_raw", readings), make_dataframe(
        spark, "critical_traffic", alerts
    )


def list_exported_part_files(store: ReportStore, day: date) -> list[Path]:
    return sorted(Path(store.exports.path).glob(f"traffic_report_{day}.csv/part-*"))


def test_peak_is_busiest_hour_and_junction_with_means_rounded_half_even(spark):
    peak_readings = [reading("09:00", 65, 64.63)] * 4 + [
        reading("09:30", 64, 64.62)
    ] * 3
    peak_readings.append(reading("09:59:59.999999", 65, 64.62))
    ties = [{**row, "junction_name": "Zoo"} for row in peak_readings]
    ties += [
        {**row, "junction_name": "Abbey", "event_time": at("10:00")}
        for row in peak_readings
    ]
    report_df = build_report(
        *create_input_dfs(spark, [reading("08:00", 64), *peak_readings, *ties])
    )
    mean = Decimal("64.62")
    assert collect_sorted(report_df) == [
        (DAY, "A", "Mill Gate", 9, mean, mean, 3 * 517 + 64, 0, False)
    ]


def test_intervention_is_flagged_at_five_daily_alerts(spark):
    alerts = [alert("08:00", sensor) for sensor in "AAAABBBBBCCCCC"] + [
        alert("2025-03-19 00:00")
    ]
    report_df = build_report(
        *create_input_dfs(spark, [reading("08:00", sensor=s) for s in "AB"], alerts)
    )
    flags = collect_sorted(
        report_df, "sensor_id", "alert_count_day", "intervention_needed"
    )
    assert flags == [("A", 4, False), ("B", 5, True)]


def test_date_without_readings_fails_before_writing_output(spark, store):
    with pytest.raises(NoReadingsError):
        run_nightly(
            *create_input_dfs(spark, [reading("2025-03-17 23:59")]), store, DAY, TODAY
        )
    assert store.reports.is_empty() and store.exports.names() == []


def test_retry_preserves_existing_rows_and_exports_one_report(spark, store):
    initial_readings = [reading("23:10", 70, 37.4, "B", 'Old "Mill", East')]
    alerts = [alert("23:10", "B") for _ in range(5)]
    run_nightly(*create_input_dfs(spark, initial_readings, alerts), store, DAY, TODAY)
    late_readings = [
        reading("05:00", 200, sensor="B"),
        reading("00:10", 3, 55.55, "A "),
    ]
    stored_df = run_nightly(
        *create_input_dfs(spark, initial_readings + late_readings, alerts),
        store,
        DAY,
        TODAY,
    )

    assert (
        stored_df.filter("generated_at IS NOT NULL").count()
        == store.reports.read().count()
        == 2
    )
    [report_file] = list_exported_part_files(store, DAY)
    assert report_file.read_text().splitlines() == [
        ",".join(CSV_FIELDS),
        "2025-03-18,A ,Mill Gate,00:00 - 01:00,3.0,55.55,3,0,NO,Standard monitoring sufficient",
        '2025-03-18,B,"Old ""Mill"", East",23:00 - 24:00,70.0,37.4,70,5,YES,'
        "Deploy traffic police at peak hour",
    ]


def test_exports_expire_after_thirty_days(spark, store):
    old_rows = [report_row(TODAY - timedelta(days=age)) for age in (30, 31)]
    store.exports.export(make_dataframe(spark, "nightly_report", old_rows))
    run_nightly(*create_input_dfs(spark, [reading("08:00")]), store, DAY, TODAY)
    assert collect_sorted(store.exports.read(), "report_date") == [
        (date(2025, 2, 17),),
        (DAY,),
    ]
    assert sorted(path.name for path in Path(store.exports.path).iterdir()) == [
        "traffic_report_2025-02-17.csv",
        "traffic_report_2025-03-18.csv",
    ]


def test_expired_exports_from_previous_run_are_soft_deleted(spark, store, tmp_path):
    expired_date = TODAY - timedelta(days=31)
    store.exports.export(
        make_dataframe(spark, "nightly_report", [report_row(expired_date)])
    )
    reopened_store = ReportStore.at(spark, f"{tmp_path}/out")
    run_nightly(
        *create_input_dfs(spark, [reading("08:00")]), reopened_store, DAY, TODAY
    )
    assert reopened_store.exports.names() == ["traffic_report_2025-03-18.csv"]
    assert read_report_folder(spark, reopened_store.exports.path).count() == 2
    assert list_exported_part_files(store, expired_date)


def test_nightly_rejects_expired_date_and_exports_nothing(spark, store, tmp_path):
    store.reports.append(make_dataframe(spark, "nightly_report", [report_row()]))
    reopened_store = ReportStore.at(spark, f"{tmp_path}/out")
    expire_report_dates(reopened_store.reports, DAY + timedelta(days=31))
    with pytest.raises(RetiredPartitionError):
        run_nightly(
            *create_input_dfs(spark, [reading("08:00", 7)]), reopened_store, DAY, TODAY
        )
    assert reopened_store.exports.names() == []


def test_missing_reports_are_backfilled_once_and_existing_exports_are_preserved(
    spark, store, tmp_path
):
    retained_names = [".hidden", "_a [b]*: 5%+.csv", "traffic_report_2025-03-17.csv"]
    names = [*retained_names, "traffic_report_2025-02-16.csv", "..", "a/b", "x" * 256]
    lines = [
        (name, *line)
        for name in names
        for line in [(7, "last"), (1, "first"), (2, None)]
    ]
    store.exports.restore(make_dataframe(spark, "report_lines", lines))
    days = ["2025-02-16", "2025-02-17", "2025-03-17", "2025-03-18", "2025-03-19"]
    data_dir = write_data_folder(
        tmp_path, traffic_raw=[reading(f"{day} 08:00") for day in days]
    )

    backfilled_names = [
        "traffic_report_2025-02-17.csv",
        "traffic_report_2025-03-18.csv",
    ]
    assert [backfill_missing_reports(data_dir, store, TODAY) for _ in range(2)] == [
        backfilled_names,
        [],
    ]
    entries = {path.name: path for path in Path(store.exports.path).iterdir()}
    assert sorted(entries) == sorted(retained_names + backfilled_names)
    assert {
        next(entries[name].glob("part-*")).read_text() for name in retained_names
    } == {"first\n\nlast\n"}
    assert (
        store.reports.read().count()
        == store.exports.read(backfilled_names).count()
        == 2
    )


def test_only_large_reports_are_split_into_part_files_sorted_by_sensor(spark, store):
    sensors = [f"S{number * 7919 % 500}" for number in range(500)]
    rows = [report_row(sensor=sensor) for sensor in sensors]
    rows += [report_row(TODAY, sensor) for sensor in sensors[:200]]
    ReportFolder(spark, store.exports.path, 200).export(
        make_dataframe(spark, "nightly_report", rows)
    )
    assert len(list_exported_part_files(store, TODAY)) == 1
    lines = collect_sorted(read_report_folder(spark, store.exports.path))[:501]
    assert [text.split(",")[1] for _, _, text in lines] == [
        "sensor_id",
        *sorted(sensors),
    ]
    parts = [
        csv.DictReader(part.read_text().splitlines())
        for part in list_exported_part_files(store, DAY)
    ]
    assert len(parts) > 1
    assert [row["sensor_id"] for part in parts for row in part] == sorted(sensors)


def test_export_round_trips_and_import_is_idempotent(spark, store, tmp_path):
    report_df = make_dataframe(
        spark, "nightly_report", [report_row(junction_name=' "Café", 交差 ')]
    )
    store.exports.export(report_df)
    name = f"traffic_report_{DAY}.csv"
    lines = collect_sorted(read_report_folder(spark, store.exports.path))
    assert [line[:2] for line in lines] == [(name, 1), (name, 2)]
    lines += [(name, 3, ""), (name, 4, "cut,short")]
    data_dir = write_data_folder(tmp_path, report_lines=lines)
    for _ in range(2):
        imported_df = report_csv_import(spark, data_dir, out=str(tmp_path))
    assert collect_sorted(imported_df, *REPORT_FIELDS) == collect_sorted(
        report_df, *REPORT_FIELDS
    )
    malformed_df = spark.read.parquet(f"{tmp_path}/damaged_lines")
    assert collect_sorted(malformed_df, "file_name", "line_no", "line_text") == [
        lines[-1]
    ]


def test_report_line_order_is_preserved_across_file_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    expected_lines = [
        f"line {number}" if number % 7 else "" for number in range(1, 200)
    ]
    (tmp_path / "report.csv").write_text("\r\n".join(expected_lines))
    lines = collect_sorted(read_report_folder(spark, str(tmp_path)))
    assert lines[0] == ("report.csv", 1, "line 1")
    assert [text for _, _, text in lines] == expected_lines


def test_backfill_overwrites_only_requested_dates(spark, store, tmp_path):
    days = [DAY - timedelta(days=2), DAY - timedelta(days=1), DAY]
    store.reports.append(
        make_dataframe(
            spark, "nightly_report", [report_row(day, "OLD") for day in days]
        )
    )
    data_dir = write_data_folder(
        tmp_path, traffic_raw=[reading(f"{day} 08:00") for day in days]
    )
    reports_df = nightly_report_backfill(
        spark, data_dir, days[1], days[1], f"{tmp_path}/out"
    )
    assert collect_sorted(reports_df, "report_date", "sensor_id") == list(
        zip(days, ["OLD", "A", "OLD"])
    )


def test_restate_is_idempotent(spark):
    rows = [report_row(sensor=sensor, generated_at=at("12:00")) for sensor in "AB"]
    input_dfs = create_input_dfs(
        spark, [reading("12:00", sensor="A"), reading("12:00:01", sensor="B")]
    )
    first_run_df = restate(make_dataframe(spark, "nightly_report", rows), *input_dfs)
    second_run_df = restate(first_run_df.drop("restated"), *input_dfs)
    totals = collect_sorted(first_run_df, "sensor_id", "total_vehicles_day", "restated")
    assert totals == [("A", 9000, False), ("B", 50, True)]
    assert collect_sorted(second_run_df, *REPORT_FIELDS, "restated") == [
        (*row, False) for row in collect_sorted(first_run_df, *REPORT_FIELDS)
    ]


def test_only_dates_with_stale_rows_are_rewritten_and_exported(spark, store, tmp_path):
    rows = [
        report_row(day, generated_at=at("12:00"))
        for day in (DAY - timedelta(days=1), DAY)
    ]
    store.reports.append(make_dataframe(spark, "nightly_report", rows))
    files_before = data_files(store.reports)
    data_dir = write_data_folder(
        tmp_path, traffic_raw=[reading("2025-03-17 08:00"), reading("13:00")]
    )
    assert [restate_stale_reports(data_dir, store) for _ in range(2)] == [
        [str(DAY)],
        [],
    ]
    assert len(files_before & data_files(store.reports)) == 1
    assert collect_sorted(store.reports.read(), "total_vehicles_day") == [
        (50,),
        (9000,),
    ]
    assert collect_sorted(
        store.exports.read(), "report_date", "total_vehicles_day"
    ) == [(DAY, 50)]


def test_expired_report_dates_are_hidden_from_all_readers(spark, store, tmp_path):
    days = [TODAY - timedelta(days=age) for age in (31, 30, -5)]
    store.reports.append(make_dataframe(spark, "nightly_report", map(report_row, days)))
    assert [expire_report_dates(store.reports, TODAY) for _ in range(2)] == [
        [str(days[0])],
        [],
    ]
    input_df = read_input(spark, f"{tmp_path}/out", "nightly_report")
    for df in (store.reports.read(), input_df):
        assert collect_sorted(df, "report_date") == [(day,) for day in days[1:]]


def test_retention_excludes_expired_dates_from_output_table(spark, folders, tmp_path):
    retained_df = report_table_retention(spark, folders["small"], out=str(tmp_path))
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/reports"), *retained_df.columns
    ) == collect_sorted(retained_df)
    assert (
        0
        < retained_df.count()
        < read_input(spark, folders["small"], "nightly_report").count()
    )
