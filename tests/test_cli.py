"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from kerbflow import cli
from kerbflow.plans.reports.importing import report_csv_import
from kerbflow.plans.reports.nightly import ReportStore
from tests.support.results import collect_sorted
from tests.support.rows import (
    DAY,
    FileStreamSource,
    at,
    make_dataframe,
    message,
    reading,
    report_row,
    write_data_folder,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command, *extra_args: cli.main([*command.split(), *extra_args])


def test_pipeline_runs_end_to_end_from_topic_to_report(spark, run, tmp_path, capsys):
    FileStreamSource(spark, tmp_path).deliver(
        message("08:00", 10, 11.5), message("17:00", 90)
    )
    out_dir = f"{tmp_path}/out"
    archive_dir = f"{tmp_path}/archive"
    assert (
        run(f"live --data {tmp_path} --out {out_dir} --drain --rule critical_speed=12")
        == 0
    )
    assert (
        run(
            f"nightly --data {out_dir} --out {out_dir} --today 2025-03-19 --archive {archive_dir}"
        )
        == 0
    )
    exported_df = spark.read.csv(
        f"{out_dir}/exports/traffic_report_{DAY}.csv", header=True
    )
    assert collect_sorted(exported_df, "peak_hour_label", "critical_alerts_day") == [
        ("17:00 - 18:00", "1")
    ]

    assert run(f"archive --data {out_dir} --out {archive_dir} --date {DAY}") == 0
    assert run(f"backfill --data {archive_dir} --out {archive_dir} --first {DAY}") == 0
    assert (
        run(
            f"sql --data {archive_dir}",
            "SELECT total_vehicles_day * 1234 FROM nightly_report",
        )
        == 0
    )
    assert run(f"batches --data {out_dir}") == 0
    assert (
        run(f"catchup --data {archive_dir} --out {archive_dir} --today 2025-03-25") == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "traffic_raw: 2 rows" in stdout and "123400" in stdout and "|windows" in stdout
    )
    assert f"made traffic_report_{DAY}.csv" in stdout


def test_reports_are_restated_migrated_and_expired(spark, run, tmp_path, capsys):
    data_dir = write_data_folder(tmp_path, traffic_raw=[reading("13:00")])
    out_dir = f"{tmp_path}/out"
    stale_report_df = make_dataframe(
        spark, "nightly_report", [report_row(generated_at=at("12:00"))]
    )
    ReportStore.at(spark, out_dir).reports.append(stale_report_df)
    assert run(f"restate --data {data_dir} --out {out_dir}") == 0
    assert run(f"migrate --reports {out_dir}/exports --out {out_dir}") == 0
    assert (
        run(f"expire --out {out_dir} --today 2025-03-21 --rule retention_days=2") == 0
    )
    assert capsys.readouterr().out == f"restated {DAY}\nexpired {DAY}\n"
    imported_rows = collect_sorted(
        report_csv_import(spark, out_dir), "file_name", "line_no", "peak_hour"
    )
    assert imported_rows == [(f"traffic_report_{DAY}.csv", 2, 13)]


def test_side_stream_loads_lookup_tables_from_data_folder(
    spark, run, folders, tmp_path
):
    assert (
        run(f"stream districts --data {folders['small']} --out {tmp_path} --drain") == 0
    )
    assert spark.read.parquet(f"{tmp_path}/districts").count() > 0


def test_query_accepts_typed_settings(spark, run, folders, tmp_path):
    command = f"query latest_readings --data {folders['small']} --save {tmp_path}/saved"
    assert run(f"{command} --set count=3") == 0
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/saved"), "place") == [
        (1,),
        (2,),
        (3,),
    ]


def test_list_prints_query_descriptions(run, capsys):
    assert run("list") == 0
    assert "latest_readings: The newest stored readings.\n" in capsys.readouterr().out


def test_nightly_without_readings_exits_with_error(run, folders, tmp_path, capsys):
    assert run(f"nightly --data {folders['empty']} --out {tmp_path} --date {DAY}") == 1
    assert f"no readings for {DAY}" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("live --out unused", "--kafka or --data"),
        ("migrate --out unused", "--jdbc-url or --reports"),
        ("stream districts --kafka broker --out unused", "needs --data"),
        ("query alerts_today --data unused --set colour=red", "no setting colour"),
        ("query alerts_today --data unused --set today=soon", "bad value for today"),
        ("query alerts_today --data unused --set today", "expected NAME=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, line, complaint):
    with pytest.raises(SystemExit):
        run(line)
    assert complaint in capsys.readouterr().err
