"""Tests that cleaning shuffles most readings only once and does not depend on partitioning."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from kerbflow.functions.times import midnight
from kerbflow.plans.ingest import cleaning
from kerbflow.plans.ingest.cleaning import (
    CleaningThresholds,
    clean_readings_job,
    assign_reject_reasons,
)
from kerbflow.sources.inputs import read_input
from kerbflow.sql_definitions import get_definition
from tests.support.results import assert_matches_sql, collect_sorted, collect_rows
from tests.support.rows import DAY, at, reading, write_data_folder


def test_valid_readings_are_shuffled_once(spark, tmp_path, monkeypatch):
    rows = [reading(at("00:00") + timedelta(minutes=n), n % 7) for n in range(3000)]
    original_init = DataFrameWriter.__init__
    shuffle_counts = []

    def capture_large_write(writer: DataFrameWriter, df: DataFrame) -> None:
        if df.count() > len(rows) / 10:
            plan = df._jdf.queryExecution().executedPlan().toString()
            shuffle_counts.append(plan.count("Exchange"))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_large_write)
    summary_df = clean_readings_job(
        spark, write_data_folder(tmp_path, traffic_raw=rows)
    )
    assert collect_sorted(summary_df, "kept") == [(120,), (1440,), (1440,)]
    assert shuffle_counts == [1, 0]


@pytest.mark.parametrize("crowded_day", [40, 20_000])
def test_reject_reasons_are_independent_of_blocks_and_partitions(
    spark, tmp_path, monkeypatch, crowded_day
):
    monkeypatch.setattr("kerbflow.operators.blocks.CROWDED_DAY", crowded_day)
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 250)
    rng, rows = Random(1), []
    for sensor in "AB":
        runs = [
            [rng.randrange(3)] * rng.choice([1, 1, 1, 2, 5, 9, 10]) for _ in range(90)
        ]
        for step, count in enumerate(count for run in runs for count in run):
            event_time = at("00:00") + timedelta(minutes=10 * step)
            rows.append(reading(event_time, count, sensor=sensor))
            duplicate_count = 300 if step == 200 else rng.choice([0, 0, 0, 0, 1, 2])
            rows += [
                reading(event_time, rng.randrange(3), sensor=sensor)
                for _ in range(duplicate_count)
            ]
    rng.shuffle(rows)
    data_dir = write_data_folder(tmp_path, traffic_raw=rows)
    summary_df = clean_readings_job(spark, data_dir)
    assert_matches_sql(
        summary_df.columns,
        collect_rows(summary_df),
        data_dir,
        get_definition("clean_readings_job"),
    )


def test_readings_with_same_timestamp_are_distributed_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 1000)
    hot_key = {"sensor_id": F.lit("A"), "event_time": midnight(DAY)}
    skewed_df = spark.range(10_000).withColumns(hot_key)
    partition_sizes = collect_sorted(
        cleaning._partition_by_block_range(skewed_df)
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert max(partition_sizes) < (2500,)


def test_rows_with_null_or_duplicate_keys_are_validated_without_breaking_runs(
    spark, tmp_path
):
    cases = [
        (reading("1969-12-31 23:58", id=1), None),
        (reading("1969-12-31 23:59", id=2), "frozen"),
        (reading("1969-12-31 23:59", id=2), "frozen"),
        (reading("1970-01-01 00:00", id=3), "frozen"),
        (reading("1970-01-01 00:01", 7, id=4), None),
        (reading("1970-01-01 00:01", 7, id=5), "repeated"),
        *[(reading("08:00", 9, id=n, event_time=None), None) for n in (6, 7)],
        *[(reading("08:00", id=n, sensor=None), None) for n in (8, 9)],
    ]
    rows = [reading("1970-01-01 00:01", id=None), *[row for row, _ in cases]]
    readings = read_input(
        spark, write_data_folder(tmp_path, traffic_raw=rows), "traffic_raw"
    )
    actual = collect_sorted(
        assign_reject_reasons(readings, CleaningThresholds(frozen_readings=3)),
        "id",
        "reason",
    )
    assert actual == [(None, None), *[(row["id"], reason) for row, reason in cases]]
