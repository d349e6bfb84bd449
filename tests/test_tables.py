"""Tests for output tables, input data directories and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from kerbflow.plans.ingest.deduplication import (
    deduplicate_readings,
    dedupe_stored_readings,
)
from kerbflow.session import materialize, shared_folder, temporary_tables
from kerbflow.sources import layouts
from kerbflow.sources.inputs import input_path, read_date_range
from kerbflow.sources.tables import Layout, RetiredPartitionError, Table
from kerbflow.streaming.state import BatchStateStore
from tests.support.results import data_files, collect_sorted
from tests.support.rows import DAY, at, make_dataframe, reading

TABLE_SCHEMA = "name string, amount int, day date"
MONDAY = date(2025, 3, 17)
TUESDAY = date(2025, 3, 18)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, f"{tmp_path}/table", Layout(TABLE_SCHEMA, ("day",)))
    table.append(
        make_dataframe(
            spark, TABLE_SCHEMA, [("a", 1, MONDAY), ("b", 2, TUESDAY), ("c", 3, None)]
        )
    )
    return table


def upsert_batch(table: Table, batch_df, batch_id: int, key_cols: list[str]) -> int:
    return table.merge_batch(
        batch_df,
        batch_id,
        lambda stored_df, new_df: stored_df.join(
            new_df, key_cols, "left_anti"
        ).unionByName(new_df),
    )


def test_replace_all_clears_partitions_missing_from_input(spark, table):
    table.replace_all(make_dataframe(spark, TABLE_SCHEMA, [("d", 4, TUESDAY)]))
    assert collect_sorted(spark.read.parquet(table.path), "name") == [("d",)]


def test_replace_partitions_overwrites_only_input_partitions(spark, table):
    assert (
        table.replace_partitions(
            make_dataframe(spark, TABLE_SCHEMA, [("d", 4, TUESDAY)])
        )
        == 1
    )
    assert collect_sorted(table.read(), "name") == [("a",), ("c",), ("d",)]


def test_empty_input_writes_no_files(spark, table):
    files_before = data_files(table)
    empty_df = make_dataframe(spark, TABLE_SCHEMA, [])
    assert table.replace_partitions(empty_df) == table.append(empty_df) == 0
    assert upsert_batch(table, empty_df, 0, ["name"]) == 0
    assert data_files(table) == files_before


def test_insert_missing_skips_existing_keys_including_null_partition(spark, table):
    df = make_dataframe(
        spark, TABLE_SCHEMA, [("a", 9, MONDAY), ("c", 9, None), ("e", 5, MONDAY)]
    )
    assert [table.insert_missing(df, ["name"]) for _ in range(2)] == [1, 0]
    assert collect_sorted(table.read(), "name", "amount") == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("e", 5),
    ]


def test_small_insert_writes_one_file_regardless_of_shuffle_partitions(
    spark, table, settings
):
    settings({"spark.sql.shuffle.partitions": "50"})
    files_before = data_files(table)
    df = make_dataframe(spark, TABLE_SCHEMA, [(f"n{i}", 1, MONDAY) for i in range(200)])
    table.insert_missing(df.distinct(), ["name"])
    assert len(data_files(table) - files_before) == 1


def test_replay_completes_merge_after_crash_during_overwrite(spark, table, monkeypatch):
    def delete_partition_and_crash(df):
        for path in Path(table.path).glob(f"day={MONDAY}/part-*"):
            path.unlink()
        raise OSError("power cut")

    batch_df = make_dataframe(spark, TABLE_SCHEMA, [("e", 5, MONDAY)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "replace_partitions", delete_partition_and_crash)
        upsert_batch(table, batch_df, 4, ["name"])
    upsert_batch(table, batch_df, 4, ["name"])
    assert collect_sorted(table.read(), "name") == [("a",), ("b",), ("c",), ("e",)]


def test_retire_deletes_partition_from_current_run(spark, table):
    table.retire([MONDAY])
    assert collect_sorted(spark.read.parquet(table.path), "name") == [("b",), ("c",)]
    assert table.retired() == []


def test_retire_soft_deletes_partition_from_earlier_run(spark, table):
    reopened_table = Table(spark, table.path, table.layout)
    reopened_table.append(make_dataframe(spark, TABLE_SCHEMA, [("d", 4, MONDAY)]))
    files_before = data_files(table)
    reopened_table.retire([MONDAY])
    assert collect_sorted(reopened_table.read(), "name") == [("b",), ("c",)]
    assert reopened_table.read_partitions([MONDAY]).isEmpty()
    assert reopened_table.retired() == [str(MONDAY)]
    with pytest.raises(RetiredPartitionError):
        reopened_table.insert_missing(
            make_dataframe(spark, TABLE_SCHEMA, [("a", 9, MONDAY)]), ["name"]
        )
    assert data_files(table) == files_before


def test_batch_state_is_visible_only_to_next_batch_and_its_replay(spark, table):
    state_store = BatchStateStore(table, "amount int")
    for batch_id, amounts in enumerate([[1], [2], []]):
        state_store.save(
            make_dataframe(spark, "amount int", [(amount,) for amount in amounts]),
            batch_id,
        )
    assert collect_sorted(state_store.before(2)) == [(2,)]
    assert collect_sorted(state_store.before(3)) == []
    assert table.read().count() == 3


def test_read_date_range_prunes_partitions(spark, tmp_path):
    table = Table(
        spark,
        input_path(tmp_path, "traffic_raw"),
        layouts.partitioned_by_batch(layouts.READINGS),
    )
    times = ["2025-03-17 23:59:59.999999", "00:00", "2025-03-19 00:00"]
    table.append_batch(make_dataframe(spark, "traffic_raw", map(reading, times)), 0)
    single_day_df = read_date_range(spark, str(tmp_path), "traffic_raw", DAY, DAY)
    assert collect_sorted(single_day_df, "event_time") == [(at("00:00"),)]
    assert len(single_day_df.inputFiles()) == 1
    assert read_date_range(spark, str(tmp_path), "traffic_raw", DAY, None).count() == 2
    assert (
        read_date_range(
            spark, str(tmp_path), "traffic_raw", None, date(2024, 1, 1)
        ).count()
        == 0
    )


def test_deduplication_is_idempotent(spark, folders, tmp_path):
    first_run_rows = collect_sorted(
        dedupe_stored_readings(spark, folders["awkward"], out=str(tmp_path))
    )
    rerun_df = dedupe_stored_readings(
        spark, folders["awkward"], DAY, DAY, str(tmp_path)
    )
    assert collect_sorted(rerun_df) == first_run_rows
    assert deduplicate_readings(rerun_df).count() == len(first_run_rows)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert files and all(shared_dir in path for path in files)


def test_temporary_tables_cleans_up_only_tables_created_in_scope(spark):
    outer_files = materialize(spark.range(3), "numbers").inputFiles()
    with temporary_tables():
        temp_files = materialize(spark.range(3), "numbers").inputFiles()
    assert [
        Path(urlparse(files[0]).path).exists() for files in (outer_files, temp_files)
    ] == [True, False]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
