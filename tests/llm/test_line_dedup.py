"""Tests for line deduplication and the sorted runs in its persistent index."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from kerbflow.llm.line_dedup import dedup_lines, dedup_new_batch
from kerbflow.llm.line_index import LineIndex
from tests.llm.support import collect_by_id, get_physical_plan, table
from tests.support.results import collect_sorted

SHARED_LINE = "twenty code points ."
LINE_HASH_SCHEMA = "hash_high bigint, hash_low bigint, doc_id bigint"


@pytest.mark.parametrize("batches", [1, 5])
def test_line_in_three_documents_is_kept_only_in_last(spark, batches):
    short_line = SHARED_LINE[1:]
    two_doc_line = "a line that only two documents hold"
    accented_line = "étés " * 5
    texts = {
        1: f"{SHARED_LINE}\n{short_line}\n{two_doc_line}\n{two_doc_line}\n{accented_line}",
        2: f" {SHARED_LINE.upper()}\t\r\n{short_line}\n{SHARED_LINE}\n{accented_line.upper()}",
        3: SHARED_LINE,
        4: None,
        9: f"{SHARED_LINE}\n{short_line}\n{SHARED_LINE}\n{two_doc_line}\n{accented_line}\n",
    }
    result = dedup_lines(table(spark, texts.items()), batches=batches)
    assert collect_by_id(result, "n_lines", "n_dropped", "text") == {
        1: (5, 1, f"{short_line}\n{two_doc_line}\n{two_doc_line}\n{accented_line}"),
        2: (4, 2, f"{short_line}\n{accented_line.upper()}"),
        3: (1, 1, ""),
        4: (1, 0, ""),
        9: (6, 0, texts[9]),
    }


def test_duplicate_ids_count_once_and_null_id_sorts_first(spark):
    other_line = "another line that is long enough"
    rows = [(1, SHARED_LINE)] * 3 + [(2, SHARED_LINE)]
    rows += [
        (None, other_line),
        (5, other_line),
        (5, f"x\n{other_line}"),
        (6, other_line),
    ]
    result = collect_sorted(
        dedup_lines(table(spark, rows), batches=2), "doc_id", "text"
    )
    assert result == [(None, ""), *rows[:4], (5, ""), (5, "x"), (6, other_line)]


def test_index_compacts_runs_by_level_and_skips_known_duplicates(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_documents=2, fan_in=2)
    for batch_id in range(5):
        index.add(
            table(spark, [(7, 7, 100 - batch_id), (8, batch_id, 1)], LINE_HASH_SCHEMA),
            batch_id,
        )
    assert [(run.level, run.first, run.last) for run in index.runs()] == [
        (2, 0, 3),
        (0, 4, 4),
    ]
    assert len(list(Path(tmp_path).iterdir())) == 2
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/{index.runs()[1].name}")) == [
        (8, 4, 1, 1)
    ]
    assert collect_sorted(
        index.repeated(table(spark, [(7, 7, 1), (8, 0, 1)], LINE_HASH_SCHEMA))
    ) == [(7, 7, 100)]


def test_sort_merge_join_does_not_shuffle_or_sort_stored_runs(
    spark, tmp_path, monkeypatch
):
    index = LineIndex(spark, str(tmp_path), buckets=3)
    index.add(table(spark, [(1, 1, 1)], LINE_HASH_SCHEMA), 0)
    plans = []
    monkeypatch.setattr(
        DataFrameWriter,
        "saveAsTable",
        lambda writer, *_, path: plans.append(get_physical_plan(writer._df)),
    )
    index.add(table(spark, [(1, 1, 2)], LINE_HASH_SCHEMA), 1)
    _, join_line, *child_lines = plans[0].splitlines()
    run_plan = "\n".join(
        line for line in child_lines if not line.lstrip().startswith(":")
    )
    assert "SortMergeJoin" in join_line and "LeftAnti" in join_line
    assert "Bucketed: true" in run_plan
    assert "Exchange" not in run_plan and "Sort" not in run_plan


def test_index_persists_across_jobs_and_batch_replay_is_idempotent(spark, tmp_path):
    def run_dedup(doc_id: int, batch_id: int) -> str:
        index = LineIndex(spark, os.path.relpath(tmp_path), fan_in=2)
        return (
            dedup_new_batch(table(spark, [(doc_id, SHARED_LINE)]), index, batch_id)
            .first()
            .text
        )

    (tmp_path / "level0-batches0to0-buckets2-unfinished").mkdir()
    assert [run_dedup(9, 0), run_dedup(8, 1), run_dedup(8, 1), run_dedup(7, 2)] == [
        SHARED_LINE,
        SHARED_LINE,
        SHARED_LINE,
        "",
    ]
    assert (
        len(list(tmp_path.glob("level0-batches0to0-*"))) == 2
    ), "earlier jobs' files stay"
