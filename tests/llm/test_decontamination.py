"""Tests for detecting and removing benchmark n-gram overlap in documents."""

from pathlib import Path

import pytest

from kerbflow.llm.decontamination import (
    ContaminationRules,
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from kerbflow.session import shared_folder
from tests.llm.support import collect_by_id, random_text, table

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = random_text("question", 20).split()


def question_excerpt(start: int, end: int) -> str:
    return " ".join(QUESTION[start:end])


@pytest.fixture
def benchmark(spark):
    items = [
        (10, question_excerpt(0, 20)),
        (10, question_excerpt(0, 20)),
        (9, "Où est-ce?"),
        (None, "no id"),
    ]
    return table(
        spark, [*items, (2, question_excerpt(7, 20)), (3, None), (4, "?!")], ITEM_SCHEMA
    )


@pytest.mark.parametrize("max_bytes", [10**6, 500])
def test_counts_matched_words_regardless_of_broadcast_threshold(
    spark, benchmark, max_bytes
):
    texts = {
        1: f"{random_text(1, 250)} {question_excerpt(0, 20).upper().replace(' ', ', ')}",
        2: f"{question_excerpt(0, 12)} x {question_excerpt(13, 20)}",
        3: f"{question_excerpt(0, 13)} {random_text(3, 247)}",
        4: f"{question_excerpt(0, 13)} {random_text(4, 248)}",
        5: "où est ce, OÙ EST CE, no id",
        6: None,
        7: f"{random_text(7, 60_000)} {question_excerpt(7, 20)}",
    }
    rules = ContaminationRules(max_broadcast_bytes=max_bytes)
    result = find_contamination(table(spark, texts.items()), benchmark, rules)
    assert collect_by_id(result, "n_words", "n_hit", "item_ids", "contaminated") == {
        1: (270, 20, [2, 10], True),
        2: (20, 0, [], False),
        3: (260, 13, [10], True),
        4: (261, 13, [10], False),
        5: (8, 5, [9], True),
        6: (0, 0, [], False),
        7: (60_013, 13, [2, 10], False),
    }


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    docs = table(
        spark,
        [
            (1, f"(Before:\n{question_excerpt(2, 17)}. After.)"),
            (2, "Clean."),
            (3, None),
        ],
    )
    assert collect_by_id(drop_contaminated(docs, benchmark), "text") == {
        2: "Clean.",
        3: None,
    }
    cleaned = collect_by_id(remove_benchmark_spans(docs, benchmark), "text")
    assert cleaned == {1: "(Before:\nAfter.)", 2: "Clean.", 3: None}


def test_shared_ngrams_match_once_and_report_all_item_ids(spark):
    def list_hit_paths() -> set[str]:
        folder = Path(shared_folder(spark).removeprefix("file:"))
        return set(map(str, folder.glob("kerbflow/benchmark-hits-*")))

    items = [
        (n, f"{question_excerpt(0, 20)} {random_text(n, 20)}") for n in range(300)
    ] + [(None, question_excerpt(0, 13))]
    docs = [(1, question_excerpt(0, 20)), (2, random_text(7, 20)), (3, items[8][1])]
    existing_paths = list_hit_paths()
    result = find_contamination(table(spark, docs), table(spark, items, ITEM_SCHEMA))
    all_ids = list(range(300))
    assert collect_by_id(result, "n_hit", "item_ids") == {
        1: (20, all_ids),
        2: (20, [7]),
        3: (40, all_ids),
    }
    assert spark.read.parquet(*list_hit_paths() - existing_paths).count() == 8 + 8 + 28


def test_empty_benchmark_drops_no_documents(spark):
    docs = table(spark, [(1, question_excerpt(0, 20))])
    assert drop_contaminated(docs, table(spark, [], ITEM_SCHEMA)).count() == 1
