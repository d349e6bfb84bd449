"""Contract tests for document operators: nulls, duplicates, name collisions and empty input."""

import pytest
from pyspark.sql import functions as F

from kerbflow.llm.decontamination import find_contamination
from kerbflow.llm.jaccard_join import similarity_classes
from kerbflow.llm.language_id import identify_languages, train_language_models
from kerbflow.llm.licences import scan_licences
from kerbflow.llm.line_dedup import dedup_lines
from kerbflow.llm.mixing import cycling_weights, plan_mix
from kerbflow.llm.personal_data import (
    find_personal_data,
    label_by_patterns,
    train_tagger,
)
from kerbflow.llm.quality import assess_quality
from kerbflow.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import random_text, table

COLUMNS = "row_no int, doc_id bigint, text string, lang string, source string"
ROWS = [
    (0, 1, random_text(1, 60), "aa", "s"),
    (1, 1, random_text(1, 60), "aa", "s"),
    (2, 1, random_text(2, 60), "bb", "s"),
    (3, None, None, None, None),
    (4, None, "", "aa", "s"),
    (5, -(2**63), "\n \n\x00😀", "aa", None),
    (6, 2**63 - 1, "x" * 300_000, None, "t"),
]
# Column names that operators use internally, plus names that are tricky to reference.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "words",
    "line",
    "key",
    "host",
    "length",
    "draw",
    "_work0",
    "_WORK1",
    "a.b",
]

# Maps each operator name to the operator and one of its output columns.
OPERATORS = {
    "mixing": (lambda docs: plan_mix(docs, cycling_weights(2, 1)), "taken"),
    "toxicity": (
        lambda docs: score_toxicity(
            docs, train_toxicity(docs, docs.selectExpr("doc_id", "row_no % 2 AS toxic"))
        ),
        "score",
    ),
    "personal_data": (
        lambda docs: find_personal_data(docs, train_tagger(label_by_patterns(docs))),
        "spans",
    ),
    "quality": (assess_quality, "kept"),
    "language": (
        lambda docs: identify_languages(docs, train_language_models(docs)),
        "lang_pred",
    ),
    "line_dedup": (dedup_lines, "n_dropped"),
    "contamination": (
        lambda docs: find_contamination(
            docs, docs.withColumnRenamed("row_no", "item_id")
        ),
        "n_hit",
    ),
    "licences": (scan_licences, "terms"),
    "jaccard_join": (similarity_classes, "n_links"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(spark, name):
    operator, result_column = OPERATORS[name]
    extra_columns = [
        F.lit("mine").alias(column)
        for column in [*CONFLICTING_COLUMN_NAMES, result_column]
    ]
    result = operator(table(spark, ROWS, COLUMNS).select("*", *extra_columns))
    rows = sorted(result.collect(), key=lambda row: row.row_no)
    assert len(set(result.columns)) == len(result.columns)
    assert [row.row_no for row in rows] == list(range(len(ROWS)))
    assert all(
        row[column] == "mine" for row in rows for column in CONFLICTING_COLUMN_NAMES
    )
    assert all(row[result_column] not in (None, "mine") for row in rows)
    assert rows[0][1:] == rows[1][1:]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, result_column = OPERATORS[name]
    result = operator(table(spark, [], COLUMNS))
    assert result_column in result.columns
    assert result.collect() == []
