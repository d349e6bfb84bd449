"""End-to-end tests for the corpus pipeline, using documents that exercise every stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from kerbflow.llm.corpus import read_table
from kerbflow.session import materialize
from tests.llm.support import collect_by_id, random_text, write_corpus

FOOTER = random_text("footer", 8)
QUOTE = random_text("quote", 9)
QUESTION = random_text("question", 20)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {n: f"{random_text(n, 80)}\n{FOOTER}" for n in range(4)}
    texts |= {n: f"{QUOTE}\n{random_text(n, 80)}" for n in (10, 11, 12)}
    texts |= {20: random_text(20, 200), 21: f"{random_text(20, 200)} and more"}
    texts |= {
        30: f"{random_text(30, 60)} {QUESTION}",
        31: f"{random_text(31, 30_000)} {QUESTION}",
    }
    texts |= {40: "too short", 41: None, 42: "", 43: "spam and eggs " * 30}
    texts[None] = random_text("no id", 70)
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), (0, texts[0])]
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, QUESTION)])
    conflicting_columns = dict.fromkeys(
        ["kept", "n_lines", "class_id", "n_hit", "doc"], F.lit("mine")
    )
    docs = read_table(spark, data_dir, "documents").withColumns(conflicting_columns)
    columns = docs.columns
    remaining_ids = set(texts)
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir), name)
        retained = collect_by_id(docs, "text", "n_chars")
        dropped_by_stage[name], remaining_ids = remaining_ids - set(retained), set(
            retained
        )

    assert list(dropped_by_stage.values()) == [
        {40, 41, 42, 43},
        set(),
        {21},
        {30},
        set(),
    ]
    assert [retained[n][0] for n in (0, 11, 12)] == [
        random_text(0, 80),
        random_text(11, 80),
        texts[12],
    ]
    assert all(len(text) == n_chars for text, n_chars in retained.values())
    assert docs.count() == docs.select("doc_id", "epoch").distinct().count()
    assert {tuple(row) for row in docs.select(*conflicting_columns).collect()} == {
        ("mine",) * len(conflicting_columns)
    }


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert "epoch" in mixed_df.columns
    assert mixed_df.count() == 0
