"""Tests for learning sentence-level toxicity from document labels. The insults are made up."""

import random

import pytest

from kerbflow.llm.corpus import sample_training_texts
from kerbflow.llm.queries import toxicity_scores
from kerbflow.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    collect_by_id,
    run_corpus_sql,
    random_text,
    table,
    write_corpus,
)
from tests.support.results import collect_sorted

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grumbleworm", "grumblefish", "snarfle", "blörk"]


def make_document(seed: int) -> str:
    rng = random.Random(seed)
    sentences = [random_text(rng.randrange(150), 6) for _ in range(rng.randint(2, 12))]
    if seed % 4 == 0:
        sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}"
    return ". ".join(sentences)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (400, 1),
    ]
    docs = [(n, make_document(n)) for n in range(400)] + [(400, None)]
    return train_toxicity(table(spark, docs), table(spark, labels, LABEL_SCHEMA))


def test_classifies_unseen_documents(spark, model):
    docs = table(spark, [(n, make_document(n)) for n in range(1000, 1200)])
    scores = collect_by_id(score_toxicity(docs, model), "score")
    assert {n for n, score in scores.items() if score >= 0.5} == set(
        range(1000, 1200, 4)
    )


def test_detects_toxic_sentence_at_end_of_long_text(spark, model):
    clean_text = "😀 " + "".join(f"{random_text(n % 150, 6)}. " for n in range(3000))
    texts = {1: f"{clean_text}You SNARFLE! Bye.", 2: clean_text, 3: "", 4: None}
    actual = collect_by_id(
        score_toxicity(table(spark, texts.items()), model), "score", "offending"
    )
    assert [texts[1][span.start : span.end] for span in actual[1][1]] == [
        "You SNARFLE! "
    ]
    assert actual[2][0] < 0.5 and actual[2][1] == []
    assert actual[3] == actual[4] == (0, [])


def test_sentence_scores_are_combined_with_noisy_or(spark, model):
    docs = table(spark, [(1, "snarfle. "), (2, "blörk. "), (3, "snarfle. blörk. ")])
    scores = collect_by_id(score_toxicity(docs, model), "score")
    assert 1 - scores[3] == pytest.approx((1 - scores[1]) * (1 - scores[2]))


@pytest.mark.parametrize("label, predicted", [(0, False), (1, True)])
def test_trains_on_single_class_labels(spark, label, predicted):
    docs = table(spark, [(1, "one text")])
    model = train_toxicity(docs, table(spark, [(1, label)], LABEL_SCHEMA))
    assert (score_toxicity(docs, model).first().score >= 0.5) == predicted


def test_training_sample_respects_row_and_character_limits(spark):
    docs = table(spark, [(n, f"{n % 50:010}") for n in range(100)] + [(100, "x" * 999)])
    assert sample_training_texts(docs, 7, 500).count() == 7
    assert sample_training_texts(docs, 100, 55).count() == 5
    assert sample_training_texts(docs, 100, 998).count() == 50


def test_long_texts_do_not_displace_short_texts_in_sample(spark):
    texts = [f"{n:010}" for n in range(30)] + [f"{n:0600}" for n in range(30)]
    sample = collect_sorted(
        sample_training_texts(table(spark, enumerate(texts)), 100, 1000), "text"
    )
    assert sorted(len(text) for (text,) in sample) == [10] * 30 + [600]


def test_held_out_auc_exceeds_threshold_without_label_leakage(spark, folders, tmp_path):
    scores = collect_sorted(
        toxicity_scores(spark, folders["medium"]), "doc_id", "held_out", "score"
    )
    labels = dict(run_corpus_sql(folders["medium"], "SELECT doc_id, toxic FROM labels"))
    held_out = {
        doc_id: score
        for doc_id, is_held_out, score in scores
        if is_held_out and doc_id in labels
    }
    toxic_scores, clean_scores = (
        [s for n, s in held_out.items() if labels[n] == label] for label in (1, 0)
    )
    assert (
        sum(a > b for a in toxic_scores for b in clean_scores)
        / (len(toxic_scores) * len(clean_scores))
        > 0.8
    )

    flipped_labels = [(n, 1, label ^ (n in held_out)) for n, label in labels.items()]
    documents = run_corpus_sql(folders["medium"], "SELECT doc_id, text FROM documents")
    data_dir = write_corpus(tmp_path, documents=documents, labels=flipped_labels)
    assert (
        collect_sorted(toxicity_scores(spark, data_dir), "doc_id", "held_out", "score")
        == scores
    )
