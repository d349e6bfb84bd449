"""Tests for Kneser-Ney models and language identification, using synthetic languages."""

import pickle
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm import kneser_ney
from kerbflow.llm.kneser_ney import CharacterModel
from kerbflow.llm.language_id import identify_languages, train_language_models
from kerbflow.llm.queries import language_predictions
from tests.llm.support import collect_by_id, run_corpus_sql, random_text, table

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"aa": "abcdefg", "bb": "defghij", "cc": "абвгд𠀀"}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, random_text(n, 30, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(600)
    ]
    return table(
        spark,
        [*rows, (1, "zzz", None), (2, "123", "digits"), (3, None, "aa")],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def models(examples):
    return train_language_models(examples, reject_rate=0.05)


def pack_symbols(symbols: tuple) -> int:
    return sum(
        symbol << 16 * position for position, symbol in enumerate(reversed(symbols))
    )


def reference_probability(counts: Counter, ngram: tuple) -> float:
    if not ngram:
        return 1 / 65536
    backoff_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    if not context_counts:
        return backoff_prob
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


def test_probabilities_match_reference_and_sum_to_one():
    symbols = np.random.default_rng(0).choice([1, 2, 3, 60_000], 300).tolist()
    counts = Counter(tuple(symbols[i : i + 4]) for i in range(len(symbols) - 3))
    ngrams = np.array([pack_symbols(ngram) for ngram in counts], np.uint64)
    model = CharacterModel.estimate(ngrams, np.array(list(counts.values())))
    for context in [(1, 2, 3), (60_000, 1, 1), (9, 9, 2), (9, 9, 9)]:
        probabilities = 2 ** -model.bits(
            np.arange(65536, dtype=np.uint64) + pack_symbols((*context, 0))
        )
        assert probabilities.sum() == pytest.approx(1, abs=1e-5)
        for symbol in (1, 9, 60_000):
            expected = reference_probability(counts, (*context, symbol))
            assert probabilities[symbol] == pytest.approx(expected, rel=1e-5)


def test_identifies_unseen_texts_with_low_rejection_rate(spark, models):
    rows = [
        (n, random_text(-n, 30, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(200)
    ]
    predictions = identify_languages(
        table(spark, rows, LABELLED_SCHEMA), models
    ).collect()
    assert list(models.models) == list(ALPHABETS)
    assert all(
        row.lang_pred == row.lang and 0.99 < row.score <= 1 for row in predictions
    )
    assert sum(row.rejected for row in predictions) < 0.12 * len(predictions)


def test_rejects_unknown_languages_and_non_alphabetic_texts(spark, models):
    texts = {1: random_text(1, 40, "uvwxyz"), 2: "12 + 3!", 3: "", 4: None}
    docs = table(spark, texts.items())
    predictions = collect_by_id(
        identify_languages(docs, models), "lang_pred", "score", "rejected"
    )
    assert predictions[1][0] in ALPHABETS and predictions[1][2]
    assert predictions[2] == predictions[3] == predictions[4] == ("und", 0, True)


def test_cross_entropy_is_independent_of_chunk_boundaries(models, monkeypatch):
    texts = pa.array(
        [
            "abc",
            f"{random_text(1, 50, 'abcdefg')} {random_text(2, 500, 'defghij')}",
            "",
            "Hij",
        ]
    )
    entropies, lengths = models.cross_entropies(texts)
    monkeypatch.setattr(kneser_ney, "_CHARS_AT_ONCE", 37)
    assert models.cross_entropies(texts)[0] == pytest.approx(entropies)
    assert lengths.tolist() == [4, len(texts[1].as_py()) + 1, 0, 4]
    assert entropies[1].argmin() == 1


def test_models_respect_max_grams(examples):
    capped_models = train_language_models(examples, max_grams=1500)
    assert (
        0
        < sum(len(model.shares[-1].hashes) for model in capped_models.models.values())
        <= 1500
    )


@pytest.mark.parametrize("max_grams", [1500, 1])
def test_predictions_are_independent_of_in_memory_ngram_limit(
    spark, examples, models, max_grams
):
    texts = [
        random_text(-n, 30, alphabet)
        for alphabet in ALPHABETS.values()
        for n in range(20)
    ]
    texts += [
        texts[0],
        texts[0],
        "defg",
        "fed",
        random_text(1, 40, "uvwxyzad"),
        "a\uff41bcd",
        "12",
        None,
    ]
    texts += [f"{random_text(2, 500, 'abcdefghij')} " * 700] * 2
    docs = table(spark, enumerate(texts))
    capped_models = pickle.loads(
        pickle.dumps(train_language_models(examples, max_grams, reject_rate=0.05))
    )
    columns = "lang_pred", "rejected", "score", "cross_entropy"
    expected = collect_by_id(identify_languages(docs, models), *columns)
    predictions = collect_by_id(identify_languages(docs, capped_models), *columns)
    for n, row in expected.items():
        assert predictions[n][:2] == row[:2]
        np.testing.assert_allclose(
            np.array(predictions[n][2:], float), np.array(row[2:], float), 1e-9
        )
    assert capped_models.limits == models.limits


def test_trains_on_one_example_per_language_and_breaks_ties_alphabetically(spark):
    rows = [(n, random_text(n // 2, 5), f"l{n:02}") for n in range(60)]
    docs = table(spark, rows, LABELLED_SCHEMA)
    predictions = collect_by_id(
        identify_languages(docs, train_language_models(docs)), "lang_pred"
    )
    assert predictions == {n: f"l{n - n % 2:02}" for n in range(60)}


def test_identifies_held_out_documents_in_recorded_corpus(spark, folders):
    predictions = collect_by_id(
        language_predictions(spark, folders["small"]).filter("held_out"), "lang_pred"
    )
    labels = dict(
        run_corpus_sql(folders["small"], "SELECT doc_id, lang FROM documents")
    )
    assert (
        sum(labels[doc_id] == lang for doc_id, lang in predictions.items())
        >= 0.95 * len(predictions)
        > 0
    )
