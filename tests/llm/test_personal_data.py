"""Tests for PII patterns, the BiLSTM-CRF and masking. All addresses and numbers are synthetic."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.llm import bilstm_crf
from kerbflow.llm.personal_data import (
    SPANS_TYPE,
    find_personal_data,
    label_by_patterns,
    mask_spans,
    train_tagger,
)
from kerbflow.llm.personal_patterns import passes_luhn, pattern_spans
from kerbflow.llm.span_tagger import Span, merge_overlap_tags
from tests.llm.support import collect_by_id, random_text, table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub(r"\D", "", value)
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (k, m)
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid(k, m[0])), key=lambda s: s[1]
    )


def make_document(seed: int) -> str:
    rng = random.Random(seed)
    pii_value = [
        f"{random_text(seed, 1)}.{rng.randrange(99)}@{random_text(-seed, 1)}.example.com",
        ".".join(str(rng.randrange(256)) for _ in range(4)),
        str(rng.randrange(10**15, 10**16)),
        f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}",
    ][seed % 4]
    prefix = random_text(rng.random(), rng.randrange(30))
    suffix = random_text(rng.random(), 12)
    return f"{prefix} {pii_value} {suffix} in {rng.randrange(2100)}, {random_text(rng.random(), 9)}."


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        label_by_patterns(table(spark, [(n, make_document(n)) for n in range(400)]))
    )


def test_linear_time_patterns_match_reference_patterns():
    rng = random.Random(0)
    fragments = [*"a_@..- +(0", "25", "256", "4242", "424242", "b.c", "é"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(5000)]
    texts += ["".join(rng.choices(fragments[3:14], k=30)) for _ in range(5000)]
    assert {span[0] for text in texts for span in reference_spans(text)} == set(
        REFERENCE_PATTERNS
    )
    assert all(pattern_spans(text) == reference_spans(text) for text in texts)
    assert passes_luhn("4242424242424242") and not passes_luhn("4242424242424241")


def test_long_character_runs_do_not_cause_excessive_backtracking():
    text = f"{'a' * 500_000} @ {'7' * 500_000} {'0' * 9000}1.2.3.4"
    assert pattern_spans(text) == [("ip", 1_000_004, len(text))]


def test_gradient_matches_finite_differences(monkeypatch):
    monkeypatch.setattr(bilstm_crf, "_FLOAT", np.float64)
    rng = np.random.default_rng(0)
    network = bilstm_crf.init_network(6, 3, 4, rng)
    batch = rng.integers(6, size=(9, 5)), rng.integers(3, size=(9, 5))
    loss, gradient = bilstm_crf.loss_and_gradient(network, *batch)
    for name, param in network._asdict().items():
        delta = rng.normal(0, 1e-7, param.shape)
        perturbed_loss, _ = bilstm_crf.loss_and_gradient(
            network._replace(**{name: param + delta}), *batch
        )
        assert perturbed_loss - loss == pytest.approx(
            np.sum(getattr(gradient, name) * delta), rel=1e-3
        )


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(6, 3, 4))
    transitions = rng.normal(size=(3, 3))
    for window, decoded_path in enumerate(
        bilstm_crf.viterbi_decode(scores.copy(), transitions).T
    ):
        paths = np.array(list(itertools.product(range(3), repeat=6)))
        path_scores = scores[range(6), paths, window].sum(1)
        path_scores += transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        assert decoded_path.tolist() == paths[path_scores.argmax()].tolist()


def test_overlapping_paths_are_merged_where_tags_match():
    left_tags = np.array([[0, 1, 1, 1, 0, 0]])
    right_tags = np.array([[2, 2, 2, 2, 0, 3]])
    assert merge_overlap_tags(left_tags, right_tags).tolist() == [[0, 1, 1, 1, 0, 3]]


def test_tagger_alone_detects_spans_in_unseen_texts(tagger):
    texts = [make_document(n) for n in range(1000, 1200)]
    exact_matches = [
        spans == pattern_spans(text, False)
        for text, spans in zip(texts, tagger.spans(texts))
    ]
    assert sum(exact_matches) >= 0.95 * len(texts)


def test_spans_are_not_split_at_window_boundaries(tagger):
    filler = random_text("filler", 200)
    phone = "+1 (202) 555-0147"
    starts = range(400, 540)
    texts = [f"{filler[: start - 1]} {phone} {filler}" for start in starts]
    assert tagger.spans(texts) == [
        [Span("phone", start, start + len(phone))] for start in starts
    ]


def test_tagger_supplements_base_spans_and_all_spans_are_masked(spark, tagger):
    long_text = random_text("long", 40_000)
    texts = {
        1: "😀 write to ann@mail.example.com or call (202) 555-0147 before 2031, please",
        2: f"{long_text} bob.7[at]post.example.com and 4242424242424241 too",
        3: "+4242424242424242 or +1 202.55.50.147",
        4: "",
        5: None,
    }
    tagged_df = find_personal_data(table(spark, texts.items()), tagger)
    masked_df = tagged_df.withColumn("text", mask_spans(F.col("text"), F.col("spans")))
    assert collect_by_id(masked_df, "base_spans.kind", "text") == {
        1: (["email"], "😀 write to [EMAIL] or call [PHONE] before 2031, please"),
        2: ([], f"{long_text} [EMAIL] and [CARD] too"),
        3: (["card", "phone", "ip"], "+[CARD] or [PHONE]"),
        4: ([], ""),
        5: ([], None),
    }


def test_tagger_trained_on_invalid_labels_returns_no_spans(spark):
    spans = [
        {"kind": "name", "start": 2, "end": 99},
        {"kind": None, "start": 0, "end": 1},
        None,
    ]
    rows = [("short", spans), ("none", None), (None, [])]
    untrained_tagger = train_tagger(
        table(spark, rows, f"text string, spans {SPANS_TYPE}")
    )
    assert untrained_tagger.spans([make_document(1), ""]) == [[], []]
