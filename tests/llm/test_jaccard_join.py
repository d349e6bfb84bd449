"""Tests for the Jaccard similarity join against a brute-force reference, and its MinHash helpers."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm import jaccard_join, minhash
from kerbflow.llm.jaccard_join import (
    JaccardRules,
    drop_near_duplicates,
    similarity_classes,
)
from kerbflow.llm.queries import near_duplicate_classes
from tests.llm.support import collect_by_id, run_corpus_sql, random_text, table
from tests.support.results import collect_sorted


def shingle_set(words: list) -> set:
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force_clusters(rows: list[tuple]) -> dict:
    shingles = {
        doc_id: shingle_set((text or "").lower().split()) for doc_id, text in rows
    }
    clusters, link_counts = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (a, left), (b, right) in itertools.combinations(shingles.items(), 2):
        if 9 * len(left & right) >= 4 * (len(left) + len(right)):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return {
        doc_id: (min(cluster), link_counts[doc_id], len(cluster))
        for doc_id, cluster in clusters.items()
    }


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), 1)
    return " ".join(words)


@pytest.mark.parametrize("block_texts", [512, 7])
def test_clusters_and_link_counts_match_brute_force(spark, block_texts):
    rng = random.Random(0)
    chain_words = random_text("chain", 400).split()
    texts = [
        apply_random_edits(random_text("large group", 200), rng.randint(0, 5), rng)
        for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{random_text('common passage', 60)} {random_text(n, 25)}" for n in range(60)
    ]
    texts += [
        random_text("tie", 44),
        random_text("tie", 54),
        random_text("miss", 44),
        random_text("miss", 55),
    ]
    texts += ["two words", "Two\nWORDS ", "two other words", "", " ", None]
    texts += [
        random_text("long", 60_000),
        apply_random_edits(random_text("long", 60_000), 500, rng),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = similarity_classes(
        table(spark, rows), JaccardRules(block_texts=block_texts)
    )
    assert collect_by_id(
        result, "class_id", "n_links", "class_size"
    ) == brute_force_clusters(rows)


def test_keeps_one_document_per_loosely_connected_cluster(spark):
    rng = random.Random(3)
    rows = [
        (n, apply_random_edits(random_text(n % 2, 200), rng.randint(1, 8), rng))
        for n in range(240)
    ]
    deduplicated = drop_near_duplicates(table(spark, rows), JaccardRules(block_texts=9))
    cluster_ids = {
        (cluster_id,) for cluster_id, _, _ in brute_force_clusters(rows).values()
    }
    assert collect_sorted(deduplicated, "doc_id") == sorted(cluster_ids)


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    rng = random.Random(4)
    original_links = jaccard_join._links
    member_counts = []

    def spy_on_links(sources, members, rules):
        member_counts.append(members.count())
        return original_links(sources, members, rules)

    monkeypatch.setattr(jaccard_join, "_links", spy_on_links)
    texts = [apply_random_edits(random_text("crowd", 300), 2, rng) for _ in range(1500)]
    result = similarity_classes(table(spark, enumerate(texts + texts[:100])))
    assert set(collect_by_id(result, "class_id", "n_links", "class_size").values()) == {
        (0, 1599, 1600)
    }
    assert member_counts == [0]


@pytest.mark.parametrize("threshold", [0.7, 0.8, 0.9])
def test_pairs_within_drift_bound_meet_similarity_threshold(threshold):
    rng = random.Random(threshold)
    texts = [
        [
            rng.randrange(400) if rng.random() < 0.01 else n
            for n in range(rng.randint(170, 230))
        ]
        for _ in range(150)
    ]
    words = pa.array(texts)
    shingles = [shingle_set(text) for text in texts]
    drift = minhash.drifts(words, 5, minhash.majority_shingles(words, 5), threshold)
    close_pairs = np.argwhere(np.triu(np.add.outer(drift, drift) < 1 - threshold, 1))
    assert len(close_pairs) > 50
    assert all(
        len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= threshold
        for a, b in close_pairs
    )


def test_recorded_corpus_clusters_match_brute_force(spark, folders):
    rows = run_corpus_sql(folders["medium"], "SELECT doc_id, text FROM documents")
    result = near_duplicate_classes(spark, folders["medium"])
    assert collect_by_id(
        result, "class_id", "n_links", "class_size"
    ) == brute_force_clusters(rows)


def test_keeps_one_row_per_cluster_with_duplicate_rows_or_ids(spark):
    text = random_text(1, 100)
    expected = [(4, text), (4, "same id"), (None, "no id")]
    docs = table(spark, [*expected, (4, text), (7, f"{text} more"), (8, "no id")])
    assert collect_sorted(drop_near_duplicates(docs)) == collect_sorted(
        table(spark, expected)
    )


def test_posterior_matches_beta_distribution_tail():
    grid = np.linspace(0, 1, 200_001)
    density = grid**20 * (1 - grid) ** 12
    tail = density[grid >= 0.8].sum() / density.sum()
    assert minhash.posterior_tail_probability(0.8, 20, 32) == pytest.approx(
        tail, rel=1e-3
    )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs_early():
    rng = np.random.default_rng(0)
    originals = rng.integers(2**62, size=(3000, 94))
    similar = originals.copy()
    dissimilar = originals.copy()
    similar[:, -10:] += 1
    dissimilar[:, 20:] += 1
    signatures = minhash.compute_signatures(
        pa.array(np.vstack([originals, similar, dissimilar]).tolist()), 5
    )
    hashes = signatures.flatten().to_numpy().view(np.uint16).reshape(3, 3000, -1)
    matches = (hashes[0] == hashes[1]).sum(axis=1)
    assert matches.mean() == pytest.approx(128 * 0.8, abs=0.3)
    assert matches.var() == pytest.approx(
        128 * 0.8 * 0.2, rel=0.15
    ), "the hashes are independent"
    indices = np.arange(3000)
    min_matches = minhash.min_matches_per_step(0.8, 1e-6)
    assert (
        len(minhash.prune_pairs(signatures, indices, indices + 3000, min_matches)[0])
        == 3000
    )
    assert (
        len(
            minhash.prune_pairs(signatures, indices, indices + 6000, min_matches[:2])[0]
        )
        == 0
    )


def test_jaccard_matches_exact_set_similarity():
    rng = random.Random(2)
    texts = [rng.choices([1, 2], k=rng.randint(0, 60)) for _ in range(30)]
    left, right = np.triu_indices(len(texts), 1)
    shingles = [shingle_set(words) for words in texts]
    expected = [
        len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in zip(left, right)
    ]
    assert minhash.jaccard(pa.array(texts), 5, left, right).tolist() == expected


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError):
        JaccardRules(threshold=0.5)
