"""Tests for source mixing: target sizes, full epochs and weighted sampling."""

import pytest
from pyspark.sql import functions as F

from kerbflow.llm.mixing import (
    cycling_weights,
    build_mixed_corpus,
    named_weights,
    plan_mix,
)
from kerbflow.llm.prefix_sums import with_prefix_sum
from tests.llm.support import (
    DOCUMENT_WITH_SOURCE_SCHEMA,
    collect_by_id,
    random_text,
    table,
)
from tests.support.results import assert_same_rows, collect_sorted


def corpus(source_sizes: dict) -> list[tuple]:
    """Build ten-word documents that add up to the given word count for each source."""
    sources = [
        source for source, size in source_sizes.items() for _ in range(size // 10)
    ]
    return [(n, random_text(n, 10), source) for n, source in enumerate(sources)]


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark):
    docs = table(
        spark,
        corpus({"Z": 100, "a": 300, "é": 1000, None: 600}),
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    plan = plan_mix(docs, cycling_weights(5, 2, 1))
    totals = plan.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    expected = [
        (None, 600, 1200.0, 1200, 2, 2),
        ("Z", 100, 200.0, 200, 2, 2),
        ("a", 300, 600.0, 600, 2, 2),
        ("é", 1000, 1000.0, 1000, 1, 1),
    ]
    assert_same_rows(collect_sorted(totals), expected)


def test_allocates_full_epochs_then_samples_close_to_target(spark):
    docs = table(
        spark, corpus({"a": 1000, "b": 1000, "c": 500}), DOCUMENT_WITH_SOURCE_SCHEMA
    )
    plan = plan_mix(docs, named_weights({"a": 4.3, "b": 1}), budget_share=0.7)
    actual = collect_sorted(
        plan.groupBy("source", "target").agg(
            F.sum("taken"), F.min("copies"), F.max("copies")
        )
    )
    assert [row[3:] for row in actual] == [(1, 2), (0, 1), (0, 0)]
    assert sum(row[1] for row in actual) == pytest.approx(1750)
    assert all(abs(taken - target) <= 5 for _, target, taken, *_ in actual)


def test_sampling_is_weighted_by_quality_and_deterministic(spark):
    docs = table(spark, corpus({"a": 20_000}), DOCUMENT_WITH_SOURCE_SCHEMA)
    quality = F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.25)

    def sample_doc_ids(df, seed):
        plan = plan_mix(df, cycling_weights(1), 0.1, quality=quality, seed=seed)
        return {
            doc_id for doc_id, copies in collect_by_id(plan, "copies").items() if copies
        }

    sampled_ids = sample_doc_ids(docs, 0)
    assert len(sampled_ids) == 200
    assert 140 <= sum(doc_id % 2 == 0 for doc_id in sampled_ids) <= 175
    assert (
        sample_doc_ids(docs.repartition(5), 0) == sampled_ids != sample_doc_ids(docs, 1)
    )


def test_edge_case_rows_are_mixed_and_repeated_per_epoch(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", "s"),
        (2, None, "t"),
        (3, " ", None),
    ]
    plan = plan_mix(
        table(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA),
        cycling_weights(1),
        budget_share=5,
    )
    actual = collect_sorted(build_mixed_corpus(plan), "doc_id", "epoch", "source_size")
    assert actual == [
        (None, 0, 5),
        (None, 1, 5),
        (1, 0, 5),
        (1, 0, 5),
        (1, 1, 5),
        (1, 1, 5),
    ]
    assert collect_sorted(plan.filter("size = 0"), "doc_id", "target", "taken") == [
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_prefix_sums_accumulate_across_blocks(spark):
    rows = [(key, n, n) for key in ("hot", None) for n in range(50)]
    groups = table(spark, [("hot",), (None,)], "key string")
    amounts = table(spark, rows, "key string, place int, amount int")
    prefix_sums = with_prefix_sum(
        amounts, groups, "key", F.expr("place div 7"), ["place"], "amount"
    )
    expected = [(key, n, sum(range(n))) for key, n, _ in rows]
    assert_same_rows(collect_sorted(prefix_sums, "key", "place", "before"), expected)
