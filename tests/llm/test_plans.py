"""Tests for the query plan properties that operators need to run reliably at cluster scale."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kerbflow.llm import queries
from kerbflow.llm.jaccard_join import similarity_classes
from kerbflow.llm.line_dedup import dedup_lines
from kerbflow.llm.prefix_sums import with_prefix_sum
from tests.llm.support import random_text, table
from tests.support.results import collect_sorted


@pytest.fixture
def plans_of(spark, folders, settings, monkeypatch):
    """Return a function that collects the plans of a report's intermediate writes, then its result."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_init = DataFrameWriter.__init__
    captured_dfs = []
    explain_mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )

    def capture_write(writer, df):
        captured_dfs.append(df)
        original_init(writer, df)

    def explain_report(report):
        captured_dfs.append(report(spark, folders["small"]))
        return "\n".join(
            df._jdf.queryExecution().explainString(explain_mode) for df in captured_dfs
        )

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write)
    return explain_report


@pytest.mark.parametrize(
    ("report", "text_shuffles", "is_native"),
    [
        (queries.source_mix, 0, True),
        (queries.quality_verdicts, 0, True),
        (queries.benchmark_overlap, 0, True),
        (queries.licence_findings, 0, True),
        (queries.deduplicated_lines, 1, True),
        (queries.chat_windows, 1, True),
        (queries.language_predictions, 0, False),
        (queries.near_duplicate_classes, 1, False),
    ],
)
def test_shuffles_raw_text_at_most_once_and_avoids_cross_joins(
    plans_of, report, text_shuffles, is_native
):
    plans = plans_of(report)
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plans)
    assert (
        sum(bool(re.search(r"\b(text|first)#", columns)) for columns in exchange_inputs)
        == text_shuffles
    )
    assert not re.search("Cartesian|NestedLoop", plans)
    assert is_native != bool(re.search("Python|Arrow|Pandas|ExistingRDD", plans))


def test_windowing_short_conversations_uses_one_shuffle(spark, folders):
    plan = (
        queries.chat_windows(spark, folders["small"])
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("Exchange") == 1


def test_prefix_sum_distributes_hot_key_across_partitions(spark, settings):
    settings(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(20_000).withColumns(
        {"key": F.expr("id div 20000"), "amount": F.lit(1)}
    )
    groups = df.select("key").distinct()
    prefix_sums = with_prefix_sum(
        df, groups, "key", F.expr("id div 100"), ["id"], "amount"
    )
    partition_sizes = collect_sorted(
        prefix_sums.where("before = id").groupBy(F.spark_partition_id()).count(),
        "count",
    )
    assert sum(size for (size,) in partition_sizes) == 20_000
    assert max(partition_sizes) < (3000,)


@pytest.mark.parametrize("operator", [dedup_lines, similarity_classes])
def test_task_retries_do_not_change_results(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this failure is staged for the test")

    docs = table(spark, [(n, f"{random_text(n % 4, 100)}\n{n}") for n in range(20)])
    flaky_docs = docs.mapInArrow(fail_first_attempt, docs.schema)
    assert collect_sorted(operator(flaky_docs)) == collect_sorted(operator(docs))
