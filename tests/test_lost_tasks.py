"""Tests that jobs produce the same result when tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.ranking import with_global_row_number
from kerbflow.session import materialize_counting
from kerbflow.sources.tables import Layout, Table
from tests.support.results import collect_sorted

COUNT = 4000
EXPECTED_ID_ROWS = [(row_id,) for row_id in range(COUNT)]


@pytest.fixture
def flaky_ids(spark) -> DataFrame:
    """Return IDs computed by two tasks that each fail near the end of their first attempt."""

    @F.udf("bigint", useArrow=False)
    def fail_once(row_id):
        if row_id % 2000 == 1900 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return row_id

    return spark.range(COUNT, numPartitions=2).select(fail_once("id").alias("id"))


def test_retried_task_writes_and_counts_rows_exactly_once(spark, flaky_ids, tmp_path):
    layout = Layout("id bigint, bucket int", ("bucket",), {"bucket": "id % 3"})
    table = Table(spark, f"{tmp_path}/table", layout)
    assert table.append(flaky_ids) == COUNT
    assert collect_sorted(table.read(), "id") == EXPECTED_ID_ROWS


def test_materialization_counts_only_successful_attempts(flaky_ids):
    materialized_df, count = materialize_counting(flaky_ids, "ids", F.col("id") >= 10)
    assert count == COUNT - 10
    assert (
        materialized_df.inputFiles()
        and collect_sorted(materialized_df) == EXPECTED_ID_ROWS
    )


def test_row_numbers_have_no_gaps_after_task_retry(flaky_ids, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_sorted(with_global_row_number(flaky_ids, ["id"])) == [
        (n + 1, n) for n in range(COUNT)
    ]
