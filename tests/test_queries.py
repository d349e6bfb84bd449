"""Run every catalog query on recorded, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from kerbflow.catalog import discover_queries
from kerbflow.session import materialize
from kerbflow.sql_definitions import has_definition
from tests.support.results import collect_rows

QUERIES = discover_queries()
DEFINED_QUERY_NAMES = sorted(filter(has_definition, QUERIES))

# The nightly job rejects dates with no readings; its own tests cover that case.
COMPARISON_CASES = [
    (name, folder)
    for name in DEFINED_QUERY_NAMES
    for folder in ("small", "awkward", "empty")
    if (name, folder) != ("nightly_report_job", "empty")
]


@dataclass(frozen=True)
class QueryResult:
    types: dict[str, str]
    rows: list[tuple]


def check_plan(df: DataFrame) -> None:
    """Assert the physical plan has no Cartesian products, nested loop joins or Python UDFs."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "InPandas",
        "InArrow",
    ):
        assert operator not in plan


@pytest.fixture(scope="module")
def checked_writes() -> Iterator[None]:
    """Patch DataFrameWriter so the plan check also covers a query's intermediate writes."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame) -> None:
        check_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.fixture(scope="module")
def outcomes(
    request, spark, folders, checked_writes
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the queries for the selected tests concurrently, since each run is mostly idle."""

    def run_query(name: str, folder: str) -> QueryResult:
        result_df = QUERIES[name](spark, folders[folder])
        check_plan(result_df)
        return QueryResult(dict(result_df.dtypes), collect_rows(result_df))

    selected = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    cases = {
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in sorted(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(DEFINED_QUERY_NAMES)))
def test_query_without_sql_returns_no_rows_for_empty_tables(outcomes, name, folder):
    assert outcomes[name, folder].result().rows == []


def test_plan_check_covers_intermediate_writes(spark, checked_writes):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs")


IDEMPOTENT_JOBS = [
    "archive_live_tables",
    "clean_readings_job",
    "clock_corrected_windows",
    "quarantine_repair",
    "rebuild_congestion_windows",
    "report_csv_export",
    "report_insert_new",
    "report_retention",
    "restore_missing_alerts",
]
