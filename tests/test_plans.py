"""Tests for the query plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.catalog import discover_queries
from kerbflow.operators.joins import join_salted, join_skewed
from kerbflow.operators.messages import slow_messages, valid_messages
from kerbflow.operators.payloads import with_payload
from kerbflow.operators.roads import RoadLookup
from kerbflow.sources.inputs import read_input
from kerbflow.sources.tables import Layout, Table
from kerbflow.streaming.running import start_stream
from tests.support.rows import FileStreamSource, message

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_largest_partition_fraction(df: DataFrame) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def query_plan(spark, folders, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: get_executed_plan(
        discover_queries()[name](spark, folders["small"])
    )


@pytest.fixture
def hot_rows(spark) -> DataFrame:
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(40_000, numPartitions=8).withColumn(
        "key", F.col("id") * (F.col("id") % 2)
    )


def test_report_scans_each_table_once_with_column_pruning(query_plan):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", query_plan("local_time_report")
    )
    assert [re.findall(r"(\w+):", schema) for schema in read_schemas] == [
        ["sensor_id", "junction_name", "event_time", "vehicle_count", "avg_speed"],
        ["sensor_id", "alert_time"],
    ]


@pytest.mark.parametrize(
    "name",
    [
        "congestion_episodes",
        "congestion_rollups",
        "daily_peak_hours",
        "hourly_speed_anomalies",
        "rolling_peak_hour",
        "speed_reliability",
        "stuck_sensor_runs",
        "window_gap_fill",
    ],
)
def test_readings_are_partially_aggregated_before_first_shuffle(query_plan, name):
    first_shuffle_child = query_plan(name).rpartition("Exchange")[2].splitlines()[1]
    assert "HashAggregate" in first_shuffle_child and "partial_" in first_shuffle_child


@pytest.mark.parametrize("choose", [valid_messages, slow_messages])
def test_filters_on_decoded_fields_do_not_reparse_json(spark, folders, choose):
    messages_df = read_input(spark, folders["small"], "sensor_messages")
    unfiltered_plan = get_executed_plan(with_payload(messages_df))
    assert (
        get_executed_plan(choose(messages_df)).count("from_json")
        == unfiltered_plan.count("from_json")
        > 0
    )


def test_skew_join_splits_hot_key_when_joining_to_aggregate(hot_rows, settings):
    settings(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    joined_df = join_skewed(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 40_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_stateless_stream_micro_batches_use_adaptive_execution(spark, tmp_path):
    plans = []

    def capture_plan(batch_df: DataFrame, batch_id: int) -> int:
        plans.append(get_executed_plan(batch_df.groupBy("msg_key").count()))
        return 0

    messages = FileStreamSource(spark, tmp_path).deliver(message("08:00"))
    table = Table(spark, f"{tmp_path}/out", Layout("day date", ("day",)))
    start_stream(messages, table, capture_plan, live=False).awaitTermination()
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_hot_keys_are_split_without_adaptive_execution(spark, hot_rows, settings):
    settings({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    settings({"spark.sql.shuffle.partitions": "32"})
    keys_df = spark.range(40_000).toDF("key")
    assert get_largest_partition_fraction(hot_rows.join(keys_df, "key")) > 0.5
    assert (
        get_largest_partition_fraction(
            join_salted(hot_rows, keys_df, ["key"], F.col("id"))
        )
        < 0.2
    )
    assert (
        get_largest_partition_fraction(RoadLookup(hot_rows, "key").join(keys_df)) < 0.2
    )
