"""Topic quality checks: missing, late and invalid messages, and partition skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import date_of, minutes, window_start
from kerbflow.operators.joins import join_skewed
from kerbflow.operators.messages import valid_messages, validate
from kerbflow.rules import DEFAULT_RULES, Rules
from kerbflow.session import materialize
from kerbflow.sources.inputs import read_input, read_messages


def find_offset_gaps(messages: DataFrame, block_bits: int = 16) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition.

    A topic has few partitions, so they are split into blocks of ``2 ** block_bits`` offsets for
    parallelism. Only the first and last message of each block are then compared across a whole
    partition.
    """
    message = F.struct("msg_offset", "broker_time")
    block_window = Window.partitionBy("block", "msg_partition").orderBy("msg_offset")
    is_boundary = F.isnull("next") | F.col("opens_block")
    has_gap = F.col("next.msg_offset") - F.col("msg_offset") > 1
    boundary_window = Window.partitionBy(
        "msg_partition", F.when(~is_boundary, F.col("block"))
    )
    return (
        messages.withColumn("block", F.shiftright("msg_offset", block_bits))
        .withColumn("next", F.lead(message).over(block_window))
        .withColumn("opens_block", F.lag("msg_offset").over(block_window).isNull())
        .filter(is_boundary | has_gap)
        .withColumn(
            "next",
            F.coalesce(
                "next", F.lead(message).over(boundary_window.orderBy("msg_offset"))
            ),
        )
        .filter(has_gap)
        .select(
            "msg_partition",
            (F.col("msg_offset") + 1).alias("first_missing"),
            (F.col("next.msg_offset") - 1).alias("last_missing"),
            (F.col("next.msg_offset") - F.col("msg_offset") - 1).alias("missing"),
            F.col("broker_time").alias("time_before"),
            F.col("next.broker_time").alias("time_after"),
        )
    )


def audit_lateness(
    messages: DataFrame,
    watermark_delays_minutes: Sequence[int] = (1, 10, 60),
    batch_seconds: int = 30,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the messages per sensor that streaming windows would drop at each watermark delay.

    Messages are grouped into micro-batches by arrival time. A batch's watermark is the maximum
    event time of all earlier batches minus the delay. A message is dropped once the watermark
    reaches the end of its window.
    """
    batch_start = F.window("broker_time", f"{batch_seconds} seconds")["start"]
    arrivals = materialize(
        valid_messages(messages)
        .withColumn("batch", batch_start)
        .withColumn("window_start", window_start("event_time", rules.window_minutes))
        .groupBy("batch", "sensor_id", "window_start")
        .agg(F.count("*").alias("messages"), F.max("event_time").alias("newest")),
        "arrivals",
    )
    # This unpartitioned window has one row per batch, so it scales with time, not message volume.
    earlier_batches = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    max_event_times = (
        arrivals.groupBy("batch")
        .agg(F.max("newest").alias("newest"))
        .select("batch", F.max("newest").over(earlier_batches).alias("clock"))
    )
    closes_at = F.col("window_start") + minutes(
        rules.window_minutes + F.col("allowance_minutes")
    )
    is_dropped = closes_at <= F.col("clock")
    return (
        join_skewed(arrivals, max_event_times, ["batch"])
        .withColumn(
            "allowance_minutes", F.explode(F.lit(list(watermark_delays_minutes)))
        )
        .groupBy("sensor_id", "allowance_minutes")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum(F.when(is_dropped, F.col("messages")).otherwise(0)).alias("dropped"),
            F.count_distinct(F.when(is_dropped, F.col("window_start"))).alias(
                "windows_affected"
            ),
        )
    )


def measure_partition_load(messages: DataFrame) -> DataFrame:
    """Compute each topic partition's message share and most frequent key per arrival hour."""
    group_keys = ["hour_start", "msg_partition"]
    count, key = F.col("messages"), F.col("msg_key")
    sort_key = F.when(key.isNotNull(), F.struct((-count).alias("minus_messages"), key))
    return (
        messages.groupBy(
            window_start("broker_time", 60).alias("hour_start"), "msg_partition", key
        )
        .agg(F.count("*").alias("messages"))
        .groupBy(*group_keys)
        .agg(F.sum(count).alias("messages"), F.min(sort_key).alias("top"))
        .select(
            *group_keys,
            count,
            (count / F.sum(count).over(Window.partitionBy("hour_start"))).alias(
                "share_of_hour"
            ),
            F.col("top.msg_key").alias("top_key"),
            (-F.col("top.minus_messages") / count).alias("top_key_share"),
        )
    )


def count_rejects(messages: DataFrame) -> DataFrame:
    """Compute rejected message counts and rates by arrival date, sender and reason."""
    group_keys = ["arrival_date", "msg_key"]
    return (
        validate(messages)
        .withColumn("arrival_date", date_of("broker_time"))
        .groupBy(*group_keys, "reject_reason")
        .agg(F.count("*").alias("rejected"))
        .withColumn("sent", F.sum("rejected").over(Window.partitionBy(*group_keys)))
        .filter(F.isnotnull("reject_reason"))
        .withColumn("reject_share", F.col("rejected") / F.col("sent"))
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's missing offset ranges, which the streaming job skips without failing."""
    return find_offset_gaps(read_input(spark, data_dir, "sensor_messages"))


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late messages that watermark delays of 1, 10 and 60 minutes would drop."""
    return audit_lateness(read_messages(spark, data_dir))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure skew across the topic's partitions and identify hot keys."""
    return measure_partition_load(read_input(spark, data_dir, "sensor_messages"))


def sender_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejection rates by sender and reason, to identify devices that need repair."""
    return count_rejects(read_messages(spark, data_dir))
