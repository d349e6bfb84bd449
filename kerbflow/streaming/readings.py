"""Streams for deduplication, slowdown detection, junction status and heavy-hitter senders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.congestion import congestion_level, index_cents
from kerbflow.functions.times import minutes
from kerbflow.operators.messages import (
    MESSAGE_KEY,
    READING_FIELDS,
    exact_speed_cents,
    valid_messages,
)
from kerbflow.operators.ranking import first_per_key
from kerbflow.operators.totals import mean_speed, total_aggregates
from kerbflow.rules import DEFAULT_RULES, Rules
from kerbflow.session import materialize
from kerbflow.sources import layouts
from kerbflow.sources.inputs import read_input, stream_input, stream_messages
from kerbflow.sources.schemas import JUNCTION_COLUMNS
from kerbflow.sources.tables import Layout, Table, output_table
from kerbflow.streaming.running import WINDOW_TRIGGER_SECONDS, start_stream
from kerbflow.streaming.state import with_watermark

_READING_COLUMNS = (
    f"{JUNCTION_COLUMNS}, event_time timestamp_ntz, vehicle_count int, avg_speed double"
)

DEDUPLICATED_READINGS = layouts.partitioned_by_batch(
    layouts.partitioned_by_date(_READING_COLUMNS, "event_date", "event_time")
)

SLOWDOWNS = layouts.partitioned_by_batch(
    layouts.partitioned_by_date(
        "msg_partition int, msg_offset bigint, sensor_id string, event_time timestamp_ntz, "
        "avg_speed double, usual_speed double",
        "event_date",
        "event_time",
    )
)

# Batches write deltas to a ring buffer of slot partitions, with two full snapshots per cycle.
_BATCHES_PER_BOARD = 32
JUNCTION_STATUS = Layout(
    f"{_READING_COLUMNS}, congestion_level string, msg_partition int, msg_offset bigint, "
    "batch_id bigint, slot int",
    ("slot",),
    key=("sensor_id",),
    newest_by=("event_time", *MESSAGE_KEY),
)

SENDER_COUNTS = Layout(
    "total_messages bigint, senders array<struct<item: string, count: bigint>>, batch_id bigint",
    ("batch_id",),
)


def start_deduplication(
    messages: DataFrame, table: Table, rules: Rules = DEFAULT_RULES, live: bool = False
) -> StreamingQuery:
    """Append deduplicated readings, keeping deduplication state for the allowed lateness.

    ``dropDuplicates`` would shuffle every duplicate to the task that owns its key, whereas partial
    aggregation combines them before the shuffle. A reading is new if it was first and last seen in
    the same batch. Messages older than the watermark are dropped; the live job still stores them.
    """
    readings = valid_messages(messages).withColumn("batch_time", F.current_timestamp())
    # Add a minute because Spark evicts state for readings that fall exactly on the watermark.
    deduplicated = (
        with_watermark(readings, F.col("event_time") + minutes(1), rules)
        .groupBy(*READING_FIELDS, "clock")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )
    return start_stream(deduplicated, table, live=live, mode="update")


def start_slowdowns(
    messages: DataFrame, history: DataFrame, table: Table, live: bool = False
) -> StreamingQuery:
    """Append readings with a speed below half the sensor's historical mean for that hour of day.

    ``history`` is aggregated once at startup. The join runs as a batch job for each micro-batch, so
    adaptive query execution can handle skew from high-volume sensors.
    """
    hour = F.hour("event_time").alias("hour")
    baseline = materialize(
        history.groupBy("sensor_id", hour).agg(*total_aggregates()), "usual-speeds"
    )
    doubled_count = (2 * F.col("readings")).cast("decimal(15,0)")
    is_below_half_mean = exact_speed_cents().cast(
        "decimal(22,16)"
    ) * doubled_count < F.col("speed_cents")

    def write_batch(batch_df: DataFrame, batch_id: int) -> int:
        slowdowns = batch_df.join(baseline, ["sensor_id", "hour"]).filter(
            is_below_half_mean
        )
        return table.append_batch(
            slowdowns.withColumn("usual_speed", mean_speed()), batch_id
        )

    required_cols = [
        *MESSAGE_KEY,
        "sensor_id",
        "event_time",
        "avg_speed",
        "exact_speed",
    ]
    return start_stream(
        valid_messages(messages).select(*required_cols, hour),
        table,
        write_batch,
        live=live,
    )


def start_status(
    messages: DataFrame, table: Table, rules: Rules = DEFAULT_RULES, live: bool = False
) -> StreamingQuery:
    """Upsert each sensor's latest message into ``table``. Late messages never replace newer ones.

    Each batch writes rows only for the sensors it contains. A periodic full snapshot allows earlier
    slots to be reused, so the table does not grow over time.
    """
    congestion_index = (
        index_cents(exact_speed_cents(), F.col("vehicle_count"), rules=rules) / 100
    )
    level = congestion_level(congestion_index, rules).alias("congestion_level")
    newest_first = [F.desc(name) for name in JUNCTION_STATUS.newest_by]
    num_slots = 2 * _BATCHES_PER_BOARD

    def write_batch(batch_df: DataFrame, batch_id: int) -> int:
        if batch_id % _BATCHES_PER_BOARD == 0:
            batches_since_snapshot = range(
                max(batch_id - _BATCHES_PER_BOARD, 0), batch_id
            )
            snapshot = table.read_partitions(
                prior_id % num_slots for prior_id in batches_since_snapshot
            )
            batch_df = batch_df.unionByName(snapshot.drop("slot"))
        latest = first_per_key(batch_df, JUNCTION_STATUS.key, newest_first)
        return table.append_batch(
            latest.withColumn("slot", F.lit(batch_id % num_slots)), batch_id
        )

    readings = valid_messages(messages).select(*READING_FIELDS, level, *MESSAGE_KEY)
    return start_stream(readings, table, write_batch, live=live)


def build_status_board(status: DataFrame, silence_minutes: int = 60) -> DataFrame:
    """Return each sensor's status, flagged ``silent`` if it lags too far behind the latest event."""
    max_event_time = status.agg(F.max("event_time")).scalar()
    return status.select(
        "sensor_id",
        "junction_name",
        F.col("event_time").alias("last_event_time"),
        "vehicle_count",
        "avg_speed",
        "congestion_level",
        (F.col("event_time") + minutes(silence_minutes) < max_event_time).alias(
            "silent"
        ),
    )


def start_sender_counts(
    messages: DataFrame, table: Table, tracked: int = 2000, live: bool = False
) -> StreamingQuery:
    """Write approximate message counts for the most frequent keys after each batch.

    State is a single frequent-items sketch. The error in each count is less than 3 / ``tracked`` of
    the total message count, regardless of key cardinality.
    """
    top_senders = F.call_function(
        "approx_top_k", F.col("msg_key"), F.lit(tracked), F.lit(tracked)
    )
    counts = messages.filter(F.isnotnull("msg_key")).agg(
        F.count("*").alias("total_messages"), top_senders.alias("senders")
    )
    return start_stream(
        counts, table, live=live, every_seconds=WINDOW_TRIGGER_SECONDS, mode="complete"
    )


def find_heavy_senders(sender_counts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of all messages.

    Counts are approximate, so the threshold is lowered by 25% to avoid false negatives.
    """
    latest = sender_counts.orderBy(F.desc("batch_id")).limit(1)
    return (
        latest.select(F.inline("senders"), "total_messages")
        .toDF("msg_key", "messages", "total_messages")
        .filter(F.col("messages") >= 0.75 * min_share * F.col("total_messages"))
    )


def stream_deduplicated_readings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the streamed readings with duplicates from producer retries removed."""
    table = output_table(spark, out, "first_copies", DEDUPLICATED_READINGS)
    start_deduplication(stream_messages(spark, data_dir), table).awaitTermination()
    return table.read().select(*READING_FIELDS)


def stream_slowdown_vs_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return streamed readings below half their junction's historical mean speed for the hour."""
    table = output_table(spark, out, "slowdowns", SLOWDOWNS)
    messages = stream_messages(spark, data_dir, in_portions=True)
    start_slowdowns(
        messages, read_input(spark, data_dir, "traffic_raw"), table
    ).awaitTermination()
    return table.read().drop("event_date", "batch_id")


def stream_junction_status(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each junction's latest reading, congestion level and ``silent`` flag."""
    table = output_table(spark, out, "status", JUNCTION_STATUS)
    start_status(
        stream_messages(spark, data_dir, in_portions=True), table
    ).awaitTermination()
    return build_status_board(table.read())


def approx_heavy_senders(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate which sensors produce at least 1% of the topic's messages."""
    table = output_table(spark, out, "sender_counts", SENDER_COUNTS)
    start_sender_counts(
        stream_input(spark, data_dir, "sensor_messages"), table
    ).awaitTermination()
    return find_heavy_senders(table.read())
