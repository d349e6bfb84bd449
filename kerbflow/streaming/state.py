"""Streaming state across micro-batches: watermarks, table-backed state and event-time tracking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from kerbflow.functions.times import minutes, to_instant, window_start
from kerbflow.rules import Rules
from kerbflow.sources.tables import Layout, Table


def _capped_event_time() -> Column:
    """Return the message's event time, capped at its broker arrival time."""
    return F.least("event_time", "broker_time")


def with_watermark(messages: DataFrame, time_col: Column, rules: Rules) -> DataFrame:
    """Add a ``clock`` column. Groups keyed on it close once the watermark passes ``time_col``.

    The watermark is derived from a separate column, so a future-dated message is grouped by its own
    event time without closing the groups of all other sensors.

    The initial watermark is the Unix epoch, so even the first batch would drop older rows, such as
    readings from a sensor whose clock was reset. ``clock`` is clamped to just after the epoch for
    those rows, so grouping keys must include the actual time as well as ``clock``.
    """

    def to_clamped_instant(timestamp: Column) -> Column:
        return F.greatest(to_instant(timestamp), F.timestamp_seconds(F.lit(1)))

    progress = to_clamped_instant(
        F.col("event_time") if rules.trust_clocks else _capped_event_time()
    )
    delay = f"{rules.lateness_minutes} minutes"
    watermarked = messages.withColumn("reached", progress).withWatermark(
        "reached", delay
    )
    # Spark identifies the event-time column to compare with the watermark by its metadata.
    clock = to_clamped_instant(time_col).alias(
        "clock", metadata=watermarked.schema["reached"].metadata
    )
    return watermarked.select(*messages.columns, clock)


def group_by_live_window(
    messages: DataFrame, keys: Sequence[str], rules: Rules
) -> GroupedData:
    """Group a stream by ``keys`` and ``window_start``; windows close after the allowed lateness."""
    windowed = messages.withColumn(
        "window_start", window_start("event_time", rules.window_minutes)
    )
    window_end = F.col("window_start") + minutes(rules.window_minutes)
    return with_watermark(windowed, window_end, rules).groupBy(
        *keys, "window_start", "clock"
    )


class BatchStateStore:
    """State passed from one micro-batch to the next, stored under the output table's path.

    Spark's stateful operators send all rows for a key to one task. Storing state in a table makes
    each batch a regular Spark job, which can pre-aggregate and split a skewed sensor key. Batches
    alternate between two slot partitions, so a replayed batch can still read the previous batch's
    state. Every batch must call ``save``, even if it has no input.
    """

    def __init__(self, table: Table, columns: str, name: str = "carried") -> None:
        columns = f"{columns}, batch_id bigint, slot int"
        layout = Layout(columns, ("slot",), {"slot": "batch_id % 2"})
        self._slots = Table(table.spark, f"{table.path}/_{name}", layout)

    def before(self, batch_id: int) -> DataFrame:
        """Return the state saved by the batch preceding ``batch_id``."""
        return self._saved_by(batch_id - 1)

    def save(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Save ``rows`` as state for the batch after ``batch_id`` and return the stored copy."""
        self._slots.append_batch(rows, batch_id)
        return self._saved_by(batch_id)

    def _saved_by(self, batch_id: int) -> DataFrame:
        slot_df = self._slots.read_partitions([batch_id % 2])
        return slot_df.filter(F.col("batch_id") == batch_id).drop("batch_id", "slot")


class EventTimeTracker:
    """Tracks the maximum event time seen in the stream that feeds a table.

    Event times are capped at the broker arrival time, so a sensor whose clock runs ahead cannot
    make messages from other sensors appear late.
    """

    def __init__(self, table: Table) -> None:
        self._readings = BatchStateStore(table, "reached timestamp_ntz", "clock")

    def advance(self, messages: DataFrame, batch_id: int) -> Column:
        """Update the maximum event time and return its prior value (null for the first batch)."""
        previous_state = self._readings.before(batch_id)
        event_times = previous_state.union(messages.select(_capped_event_time()))
        self._readings.save(
            event_times.agg(F.max("reached").alias("reached")), batch_id
        )
        return previous_state.agg(F.max("reached")).scalar()
