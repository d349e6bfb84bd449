"""Start streaming queries that write to tables, and await their termination."""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbflow.session import default_settings, is_local_mode, temporary_tables
from kerbflow.sources.tables import Table

log = logging.getLogger(__name__)

# Trigger intervals for live jobs. Rows and alerts need lower latency than window aggregates.
ROW_TRIGGER_SECONDS = 5
WINDOW_TRIGGER_SECONDS = 30

# Store state in RocksDB so that executor heap size does not limit the number of open windows.
OFF_HEAP_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 0.2

BatchWriter = Callable[[DataFrame, int], int]


def _state_settings(spark: SparkSession) -> dict[str, str | int]:
    """Return state store settings for a new stream, sized to the cluster.

    These settings are fixed when a stream first starts, and adaptive coalescing does not apply.
    Spark's default of 200 state partitions is too low for a large cluster and too high for a small
    one.
    """
    shuffle_conf = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    return shuffle_conf if is_local_mode(spark) else shuffle_conf | OFF_HEAP_STATE


def start_stream(
    stream_df: DataFrame,
    table: Table,
    write_batch: BatchWriter | None = None,
    *,
    live: bool,
    every_seconds: int = ROW_TRIGGER_SECONDS,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` per micro-batch (default: append to ``table``).

    The checkpoint is stored inside the table directory so that it is moved or reset together with
    the data. This keeps batch IDs consistent with the rows written under them.
    """
    write_batch = write_batch or table.append_batch

    def write_and_log(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            rows_written = write_batch(batch_df, batch_id)
        if rows_written:
            log.info("batch %d wrote %d rows to %s", batch_id, rows_written, table.path)

    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if live
        else {"availableNow": True}
    )
    with default_settings(
        stream_df.sparkSession, _state_settings(stream_df.sparkSession)
    ):
        return (
            stream_df.writeStream.foreachBatch(write_and_log)
            .outputMode(mode)
            .option("checkpointLocation", table.progress_path)
            .trigger(**trigger)
            .start()
        )


def await_streams(
    queries: Collection[StreamingQuery],
    live: bool,
    on_poll: Callable[[], None] | None = None,
) -> None:
    """Wait for a group of related streaming queries, raising the first failure.

    With ``live=True``, return as soon as any query terminates. Otherwise, wait for all of them to
    finish.
    """
    while True:
        terminated = [query.awaitTermination(_POLL_SECONDS) for query in queries]
        if all(terminated) or (live and any(terminated)):
            return
        if on_poll:
            on_poll()
