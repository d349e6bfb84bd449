"""Readers for a data directory's input tables, each a Parquet file or directory ``<name>.parquet``.

The streaming and nightly jobs write their tables under the same names, so their output directory
can also be used as a data directory.
"""

from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.dates import between_dates, date_order, dates_between, on_dates
from kerbflow.session import empty_dataframe
from kerbflow.sources.files import RETIRED_MARKER, Folder, escape_glob
from kerbflow.sources.schemas import INPUT_SCHEMAS, LIVE_OUTPUT_SCHEMAS, column_names
from kerbflow.sources.tables import exclude_retired_partitions

# Each table's timestamp column and the date partition column derived from it.
_DATE_COLUMNS = {
    "traffic_raw": ("event_time", "event_date"),
    "critical_traffic": ("alert_time", "alert_date"),
    "congestion_windows": ("window_start", "window_date"),
    "quarantine": ("broker_time", "arrival_date"),
}

# On-disk size of the messages that one core can hold in memory after decoding.
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def input_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    table_dir = Folder(spark, input_path(data_dir, name))
    return exclude_retired_partitions(
        spark.read.schema(schema).parquet(table_dir.path), table_dir
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name``."""
    return _read(spark, data_dir, name, INPUT_SCHEMAS[name]).select(
        column_names(INPUT_SCHEMAS[name])
    )


def _list_date_partitions(
    spark: SparkSession, data_dir: str, name: str
) -> dict[str, str]:
    """Map active partition dates to paths, newest first; empty if not partitioned by date."""
    table_dir = Folder(spark, input_path(data_dir, name))
    pattern = f"{_DATE_COLUMNS[name][1]}=*-??-??"
    partition_dirs = set(table_dir.names(pattern)) - set(
        table_dir.folders_with(RETIRED_MARKER, pattern)
    )
    paths = {
        dir_name.partition("=")[2]: f"{table_dir.path}/{dir_name}"
        for dir_name in partition_dirs
    }
    return {day: paths[day] for day in sorted(paths, key=date_order, reverse=True)}


def _read_folders(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    if not paths:
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def read_date_range(
    spark: SparkSession,
    data_dir: str,
    name: str,
    first: date | None,
    last: date | None,
    schemas: Mapping[str, str] = INPUT_SCHEMAS,
) -> DataFrame:
    """Read rows with UTC dates from ``first`` to ``last`` inclusive; None means unbounded.

    For date-partitioned tables, partitions outside the range are pruned before listing their files.
    """
    if partitions := _list_date_partitions(spark, data_dir, name):
        selected_dates = dates_between(partitions, first, last)
        return _read_folders(
            spark, schemas[name], [partitions[day] for day in selected_dates]
        )
    df = _read(spark, data_dir, name, schemas[name]).select(column_names(schemas[name]))
    return between_dates(df, _DATE_COLUMNS[name][0], first, last)


def read_days(
    spark: SparkSession, data_dir: str, name: str, days: Collection[str]
) -> DataFrame:
    """Read rows for the given date strings, pruning partitions like :func:`read_date_range`."""
    if partitions := _list_date_partitions(spark, data_dir, name):
        return _read_folders(
            spark,
            INPUT_SCHEMAS[name],
            [partitions[day] for day in partitions if day in days],
        )
    return on_dates(read_input(spark, data_dir, name), _DATE_COLUMNS[name][0], days)


def read_latest_dates(
    spark: SparkSession,
    data_dir: str,
    name: str,
    is_sufficient: Callable[[DataFrame], bool],
) -> DataFrame:
    """Read the latest 1, 2, 4, ... partitions until ``is_sufficient`` is true, else the full table."""
    paths = list(_list_date_partitions(spark, data_dir, name).values())
    num_partitions = 1
    while num_partitions < len(paths):
        if is_sufficient(
            df := _read_folders(spark, INPUT_SCHEMAS[name], paths[:num_partitions])
        ):
            return df
        num_partitions *= 2
    return read_input(spark, data_dir, name)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the input table ``name`` as a file stream that picks up new files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{name}.parquet}}")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages recorded from the sensor topic."""
    return read_input(spark, data_dir, "sensor_messages")


def stream_messages(
    spark: SparkSession, data_dir: str, in_portions: bool = False
) -> DataFrame:
    """Replay the recorded sensor messages as a stream.

    By default they arrive in one micro-batch, so no message is late. Jobs that accept arbitrarily
    late data should set ``in_portions`` to limit the micro-batch size and checkpoint incrementally.
    """
    bytes_per_batch = (
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        if in_portions
        else None
    )
    return stream_input(spark, data_dir, "sensor_messages", bytes_per_batch)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table in ``data_dir`` as a temporary view with the same name.

    Event tables also expose a date column, such as ``event_date``. Filtering on that column enables
    partition pruning.
    """
    folder = Folder(spark, data_dir)
    for name, schema in (INPUT_SCHEMAS | LIVE_OUTPUT_SCHEMAS).items():
        if folder.holds(f"{name}.parquet"):
            df = _read(spark, data_dir, name, schema)
            view_columns = column_names(schema)
            if name in _DATE_COLUMNS:
                time_col, date_col = _DATE_COLUMNS[name]
                view_columns = [
                    *view_columns,
                    (
                        date_col
                        if date_col in df.columns
                        else F.to_date(time_col).alias(date_col)
                    ),
                ]
            df.select(view_columns).createOrReplaceTempView(name)
