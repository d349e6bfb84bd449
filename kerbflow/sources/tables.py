"""Partitioned output tables and their idempotent write operations."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.functions.times import utc_now
from kerbflow.operators.ranking import first_per_key
from kerbflow.session import (
    cached,
    materialize,
    empty_dataframe,
    temporary_tables,
    work_folder,
)
from kerbflow.sources.files import RETIRED_MARKER, SUCCESS_MARKER, Folder

_PROGRESS_FOLDER = "_progress"

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class RetiredPartitionError(RuntimeError):
    """Raised when appending to a partition that has expired but has not been purged yet."""


@dataclass(frozen=True)
class Layout:
    """Schema, partitioning and write options for a table.

    ``columns`` is the full DDL schema, including the ``partition_by`` columns. ``derived`` maps
    derived columns to their SQL expressions. ``stamp`` names a column that is set to the write
    timestamp if the input lacks it. ``gather`` rebalances rows by partition before writing, which
    costs a shuffle but produces well-sized files.

    A table with a ``key`` is an append-only change log. Reads return the latest row per key,
    ordered by ``newest_by``.
    """

    columns: str
    partition_by: tuple[str, ...]
    derived: Mapping[str, str] = field(default_factory=dict)
    stamp: str | None = None
    gather: bool = False
    key: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ("batch_id",)


def _list_retired_partitions(folder: Folder) -> list[list[str]]:
    return [
        unquote(name).split("=", 1)
        for name in folder.folders_with(RETIRED_MARKER, "*=*")
    ]


def exclude_retired_partitions(df: DataFrame, folder: Folder) -> DataFrame:
    """Filter out rows that belong to retired partitions of the table in ``folder``."""
    retired = _list_retired_partitions(folder)
    if not retired:
        return df
    columns, values = zip(*retired)
    partition_col = F.col(columns[0]).cast("string")
    return df.filter(partition_col.isNull() | ~partition_col.isin(*values))


class Table:
    """A Parquet table with Hive-style partitioning, readable by any Spark job.

    Concurrent writers are not supported. Write methods return the number of rows written and
    create no files for empty input.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout) -> None:
        self.spark = spark
        self.layout = layout
        self.schema = StructType.fromDDL(layout.columns)
        self._folder = Folder(spark, path)
        self._folder.create()
        self._partition = layout.partition_by[0]

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._folder.path

    @property
    def progress_path(self) -> str:
        """The checkpoint location of the stream that writes to this table."""
        return f"{self.path}/{_PROGRESS_FOLDER}"

    def has_stream_progress(self) -> bool:
        """Return whether the table has a streaming checkpoint."""
        return self._folder.holds(_PROGRESS_FOLDER)

    def is_empty(self) -> bool:
        """Return whether the table has no partitions yet. Does not trigger a Spark job."""
        return not self._folder.holds(f"{self._partition}=*")

    def read(self) -> DataFrame:
        """Read the table's current rows. All read methods exclude retired partitions."""
        return self._newest(
            exclude_retired_partitions(self._load([self.path]), self._folder)
        )

    def read_partitions(self, partition_values: Iterable) -> DataFrame:
        """Read the given top-level partitions without listing any others."""
        return self._newest(self._load_partitions(partition_values))

    def read_before(self, batch_id: int, partition_values: Iterable) -> DataFrame:
        """Read the given top-level partitions as they were before ``batch_id``, even on replay."""
        return self._newest(
            self._load_partitions(partition_values).filter(F.col("batch_id") < batch_id)
        )

    def partitions(self) -> list[str | None]:
        """List the active top-level partition values. Does not trigger a Spark job."""
        dir_names = self._folder.names(f"{self._partition}=*")
        values = sorted(
            {unquote(name).partition("=")[2] for name in dir_names}
            - set(self.retired())
        )
        return [None if value == _NULL_PARTITION else value for value in values]

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct top-level partition values in ``df``.

        Values are returned as strings because sensors can send dates outside Python's date range.
        """
        partition_col = F.expr(
            self.layout.derived.get(self._partition, self._partition)
        )
        return [
            row[0]
            for row in df.select(partition_col.cast("string")).distinct().collect()
        ]

    def append(self, df: DataFrame) -> int:
        """Append ``df``. This is the only non-idempotent write: a retry duplicates rows."""
        retired = set(self.retired())
        if retired and (conflicts := retired.intersection(self.partitions_of(df))):
            raise RetiredPartitionError(
                f"{', '.join(sorted(conflicts))} has expired in {self.path}"
            )
        return self._write(df, "append")

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        return self._write(df, "overwrite")

    def replace_all(self, df: DataFrame) -> int:
        """Overwrite the whole table, truncating any partition that has no rows in ``df``."""
        if self.is_empty():
            return self.replace_partitions(df)
        with temporary_tables():
            df = materialize(df, "replacement")
            empty_df = empty_dataframe(self.spark, self.layout.columns).drop(
                self._partition
            )
            for value in set(self.partitions()) - set(self.partitions_of(df)):
                empty_df.write.parquet(
                    f"{self.path}/{self._folder_name(value)}", "overwrite"
                )
            return self.replace_partitions(df)

    def append_batch(self, df: DataFrame, batch_id: int) -> int:
        """Append a micro-batch to a table partitioned by ``batch_id``; a replay overwrites it."""
        return self.replace_partitions(
            df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    def insert_missing(self, df: DataFrame, key_cols: Sequence[str]) -> int:
        """Insert the rows of ``df`` whose key is not already in the table.

        The key must determine the partition, since only the partitions in ``df`` are scanned.
        """
        if self.is_empty():
            return self.append(df)
        with temporary_tables():
            df = materialize(df, "to-insert")
            existing_keys = (
                self.read_partitions(self.partitions_of(df))
                .select(*key_cols)
                .distinct()
            )
            return self.append(df.join(existing_keys, list(key_cols), "left_anti"))

    def merge_batch(
        self,
        df: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> int:
        """Overwrite the partitions affected by a micro-batch with ``merge_fn(existing, df)``.

        ``merge_fn`` must be idempotent. Partition overwrites are not atomic, so the merged rows
        are staged first. If a batch fails partway through the overwrite, its replay recovers from
        the staged copy.
        """
        df = self.conform(df)
        staging = Folder(self.spark, f"{self.path}/_staged")
        committed_dirs = staging.folders_with(SUCCESS_MARKER, f"{batch_id}-*")
        if self.is_empty() and not committed_dirs:
            return self.replace_partitions(merge_fn(self.read_partitions([]), df))
        with cached(df):
            # Evaluate the batch even if it is already staged, as stateful streams require this.
            affected_partitions = self.partitions_of(df)
            if committed_dirs:
                return self._replace_from(f"{staging.path}/{committed_dirs[0]}")
            if not affected_partitions:
                return 0
            with staging.scratch(str(batch_id)) as staged_path:
                self.conform(
                    merge_fn(self.read_partitions(affected_partitions), df)
                ).write.parquet(staged_path)
                return self._replace_from(staged_path)

    def retire(self, partition_values: Iterable) -> None:
        """Remove the given top-level partitions from the table.

        Partitions written by this instance are deleted. Those from earlier runs are soft-deleted:
        a marker hides them from readers and blocks appends until the storage owner purges them.
        """
        for value in partition_values:
            self._folder.retire(self._folder_name(value))

    def retired(self) -> list[str]:
        """List the retired partitions that have not been purged yet."""
        return [value for _, value in _list_retired_partitions(self._folder)]

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema, adding missing derived and write timestamp columns."""
        input_cols = set(df.columns)
        timestamp_col = self.layout.stamp
        if timestamp_col and timestamp_col not in input_cols:
            df = df.withColumn(timestamp_col, utc_now())
        derived_exprs = {
            name: sql
            for name, sql in self.layout.derived.items()
            if name not in input_cols
        }
        return df.selectExpr(
            *[
                f"cast({derived_exprs.get(f.name, f.name)} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            ]
        )

    def _folder_name(self, value: object) -> str:
        return f"{self._partition}={_NULL_PARTITION if value is None else value}"

    def _load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(paths, "parquet", self.schema, basePath=self.path)

    def _load_partitions(self, partition_values: Iterable) -> DataFrame:
        paths = [
            f"{self.path}/{name}"
            for name in map(self._folder_name, partition_values)
            if self._folder.holds(name)
            and not self._folder.holds(f"{name}/{RETIRED_MARKER}")
        ]
        return (
            self._load(paths)
            if paths
            else empty_dataframe(self.spark, self.layout.columns)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        key_cols = self.layout.key
        order_by = [F.desc(name) for name in self.layout.newest_by]
        return (
            first_per_key(df, key_cols, order_by).drop("batch_id") if key_cols else df
        )

    def _replace_from(self, staged_path: str) -> int:
        return self.replace_partitions(
            self.spark.read.schema(self.schema).parquet(staged_path)
        )

    def _write(self, df: DataFrame, mode: str) -> int:
        layout = self.layout
        df = self.conform(df)
        if layout.gather:
            df = df.hint("rebalance", *layout.partition_by)
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("rows"))
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        # Streams never retire partitions, so micro-batches can skip the directory listings.
        with (
            nullcontext() if "batch_id" in self.schema.names else self._folder.adding()
        ):
            writer.parquet(self.path, mode, list(layout.partition_by))
        return observation.get["rows"]


def output_table(
    spark: SparkSession, out: str | None, name: str, layout: Layout
) -> Table:
    """Return table ``name`` under ``out``, which defaults to a new directory on shared storage."""
    return Table(spark, f"{out or work_folder(spark, 'output')}/{name}", layout)
