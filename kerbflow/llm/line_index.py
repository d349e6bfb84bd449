"""An incremental index of a corpus's line hashes, stored LSM-style as levels of sorted runs.

A run is a Parquet table that is bucketed and sorted by hash. Sort-merge joins between a batch and
the runs therefore shuffle and sort only the batch, regardless of the size of the runs.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.session import default_settings, materialize
from kerbflow.sources.files import SUCCESS_MARKER, Folder

HASH_COLUMNS = ["hash_high", "hash_low"]

# Per line hash, a run stores the document count and the largest document id (the owner).
_ENTRY_SCHEMA = "hash_high bigint, hash_low bigint, documents bigint, owner bigint"
_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-\w+")
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@dataclass(frozen=True)
class Run:
    """A committed run covering batches ``first`` to ``last``."""

    name: str
    level: int
    first: int
    last: int
    buckets: int

    def replaces(self, other: "Run") -> bool:
        """Return whether ``other`` was compacted into this run."""
        return (
            self.level > other.level
            and self.first <= other.first
            and other.last <= self.last
        )


class LineIndex:
    """A line hash index stored as runs under ``path``. Supports one writer at a time.

    A line is *repeated* once it occurs in ``min_documents`` documents; always open an index with
    the same value. Each batch adds a level 0 run, and ``fan_in`` runs of a level are compacted into
    one of the next. The first run fixes the number of ``buckets``, which defaults to the session's
    shuffle partition count. Only committed runs are read, so a failed job is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 3,
        fan_in: int = 3,
        buckets: int | None = None,
    ) -> None:
        if fan_in < 2:
            raise ValueError("compaction needs a fan_in of at least 2")
        self._spark = spark
        # Use the full URI: the catalog resolves relative paths against the warehouse directory.
        self._folder = Folder(spark, Folder(spark, path).uri)
        self._min_documents = min_documents
        self._fan_in = fan_in
        requested_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._buckets = next((run.buckets for run in self.runs()), requested_buckets)

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        matches = map(
            _RUN_NAME_PATTERN.fullmatch, self._folder.folders_with(SUCCESS_MARKER)
        )
        committed = [
            Run(match[0], *map(int, match.groups())) for match in matches if match
        ]
        active = [
            run
            for run in committed
            if not any(other.replaces(run) for other in committed)
        ]
        return sorted(active, key=lambda run: run.first)

    def add(self, lines: DataFrame, batch_no: int) -> None:
        """Index a batch of ``lines``, which must have ``HASH_COLUMNS`` and ``doc_id``.

        Batch numbers must increase; an already indexed batch is skipped. All rows of a document
        must be in the same batch. Lines that an existing run records as repeated, with an equal or
        larger owner id, are omitted from the new run because they cannot change the result.
        """
        runs = self.runs()
        if all(run.last < batch_no for run in runs):
            docs_by_hash = (
                lines.select(*HASH_COLUMNS, F.col("doc_id").cast("bigint"))
                .distinct()
                .groupBy(HASH_COLUMNS)
            )
            entries = docs_by_hash.agg(
                F.count("*").alias("documents"), F.max("doc_id").alias("owner")
            )
            entries = entries.repartition(self._buckets, *HASH_COLUMNS)
            for run in runs:
                duplicates = self._read(run).filter(self._is_repeated()).hint("merge")
                join_conditions = [
                    entries[name] == duplicates[name] for name in HASH_COLUMNS
                ]
                join_conditions.append(entries["owner"] <= duplicates["owner"])
                entries = entries.join(duplicates, join_conditions, "left_anti")
            self._write(entries, 0, batch_no, batch_no)
        self._compact()

    def repeated(self, lines: DataFrame) -> DataFrame:
        """Return ``HASH_COLUMNS`` and ``owner`` (largest document id) for the repeated ``lines``."""
        doc_count = F.col("documents")
        owner = F.col("owner")
        totals = (
            lines.select(HASH_COLUMNS)
            .distinct()
            .repartition(self._buckets, *HASH_COLUMNS)
        )
        totals = totals.withColumns(
            {"documents": F.lit(0), "owner": F.lit(None).cast("bigint")}
        )
        for run in self.runs():
            run_entries = (
                self._read(run).toDF(*HASH_COLUMNS, "counted", "holder").hint("merge")
            )
            totals = totals.join(run_entries, HASH_COLUMNS, "left").select(
                *HASH_COLUMNS,
                (doc_count + F.zeroifnull("counted")).alias("documents"),
                F.greatest(owner, "holder").alias("owner"),
            )
        with default_settings(self._spark, _SORTED_BUCKET_SCAN_CONF):
            return materialize(
                totals.filter(self._is_repeated()).drop("documents"), "repeated-lines"
            )

    def _is_repeated(self) -> Column:
        return F.col("documents") >= self._min_documents

    def _compact(self) -> None:
        while len(latest_runs := self.runs()[-self._fan_in :]) == self._fan_in:
            if latest_runs[0].level != latest_runs[-1].level:
                return
            # The runs are read as plain files: Spark 4.1 aggregates a union of bucketed tables
            # without a shuffle even when it then ignores their buckets, which splits the groups.
            paths = [f"{self._folder.path}/{run.name}" for run in latest_runs]
            merged = (
                self._spark.read.schema(_ENTRY_SCHEMA)
                .parquet(*paths)
                .repartition(self._buckets, *HASH_COLUMNS)
                .groupBy(HASH_COLUMNS)
                .agg(
                    F.sum("documents").alias("documents"), F.max("owner").alias("owner")
                )
            )
            self._write(
                merged,
                latest_runs[0].level + 1,
                latest_runs[0].first,
                latest_runs[-1].last,
            )
            for path in paths:
                self._folder.discard(path)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Cleanup keeps the files."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(
        self, entries: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        path = self._folder.new_path(
            f"level{level}-batches{first_batch}to{last_batch}-buckets{self._buckets}"
        )
        with self._table_name() as table, default_settings(
            self._spark, _SORTED_BUCKET_SCAN_CONF
        ):
            writer = entries.write.bucketBy(self._buckets, *HASH_COLUMNS).sortBy(
                *HASH_COLUMNS
            )
            writer.saveAsTable(table, "parquet", path=path)

    def _read(self, run: Run) -> DataFrame:
        bucket_columns = ", ".join(HASH_COLUMNS)
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet CLUSTERED BY ({bucket_columns}) "
                f"SORTED BY ({bucket_columns}) INTO {run.buckets} BUCKETS LOCATION :path",
                {"path": f"{self._folder.path}/{run.name}"},
            )
            return self._spark.table(table).select("*")
