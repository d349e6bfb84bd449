"""Spark session helpers and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A short-lived cache is not worth compressing, and should be coalesced like any other shuffle.
_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Track each materialized table's location and the tables created in the current temporary scope.
_MATERIALIZED_LOCATIONS: WeakKeyDictionary[DataFrame, tuple[Folder, str]] = (
    WeakKeyDictionary()
)
_TEMP_TABLES: ContextVar[list[DataFrame]] = ContextVar("temporary tables")


def build_session(app_name: str = "kerbflow") -> SparkSession:
    """Get or create the CLI session; master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to config keys that are not already set in the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kerbflow-"))
    return spark.sparkContext.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique working path under the shared directory."""
    return f"{shared_folder(spark)}/kerbflow/{purpose}-{uuid.uuid4().hex}"


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    null_columns = [
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(null_columns).limit(0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context and unpersist on exit.

    Do not write to a source directory of ``rows`` inside the context: Spark would recompute them.
    """
    with default_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates the lineage and is resilient to executor loss. It also gives the optimizer
    accurate size statistics, so downstream joins broadcast only tables that are actually small.
    """
    spark = rows.sparkSession
    folder = Folder(spark, f"{shared_folder(spark)}/kerbflow")
    path = folder.new_path(purpose)
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_LOCATIONS[materialized_df] = folder, path
    _TEMP_TABLES.get([]).append(materialized_df)
    return materialized_df


def materialize_counting(
    rows: DataFrame, purpose: str, where: Column
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows matching ``where`` in the same job."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count_if(where).alias("rows")), purpose
    )
    return materialized_df, observation.get["rows"]


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables from :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        folder, path = _MATERIALIZED_LOCATIONS[table]
        folder.discard(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the tables materialized within the context and release them on exit."""
    token = _TEMP_TABLES.set([])
    try:
        yield
    finally:
        temp_tables = _TEMP_TABLES.get()
        _TEMP_TABLES.reset(token)
        release(*temp_tables)
