"""Shared pytest fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_data_folder

SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "2",
    # This zone has a DST transition within the data's date range, which must not affect results.
    "spark.sql.session.timeZone": "America/New_York",
    # Cluster nodes often lack a UTF-8 locale, so text handling must not depend on one.
    "spark.driver.defaultJavaOptions": "-Dfile.encoding=US-ASCII",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# On small inputs, runtime is dominated by planning, compilation and the subprocesses Hadoop
# spawns for each local file. These settings reduce that overhead without affecting results.
PERFORMANCE_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create the shared Spark session. Failed tasks are retried, as on a cluster."""
    builder = SparkSession.builder.master("local[*,2]").config(
        map=SETTINGS | PERFORMANCE_SETTINGS
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return data folders by name: two recorded datasets, edge cases and empty tables."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
