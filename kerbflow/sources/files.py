"""Directory operations for tables on any Hadoop-compatible file system."""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

RETIRED_MARKER = "_RETIRED"
# Marker file that Spark adds to an output directory when the write completes.
SUCCESS_MARKER = "_SUCCESS"


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on shared storage. Names and glob patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._root)

    def entries(self) -> list[str]:
        """List the names of the directory's direct children. The directory must exist."""
        statuses = self._file_system.listStatus(self._root)
        return sorted(status.getPath().getName() for status in statuses)

    def entry_of_row(self) -> Column:
        """Return a column naming the direct child of this directory that each row was read from."""
        depth = self._file_system.makeQualified(self._root).toUri().getPath().count("/")
        segments = F.split(
            F.parse_url(F.col("_metadata.file_path"), F.lit("PATH")), "/+"
        )
        return F.url_decode(F.replace(segments[depth + 1], F.lit("+"), F.lit("%2B")))

    def has(self, *segments: str) -> bool:
        """Return whether the literal path formed by joining ``segments`` exists."""
        return self._file_system.exists(
            self._hadoop_path("/".join([self.path, *segments]))
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any path matches the glob ``pattern``."""
        return len(self._matches(pattern)) > 0

    def names(self, pattern: str) -> list[str]:
        """List the names of entries matching the glob ``pattern``."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def folders_with(self, marker: str, pattern: str = "*") -> list[str]:
        """List the names of subdirectories that match ``pattern`` and contain a ``marker`` file."""
        statuses = self._matches(f"{pattern}/{marker}")
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def touch(self, name: str) -> None:
        """Create an empty file if it does not exist."""
        self._file_system.createNewFile(self._hadoop_path(f"{self.path}/{name}"))

    def new_path(self, prefix: str) -> str:
        """Return a unique subdirectory path, tracked so that :meth:`discard` can delete it."""
        path = f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        self._own.add(path)
        return path

    @contextmanager
    def adding(self) -> Iterator[None]:
        """Track entries added within the context for :meth:`discard`. Assumes a single writer."""
        existing = set(self.entries())
        yield
        self._own.update(
            f"{self.path}/{name}" for name in self.entries() if name not in existing
        )

    def discard(self, path: str) -> bool:
        """Delete a subdirectory tracked by this instance, and return whether it was tracked.

        The success marker is deleted first so a partially deleted directory never looks complete.
        """
        if path not in self._own:
            return False
        self._own.remove(path)
        self._file_system.delete(self._hadoop_path(f"{path}/{SUCCESS_MARKER}"), False)
        self._file_system.delete(self._hadoop_path(path), True)
        return True

    def retire(self, name: str) -> None:
        """Delete or soft-delete an entry.

        Entries created by this run are deleted. Subdirectories from earlier runs are never deleted:
        a tombstone marker tells readers to skip them and the storage owner to purge them.
        """
        path = f"{self.path}/{name}"
        if self.discard(path):
            return
        if self._file_system.getFileStatus(self._hadoop_path(path)).isDirectory():
            self.touch(f"{name}/{RETIRED_MARKER}")
        log.warning("%s has expired and can be purged", path)

    @contextmanager
    def scratch(self, prefix: str) -> Iterator[str]:
        """Yield a temporary subdirectory path and delete it if the context exits without error."""
        path = self.new_path(prefix)
        yield path
        self.discard(path)

    def _matches(self, pattern: str):
        glob = self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        return self._file_system.globStatus(glob) or []
