"""File utilities for any Hadoop-compatible file system."""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from fnmatch import fnmatchcase
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits to the same path first. The failed write is not visible."""


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._make_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._make_path(path)
        self._system = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = ".") -> bool:
        """Return whether the folder, or the entry ``name`` in it, exists."""
        return self._system.exists(self._path(name))

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self.exists() and self._system.getFileStatus(self._root).isDirectory()

    def names(self) -> Iterator[str]:
        """Yield the names of the folder's entries, or nothing if it does not exist."""
        if self.exists():
            for status in self._system.listStatus(self._root):
                yield status.getPath().getName()

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system's scheme and host."""
        return self._system.makeQualified(self._root).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._system.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Fail if it already exists."""
        staging_name = new_staging_name()
        stream = self._system.create(self._path(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.reveal(staging_name, name)

    def reveal(self, staging_name: str, name: str) -> None:
        """Atomically rename a staged file or folder to ``name``. Fail if the target exists."""
        source = self._path(staging_name)
        target = self._path(name)
        try:
            published = not self.exists(name) and self._system.rename(source, target)
        except Py4JJavaError:
            if not self.exists(name):
                raise
            published = False
        if not published:
            raise ConcurrentWriteError(f"{target} was written by another job")

    def _path(self, name: str):
        return self._make_path(self._root, name)


def new_staging_name() -> str:
    """Generate a unique staging file or folder name that Parquet and CSV readers ignore."""
    return f"_draft-{uuid.uuid4().hex}"


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` is missing or only partially written."""
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(
            f"input not found at {path}; run the job that produces it first"
        )
    if (
        folder.is_folder()
        and folder.exists("_temporary")
        and not folder.exists("_SUCCESS")
    ):
        raise FileNotFoundError(
            f"the input at {path} is half written; let its job finish first"
        )


def require_safe_overwrite(spark: SparkSession, path: str, *patterns: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than the job's own output."""
    for name in Folder(spark, path).names():
        if not any(
            fnmatchcase(name, pattern)
            for pattern in (*patterns, "_SUCCESS", "_temporary")
        ):
            raise FileExistsError(
                f"will not overwrite {path}: {name} is no part of this output"
            )


class CommitLog:
    """A log of JSON records versioned from 1, where the latest record is the current state.

    Tables, models and job stages become visible by adding a record once their files are complete.
    The log assumes one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/_journal")

    def latest(self) -> tuple[int, dict[str, Any] | None]:
        """Return the latest version and its record, or ``(0, None)`` if the log is empty."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        next_version = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda v: not self._has(v),
        )
        version = next_version - 1
        return version, self.record(version)

    def record(self, version: int) -> dict[str, Any] | None:
        """Return the record for ``version``, or ``None`` for version 0."""
        return (
            json.loads(self._folder.read_text(self._name(version))) if version else None
        )

    def add(self, record: dict[str, Any], after: int | None = None) -> None:
        """Append a record. If ``after`` is given, fail unless it is still the latest version."""
        previous_version = self.latest()[0] if after is None else after
        self._folder.publish(
            self._name(previous_version + 1), json.dumps(record).encode()
        )

    def _has(self, version: int) -> bool:
        return self._folder.exists(self._name(version))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"


class AppliedBatchRegistry:
    """A registry of the batch IDs that a job has applied, with constant-time lookups.

    The job stores its latest batch ID together with that batch's result. The ID is registered
    here before the next batch is applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/_batches")

    def is_new(self, batch_id: str, last_batch_id: str | None) -> bool:
        """Register ``last_batch_id`` as applied, then return whether ``batch_id`` is unapplied."""
        if last_batch_id is not None and not self._folder.exists(
            self._marker(last_batch_id)
        ):
            self._folder.publish(self._marker(last_batch_id), last_batch_id.encode())
        return not self._folder.exists(self._marker(batch_id))

    @staticmethod
    def _marker(batch_id: str) -> str:
        return hashlib.sha256(batch_id.encode()).hexdigest()
