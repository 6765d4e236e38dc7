"""Persistent tables with atomic writes."""

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators.conversion import conform_to_schema
from tillscope.operators.updates import enforce_primary_key
from tillscope.schema import to_ddl
from tillscope.sources.files import Folder, CommitLog
from tillscope.workspace import create_inline_table

MIN_PARTITIONS = 8
PARTITION_BYTES = 128 * 2**20

# Repartition a table once its partitions exceed their target size by this factor.
_OVERGROWN = 4

CommitMetadata = Mapping[str, Any]


class Table(Protocol):
    """The interface that jobs use to read and write a table.

    Writing to a missing table creates it with the DataFrame's schema. Otherwise, a write selects
    the table's columns from the DataFrame and casts them to the table's types.
    """

    def create(self, schema: Mapping[str, str], key: str | None = None) -> None:
        """Create an empty table with the given schema if it does not exist."""

    def read(self) -> DataFrame:
        """Return all rows."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking for existing keys."""

    def upsert(self, df: DataFrame, key: str) -> None:
        """Insert or update rows by ``key``. Duplicate keys in ``df`` raise an error."""


@dataclass(frozen=True)
class _TableVersion:
    """A snapshot of a Parquet table, listing its active data folders.

    The key is hashed into ``partitions`` partitions, and ``parts`` maps each non-empty one to its
    folder. ``folders`` hold unpartitioned data, which may contain any key.
    """

    types: dict[str, str]
    key: str | None = None
    folders: list[str] = field(default_factory=list)
    partitions: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def all_folders(self) -> list[str]:
        return [*self.folders, *self.parts.values()]

    def partition(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.key).cast(self.types[self.key])), self.partitions
        )

    def parts_with(self, keys_df: DataFrame) -> dict[str, str]:
        """Return the non-empty partitions that the given keys hash to."""
        if not self.parts:
            return {}
        part_ids = keys_df.select(self.partition().cast("string")).distinct().collect()
        return {
            part_id: self.parts[part_id]
            for (part_id,) in part_ids
            if part_id in self.parts
        }


class ParquetTable:
    """A :class:`Table` backed by Parquet files.

    Each write creates a new folder under ``_data/`` and then records it in the commit log. Readers
    see a consistent snapshot, a failed write leaves the table unchanged, and previously read
    DataFrames stay valid. Commit metadata (``notes``) is committed atomically with the data, which
    lets jobs track the batches they have applied. Other tools ignore ``_data/``, so they cannot mix
    versions; they can read the plain Parquet files in :meth:`data_folders`.

    The first keyed write hash-partitions the table on that key. Subsequent keyed writes read and
    rewrite only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._journal = CommitLog(spark, path)

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return self._journal.latest()[0]

    def data_folders(self) -> list[str]:
        """Return the current snapshot's data folders. Writes never reuse a folder."""
        return list(map(self._location, self._current({})[1].all_folders()))

    def notes(self) -> CommitMetadata:
        """Return the merged commit metadata, with later commits taking precedence."""
        return self._current({})[1].notes

    def create(self, schema: Mapping[str, str], key: str | None = None) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if not self.exists():
            self._publish(0, _TableVersion(dict(schema), key))

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        snapshot = self._published()
        return self._scan(snapshot.all_folders(), snapshot.types)

    def read_keys(self, keys_df: DataFrame, key: str) -> DataFrame:
        """Read the rows whose ``key`` is in ``keys_df``, pruning all other partitions."""
        snapshot = self._published(key)
        folders = [*snapshot.folders, *snapshot.parts_with(keys_df).values()]
        return self._scan(folders, snapshot.types).join(keys_df, key, "left_semi")

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read a subset of :meth:`data_folders`, adding each row's source ``folder``."""
        prefix = self._location("")
        df = self._scan(
            [path.removeprefix(prefix) for path in folders], self._published().types
        )
        file_path = F.col("_metadata.file_path") if folders else F.lit("")
        folder_name = F.regexp_extract(file_path, ".*/_data/(.*)/", 1)
        return df.withColumn("folder", F.concat(F.lit(prefix), folder_name))

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite the table with ``df``."""
        version, snapshot = self._current(dict(df.dtypes))
        self._publish(version, self._rewritten(snapshot, df), notes)

    def redefine(self, df: DataFrame) -> None:
        """Overwrite both the table's data and its schema with those of ``df``."""
        self._publish(
            self.version(), self._rewritten(_TableVersion(dict(df.dtypes)), df)
        )

    def restore(self, version: int) -> None:
        """Roll the table back to ``version``."""
        latest_version, snapshot = self._current({})
        if latest_version != version:
            commit = self._journal.record(version)
            self._publish(
                latest_version,
                _TableVersion(**commit) if commit else _TableVersion(snapshot.types),
            )

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append ``df`` without checking for existing keys."""
        version, snapshot = self._current(dict(df.dtypes))
        new_folder = self._write(conform_to_schema(df, snapshot.types))
        self._publish(
            version, replace(snapshot, folders=[*snapshot.folders, new_folder]), notes
        )

    def upsert(
        self, df: DataFrame, key: str, notes: CommitMetadata | None = None
    ) -> None:
        """Insert or update rows by ``key``. Duplicate keys in ``df`` raise an error."""
        self._merge(df, key, notes, lambda typed_df: enforce_primary_key(typed_df, key))

    def replace_keys(
        self, df: DataFrame, key: str, notes: CommitMetadata | None = None
    ) -> None:
        """Overwrite all rows for each key in ``df``. Keys must not be null."""
        self._merge(df, key, notes, lambda typed_df: typed_df)

    def unused_folders(self) -> list[str]:
        """List folders from old versions and uncommitted writes, for a retention job to delete."""
        stored_paths = []
        for path in map(self._location, Folder(self.spark, self._location("")).names()):
            stored_paths += [
                f"{path}/{name}" for name in self._partitions_in(path)
            ] or [path]
        return sorted(set(stored_paths) - set(self.data_folders()))

    def _merge(
        self,
        df: DataFrame,
        key: str,
        notes: CommitMetadata | None,
        validate: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``df`` by ``key``, staging it first so Spark has size statistics for the join."""
        version, snapshot = self._current(dict(df.dtypes), key)
        staging_folder = self._write(validate(conform_to_schema(df, snapshot.types)))
        incoming_df = self._scan([staging_folder], snapshot.types)
        affected_parts = (
            snapshot.parts if snapshot.folders else snapshot.parts_with(incoming_df)
        )
        input_folders = [*snapshot.folders, *affected_parts.values()]
        max_bytes = _OVERGROWN * PARTITION_BYTES * max(1, len(affected_parts))
        if not snapshot.parts or self._size(staging_folder, *input_folders) > max_bytes:
            affected_parts, input_folders = snapshot.parts, snapshot.all_folders()
            num_partitions = -(
                -self._size(staging_folder, *input_folders) // PARTITION_BYTES
            )
            snapshot = replace(snapshot, partitions=max(MIN_PARTITIONS, num_partitions))

        unchanged_df = self._scan(input_folders, snapshot.types).join(
            incoming_df, key, "left_anti"
        )
        merged_df = incoming_df.unionByName(unchanged_df).withColumn(
            "_part", snapshot.partition()
        )
        output_folder = self._write(merged_df.hint("rebalance", "_part"), "_part")
        parts = {
            part: path
            for part, path in snapshot.parts.items()
            if part not in affected_parts
        }
        for name in self._partitions_in(self._location(output_folder)):
            parts[name.removeprefix("_part=")] = f"{output_folder}/{name}"
        self._publish(version, replace(snapshot, folders=[], parts=parts), notes)

    def _current(
        self, schema: dict[str, str], key: str | None = None
    ) -> tuple[int, _TableVersion]:
        """Return the latest version and its snapshot, or an empty snapshot with ``schema``."""
        version, commit = self._journal.latest()
        snapshot = _TableVersion(**commit) if commit else _TableVersion(schema)
        if key and snapshot.key not in (None, key):
            raise ValueError(
                f"the table at {self.path} is keyed by {snapshot.key}, not by {key}"
            )
        return version, replace(snapshot, key=snapshot.key or key)

    def _published(self, key: str | None = None) -> _TableVersion:
        version, snapshot = self._current({}, key)
        if not version:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return snapshot

    def _publish(
        self, after: int, version: _TableVersion, notes: CommitMetadata | None = None
    ) -> None:
        self._journal.add(
            asdict(replace(version, notes={**version.notes, **(notes or {})})), after
        )

    def _rewritten(self, version: _TableVersion, df: DataFrame) -> _TableVersion:
        return replace(
            version,
            folders=[self._write(conform_to_schema(df, version.types))],
            parts={},
        )

    def _scan(self, folders: list[str], schema: Mapping[str, str]) -> DataFrame:
        if not folders:
            return create_inline_table(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(
            *map(self._location, folders)
        )

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        folder = uuid.uuid4().hex
        df.write.partitionBy(*partition_by).parquet(self._location(folder))
        return folder

    def _partitions_in(self, location: str) -> list[str]:
        return [
            name
            for name in Folder(self.spark, location).names()
            if name.startswith("_part=")
        ]

    def _size(self, *folders: str) -> int:
        return sum(
            Folder(self.spark, self._location(folder)).size() for folder in folders
        )

    def _location(self, folder: str) -> str:
        return f"{self.path}/_data/{folder}"


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the data and schema of the table at ``path`` with ``df``, then read it back."""
    table = ParquetTable(df.sparkSession, path)
    table.redefine(df)
    return table.read()
