"""Helpers for running streaming queries with exactly-once micro-batch writes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillscope.schema import to_ddl
from tillscope.sources.files import Folder, new_staging_name
from tillscope.sources.tables import CommitMetadata, ParquetTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamingJob(Protocol):
    """A job that consumes a stream and maintains a result incrementally."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None, /
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. On restart, Spark may replay the last one with the same batch ID.

    To make a write idempotent, check ``is_in`` first and commit ``mark`` together with the data.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def mark(self) -> CommitMetadata:
        """The commit metadata that records this batch as applied."""
        return {f"stream {self.stream_id}": self.number}

    def is_in(self, table: ParquetTable) -> bool:
        """Return whether this batch has already been committed to ``table``."""
        return all(
            table.notes().get(key, -1) >= batch_id
            for key, batch_id in self.mark.items()
        )


class BatchFolderSink:
    """An append-only sink that writes plain Parquet, with one folder per micro-batch.

    Each batch is written to a staging folder and renamed once complete, so any tool or downstream
    stream can read the table. This requires a file system with atomic directory renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def append(self, batch: MicroBatch, df: DataFrame) -> None:
        """Write ``df`` as the output of ``batch``, unless that batch is already committed."""
        folder = Folder(self._spark, self.path)
        batch_name = f"batch={batch.stream_id}_{batch.number:010d}"
        if not folder.exists(batch_name):
            staging_name = new_staging_name()
            df.write.parquet(f"{self.path}/{staging_name}")
            folder.reveal(staging_name, batch_name)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return any(
            name.startswith("batch=") for name in Folder(self._spark, self.path).names()
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._spark.read.parquet(self.path, recursiveFileLookup=True)

    def follow(self, schema: Mapping[str, str]) -> DataFrame:
        """Read existing and future batches as a stream with the given schema."""
        reader = self._spark.readStream.schema(to_ddl(schema))
        return reader.parquet(f"{self.path}/batch=*", recursiveFileLookup=True)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that passes each batch of new or updated rows to ``process_batch``.

    With a trigger ``interval`` such as '5 minutes', the query runs until stopped. Without one, it
    processes the available data and terminates, which suits scheduled runs. The checkpoint is
    stored in ``<folder>/checkpoint``. State grows with the number of customers, so RocksDB is used
    unless the session configures another state store provider.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(MicroBatch(batch_df, stream_id, batch_id))

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**{"processingTime": interval} if interval else {"availableNow": True})
    )
    conf = stream_df.sparkSession.conf
    if conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_STORE_PROVIDER_KEY)


def process_available(job: StreamingJob, stream_df: DataFrame) -> DataFrame:
    """Run the job on all available data and return its result."""
    job.start(stream_df).awaitTermination()
    return job.read()
