"""Streaming ingestion of raw CSV exports into typed invoice lines."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillscope.parallel import run_concurrently
from tillscope.sources.invoices import InvoiceFiles
from tillscope.sources.raw_exports import (
    RawExports,
    exports_from_lines,
    exports_from_table,
)
from tillscope.sources.text_pieces import find_empty_files
from tillscope.streaming.runner import MicroBatch, BatchFolderSink, start_foreach_batch
from tillscope.workspace import cached, materialize_statistics


class FileIngestJob:
    """Writes the ``lines``, ``quarantine``, ``rejected_files`` and ``ledger`` tables in ``folder``.

    Each file is loaded exactly once. Its ledger row is written last, so any file in the ledger is
    fully written to the other tables. Empty files produce no rows when streaming from a folder, so
    they are detected by listing the ``exports`` folder.
    """

    def __init__(self, spark: SparkSession, folder: str, exports: str | None = None):
        self._folder = folder
        self._exports = exports
        self.lines = BatchFolderSink(spark, f"{folder}/lines")
        self.quarantine = BatchFolderSink(spark, f"{folder}/quarantine")
        self.rejected_files = BatchFolderSink(spark, f"{folder}/rejected_files")
        self.ledger = BatchFolderSink(spark, f"{folder}/ledger")

    def start(
        self, exports_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming a stream returned by ``stream_exports``."""
        return start_foreach_batch(exports_df, self._load, self._folder, interval)

    def read(self) -> DataFrame:
        """Return the ledger, which records each file's ingestion status."""
        return self.ledger.read()

    def _load(self, batch: MicroBatch) -> None:
        raw_exports, empty_files_df = self._delivered(batch.rows)

        def parse_files_for(sink: BatchFolderSink) -> InvoiceFiles:
            if empty_files_df is None:
                return InvoiceFiles.parse(raw_exports)
            unseen_df = (
                empty_files_df.join(sink.read(), "file_name", "left_anti")
                if sink.exists()
                else empty_files_df
            )
            return InvoiceFiles.parse(raw_exports.with_empty_files(unseen_df))

        files = parse_files_for(self.ledger)
        rejected_df = parse_files_for(self.rejected_files).rejected_files()
        # The rejected files and the ledger both need the headers. A folder source has already
        # materialized them, but a table source needs a full scan, so cache them in that case.
        headers_cache = (
            cached(raw_exports.headers) if empty_files_df is None else nullcontext()
        )
        with headers_cache, cached(files.records):
            run_concurrently(
                lambda: self.lines.append(batch, files.lines()),
                lambda: self.rejected_files.append(batch, rejected_df),
            )
            self.quarantine.append(batch, files.bad_records())
            self.ledger.append(batch, files.ledger())

    def _delivered(self, batch_df: DataFrame) -> tuple[RawExports, DataFrame | None]:
        """Return the batch's exports and, for a folder source, all empty files in the folder."""
        if "file_bytes" in batch_df.columns:
            return exports_from_table(batch_df), None
        if self._exports is None:
            raise ValueError("to follow a folder, give its path as well")
        empty_files_df = materialize_statistics(
            find_empty_files(batch_df.sparkSession, self._exports)
        )
        return exports_from_lines(batch_df), empty_files_df
