"""A tokenized corpus stored as Parquet, with random access by document or token range.

``<path>/documents`` has one row per document, sorted by ``doc_id`` within and across files, with
the token ids as a list column. Small row groups and pages, together with the min/max statistics
in Parquet's page index, let readers skip irrelevant data.
``<path>/manifest`` has one row per file and is written last, so it marks the corpus as complete.

Tasks write their files with Arrow, which handles long lists several times faster than Spark's
writer. The path must therefore be on a shared disk, HDFS or an object store that Arrow can reach.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.arrays import to_list_array
from tillscope.llm.frames import (
    doc_id,
    compute_num_groups,
    text_or_empty,
    with_start_offset,
)
from tillscope.llm.tasks import prepare_executors, rebatch, iter_text_batches
from tillscope.llm.tokenizer import Tokenizer
from tillscope.sources.files import Folder, new_staging_name, require_input
from tillscope.workspace import build_lookup_table, materialize_as_parquet

_ROWS_PER_BATCH = 256
_DOCUMENTS_SCHEMA = (
    "doc_id bigint, part int, offset bigint, n_tokens bigint, ids array<int>"
)
_MANIFEST_SCHEMA = "part bigint, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"


@dataclass(frozen=True)
class FileLayout:
    """Parquet encoding and size settings for files, row groups and pages.

    ``dictionary`` encoding is more compact for natural-language token ids. ``delta`` suits slowly
    increasing ids, and lets a page be decoded without its row group's dictionary.
    """

    encoding: str = "dictionary"
    text_bytes_per_file: int = 64 << 20
    tokens_per_row_group: int = 4_000_000
    page_bytes: int = 256 << 10
    rows_per_page: int = 256

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding}"
            )

    def writer(self, sink: pa.NativeFile, schema: pa.Schema) -> pq.ParquetWriter:
        """Create a writer for this layout. Columns other than ``ids`` are always delta-encoded."""
        leaf_columns = [
            name if name != "ids" else "ids.list.element" for name in schema.names
        ]
        dictionary_columns = (
            [leaf_columns.pop()] if self.encoding == "dictionary" else False
        )
        return pq.ParquetWriter(
            sink,
            schema,
            compression="zstd",
            use_dictionary=dictionary_columns,
            column_encoding=dict.fromkeys(leaf_columns, "DELTA_BINARY_PACKED"),
            data_page_size=self.page_bytes,
            max_rows_per_page=self.rows_per_page,
            write_page_index=True,
        )


class TokenFiles:
    """Reader and writer for the tokenized corpus at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = Folder(spark, path).full_path()
        prepare_executors(spark)

    def write(
        self,
        documents: DataFrame,
        tokenizer: Tokenizer,
        end_id: int,
        layout: FileLayout = FileLayout(),
    ) -> None:
        """Tokenize each document, append ``end_id`` and write the corpus to a new or empty path.

        A null or empty text is stored as just ``end_id``. Each text is one row, however long.
        Rows with duplicate ids are all kept, ordered by text; null ids sort first.
        Other columns are ignored. An empty DataFrame produces an empty corpus.
        """
        path = self._path
        if any(Folder(self._spark, path).names()):
            raise FileExistsError(f"{path} is not empty")
        # Create the directory on the driver, since no task runs for empty input.
        filesystem, documents_dir = _resolve_documents_dir(path)
        filesystem.create_dir(documents_dir)
        texts = documents.select(doc_id(), text_or_empty())
        text_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0]
        num_files = max(
            compute_num_groups(text_bytes, layout.text_bytes_per_file),
            self._spark.sparkContext.defaultParallelism,
        )

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            part = TaskContext.get().partitionId()
            return _write_file(
                _encode_batches(batches, tokenizer, end_id, part), path, part, layout
            )

        # Sort before tokenizing, because range partitioning makes an extra pass to sample its input.
        sorted_df = texts.repartitionByRange(num_files, "doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        manifest_df = materialize_as_parquet(
            sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )
        with_start_offset(manifest_df, "part", "n_tokens").write.parquet(
            f"{path}/manifest"
        )

    def manifest(self) -> DataFrame:
        """Return each file's ``part``, document id range, counts and global token offset."""
        require_input(self._spark, f"{self._path}/manifest")
        return self._spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
            f"{self._path}/manifest"
        )

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

        Filters on ``doc_id`` prune row groups and pages. No tokens are read if ``ids`` is dropped.
        """
        manifest_df = self.manifest()
        return self._located(self._rows(), manifest_df)

    def scan(
        self, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``transform`` to batches of :meth:`read` rows, producing output with ``schema``.

        Each task decodes one file directly into Arrow batches, which is efficient for full scans.
        """
        path, manifest_df = self._path, self.manifest()

        def scan_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                filesystem, documents_dir = _resolve_documents_dir(path)
                with pq.ParquetFile(
                    f"{documents_dir}/{_name(entry['part'])}", filesystem=filesystem
                ) as file:
                    for rows in file.iter_batches(_ROWS_PER_BATCH, use_threads=False):
                        rows = rows.append_column(
                            "start", pc.add(rows["offset"], entry["start"])
                        )
                        yield transform(
                            rows.select(["doc_id", "start", "n_tokens", "ids"])
                        )

        partitioned_df = manifest_df.repartitionById(
            max(1, manifest_df.count()), F.col("part").cast("int")
        )
        return partitioned_df.mapInArrow(scan_files, schema)

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Return the rows of :meth:`read`, sliced to the global token range ``[start, stop)``."""
        end = F.col("start") + F.col("n_tokens")
        manifest_df = self.manifest().filter((F.col("start") < stop) & (end > start))
        file_position = F.struct("part", "start")
        first, last = manifest_df.agg(
            F.min(file_position), F.max(file_position)
        ).first()
        if first is None or stop <= start:
            return self.read().limit(0)

        part, offset = F.col("part"), F.col("offset")
        documents = self._rows()
        leading_df = documents.filter(
            (part == first.part) & (offset <= max(0, start - first.start))
        )
        first_offset = leading_df.agg(F.max(offset)).first()[0]
        overlapping_df = documents.filter(
            ((part > first.part) | (part == first.part) & (offset >= first_offset))
            & ((part < last.part) | (part == last.part) & (offset < stop - last.start))
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(end, F.lit(stop)) - slice_start
        num_skipped = (slice_start - F.col("start")).cast("int")
        return self._located(overlapping_df, manifest_df).select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            F.slice("ids", num_skipped + 1, length.cast("int")).alias("ids"),
        )

    def _rows(self) -> DataFrame:
        return self._spark.read.schema(_DOCUMENTS_SCHEMA).parquet(
            f"{self._path}/documents"
        )

    @staticmethod
    def _located(documents: DataFrame, manifest_df: DataFrame) -> DataFrame:
        return documents.join(
            build_lookup_table(manifest_df.select("part", "start")), "part"
        ).select(
            "doc_id",
            (F.col("start") + F.col("offset")).alias("start"),
            "n_tokens",
            "ids",
        )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, end_id: int, part: int
) -> Iterator[pa.RecordBatch]:
    base_offset = 0
    for batch in iter_text_batches(batches):
        ids, offsets = tokenizer.encode(batch["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), part, np.int32),
                "offset": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(ids.view(np.int32), offsets),
            }
        )
        base_offset += len(ids)


def _write_file(
    batches: Iterable[pa.RecordBatch], path: str, part: int, layout: FileLayout
) -> Iterator[pa.RecordBatch]:
    """Write a partition to one file and yield its manifest row. Empty partitions are skipped.

    The file is written under a staging name and renamed once complete. Task retries write the same
    rows, so after an executor failure it does not matter which attempt's file is kept.
    """
    filesystem, documents_dir = _resolve_documents_dir(path)
    row_groups = rebatch(
        batches, lambda batch: batch["n_tokens"], layout.tokens_per_row_group
    )
    if (first_group := next(row_groups, None)) is None:
        return
    staging_path = f"{documents_dir}/{new_staging_name()}"
    num_documents = 0
    num_tokens = 0
    with filesystem.open_output_stream(staging_path) as sink, layout.writer(
        sink, first_group.schema
    ) as writer:
        for group in chain([first_group], row_groups):
            writer.write_batch(group, row_group_size=len(group))
            num_documents, num_tokens = (
                num_documents + len(group),
                num_tokens + pc.sum(group["n_tokens"]).as_py(),
            )
    if (
        filesystem.get_file_info(f"{documents_dir}/{_name(part)}").type
        == FileType.NotFound
    ):
        filesystem.move(staging_path, f"{documents_dir}/{_name(part)}")
    else:
        filesystem.delete_file(staging_path)
    yield pa.record_batch(
        {
            "part": [part],
            "first_doc_id": first_group["doc_id"][:1],
            "last_doc_id": group["doc_id"][-1:],
            "n_documents": [num_documents],
            "n_tokens": [num_tokens],
        }
    )


def _resolve_documents_dir(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and documents directory for a Hadoop-style path."""
    if path.startswith("file:"):
        return LocalFileSystem(), f"{path.removeprefix('file:')}/documents"
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", f"{path}/documents"))


def _name(part: int) -> str:
    return f"part-{part:08d}.parquet"
