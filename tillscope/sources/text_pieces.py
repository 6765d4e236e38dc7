"""Read input files of any size as blocks of complete CSV records.

Spark's text source reads the files in splits, decompressing them and stripping any byte-order
mark. The lines are concatenated into text chunks, which are materialized once. Only the few records
with a quoted field that spans a chunk boundary are shuffled for reassembly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillscope.functions.csv_text import split_records
from tillscope.operators.reshape import with_computed_once
from tillscope.workspace import (
    build_lookup_table,
    materialize_statistics,
    materialize_as_parquet,
)

ENCODING = "ISO-8859-1"
LINES_PER_CHUNK = 10_000

# Files above this size are assumed to be non-empty, even if compressed.
_TINY_FILE_BYTES = 4096
_POSITION_COLUMNS = ["split_start", "line_id"]


def read_text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines at ``path`` as a batch or stream, each with its file URI and split offset."""
    return reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").cast("binary").alias("line"),
    )


def find_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of each empty file at ``path``.

    Spark lists these files but produces no rows for them.
    """
    text_df = spark.read.text(path)
    input_files = (
        text_df._jdf.inputFiles()
    )  # Avoid copying the file listing out of the JVM.
    if not len(input_files):
        raise FileNotFoundError(f"there are no files in {path}")
    jvm = spark.sparkContext._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(input_files)
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    files_df = DataFrame(uri_dataset.toDF(), spark).select(_normalise_file_uri("value"))

    large_df = spark.read.load(path, format="binaryFile").filter(
        F.col("length") > _TINY_FILE_BYTES
    )
    tiny_df = text_df.filter(F.col("_metadata.file_size") <= _TINY_FILE_BYTES)
    non_empty_df = (
        tiny_df.select("_metadata.file_path")
        .distinct()
        .select(_normalise_file_uri("file_path"))
    )
    return files_df.join(
        non_empty_df.union(large_df.select("path")), "file_name", "left_anti"
    )


def build_record_blocks(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group lines into blocks of complete CSV records.

    Return two DataFrames: each file's ``header``, and each ``block`` with its ``first_record_no``
    and ``header``.
    """
    chunks_df = materialize_as_parquet(_chunk_lines(lines_df))
    resolved_df = materialize_statistics(
        _resolve_quote_states(_scan_quote_states(chunks_df))
    )
    headers_df = resolved_df.groupBy("file_name").agg(F.max("header").alias("header"))

    def with_text(metadata_df: DataFrame) -> DataFrame:
        return chunks_df.join(
            build_lookup_table(metadata_df), ["file_name", *_POSITION_COLUMNS]
        )

    text = F.col("text")
    head_len = F.col("head_length")
    tail_len = F.col("tail_length")
    block = text.substr(head_len + 1, F.length(text) - head_len - tail_len).alias(
        "block"
    )
    complete_df = with_text(resolved_df).select(
        "file_name", "header", "first_record_no", block
    )

    head_record_no = F.col("first_record_no") - 1
    fragments = F.arrays_zip(
        F.array(head_record_no, head_record_no + F.col("begun")).alias("record_no"),
        F.array(F.left(text, head_len), F.right(text, tail_len)).alias("part"),
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct(*_POSITION_COLUMNS, "part"))
    )
    reassembled_df = (
        with_text(resolved_df.filter(head_len + tail_len > 0))
        .select("file_name", "header", *_POSITION_COLUMNS, F.inline(fragments))
        .filter(F.col("part") != "")
        .groupBy("file_name", "header", "record_no")
        .agg(F.array_join(sorted_fragments["part"], ""))
    )
    return headers_df, complete_df.union(reassembled_df)


def _chunk_lines(lines_df: DataFrame) -> DataFrame:
    """Concatenate consecutive lines of each split into ``text`` chunks, without a shuffle."""
    chunk_size = LINES_PER_CHUNK

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_start = np.arange(len(batch)) % chunk_size == 0
            for column in (batch["uri"], batch["split_start"]):
                is_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
                    zero_copy_only=False
                )
            offsets = np.flatnonzero(is_start)
            chunks = pa.ListArray.from_arrays(
                np.append(offsets, len(batch)), batch["line"]
            )
            texts = pc.binary_join(chunks, pa.scalar(b"\n", batch["line"].type))
            yield batch.drop_columns("line").take(offsets).append_column("line", texts)

    numbered_df = lines_df.select(
        "uri", "split_start", F.monotonically_increasing_id(), "line"
    )
    numbered_df = numbered_df.toDF("uri", *_POSITION_COLUMNS, "line")
    text = F.concat(F.decode("line", ENCODING), F.lit("\n")).alias("text")
    return numbered_df.mapInArrow(concat_lines, numbered_df.schema).select(
        _normalise_file_uri("uri"), *_POSITION_COLUMNS, text
    )


def _scan_quote_states(chunks_df: DataFrame) -> DataFrame:
    """Parse each chunk for both initial states: ``outside`` and ``inside`` a quoted field.

    Each result holds the number of records that start in the chunk (``begun``) and the lengths of
    its leading and trailing partial records.
    """

    def summarise_records(records_col: str, num_continued: int) -> Column:
        # Every chunk ends with a newline, which only an unterminated record retains.
        last_record = F.try_element_at(records_col, F.lit(-1))
        num_started = F.size(records_col) - num_continued
        is_open = F.coalesce(last_record.endswith("\n"), F.lit(False))
        return F.struct(
            is_open.alias("is_open"),
            num_started.alias("begun"),
            (F.length(F.get(records_col, 0)) - 1 if num_continued else F.lit(0)).alias(
                "head_length"
            ),
            F.when(is_open & (num_started > 0), F.length(last_record))
            .otherwise(0)
            .alias("tail_length"),
        )

    quote_prefixed_text = F.concat(F.lit('"'), "text")
    return (
        chunks_df.transform(
            with_computed_once, "if_outside", split_records(F.col("text"))
        )
        .transform(with_computed_once, "if_inside", split_records(quote_prefixed_text))
        .select(
            "file_name",
            *_POSITION_COLUMNS,
            summarise_records("if_outside", 0).alias("outside"),
            summarise_records("if_inside", 1).alias("inside"),
            F.get("if_outside", 0).alias("header"),
        )
    )


def _resolve_quote_states(states_df: DataFrame) -> DataFrame:
    """Select each chunk's correct parse result and add ``first_record_no`` and the file ``header``.

    A chunk preserves the quote state, toggles it, or resets it regardless of the previous state.
    The state at any position therefore follows from the last reset and the number of toggles since.
    """
    preceding_window = _chunk_window_up_to(-1)
    running_window = _chunk_window_up_to(Window.currentRow)
    opens = F.col("outside.is_open")
    stays_open = F.col("inside.is_open")
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(opens == stays_open, opens != flipped), ignorenulls=True
    ).over(preceding_window)
    num_started = F.col("outcome.begun")
    return (
        states_df.withColumn(
            "flipped", F.count_if(opens & ~stays_open).over(preceding_window) % 2 == 1
        )
        .withColumn("starts_inside", F.coalesce(last_reset, F.lit(False)) != flipped)
        .withColumn("outcome", F.expr("if(starts_inside, inside, outside)"))
        .select(
            "file_name",
            *_POSITION_COLUMNS,
            "outcome.*",
            (F.sum(num_started).over(running_window) - num_started).alias(
                "first_record_no"
            ),
            F.first("header", ignorenulls=True).over(running_window).alias("header"),
        )
    )


def _chunk_window_up_to(frame_end: int) -> WindowSpec:
    file_window = Window.partitionBy("file_name").orderBy(*_POSITION_COLUMNS)
    return file_window.rowsBetween(Window.unboundedPreceding, frame_end)


def _normalise_file_uri(uri_col: str) -> Column:
    """Convert a file URI to Hadoop path format: URL-decoded, with any empty authority removed."""
    decoded = F.url_decode(F.replace(F.col(uri_col), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"\A(\w+):///", "$1:/").alias("file_name")
