"""Parse raw Latin-1 CSV exports into headers and untyped records. Each file has its own header."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.csv_text import (
    first_record,
    split_blocks,
    split_fields,
    split_records,
)
from tillscope.operators.reshape import with_computed_once
from tillscope.schema import require_columns
from tillscope.sources.text_pieces import (
    ENCODING,
    find_empty_files,
    build_record_blocks,
    read_text_lines,
)

ONE_BLOCK_BYTES = 2**18
RECORDS_PER_BLOCK = 1000

# With this many tasks per core, other tasks keep the cores busy while a large file is processed.
_TASKS_PER_CORE = 4

_ABOUT_FILE = ("file_id", "file_name", "names")


@dataclass(frozen=True)
class RawExports:
    """The headers and untyped records of a set of export files.

    ``headers`` has one row per file: ``file_id``, ``file_name`` and the header's ``names``.
    ``records`` has one row per record: the same columns, a 1-based ``record_no`` and ``fields``.
    """

    headers: DataFrame
    records: DataFrame

    def with_empty_files(self, files: DataFrame) -> "RawExports":
        """Return these exports with an empty header added for each ``file_name`` in ``files``."""
        empty_files = _with_file_metadata(
            files.withColumn("header", F.lit(None).cast("string"))
        )
        return RawExports(
            self.headers.union(empty_files.select(*_ABOUT_FILE)), self.records
        )


def exports_from_table(files: DataFrame) -> RawExports:
    """Parse exports stored one per row in columns ``file_id``, ``file_name`` and ``file_bytes``.

    If the scan has too few partitions to absorb file size skew, large files are split into blocks
    and repartitioned before the expensive field parsing. Large inputs need no shuffle.
    """
    require_columns(files, ["file_id", "file_name", "file_bytes"])
    text = F.decode("file_bytes", ENCODING)
    with_headers = _with_header_names(
        with_computed_once(files, "header", first_record(text))
    )

    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = files.rdd.getNumPartitions()
    should_repartition = num_partitions < _TASKS_PER_CORE * num_cores
    should_split = F.lit(should_repartition) & (
        F.length("file_bytes") > ONE_BLOCK_BYTES
    )
    block_array = F.when(should_split, split_blocks(text, RECORDS_PER_BLOCK)).otherwise(
        F.array(text)
    )
    blocks = with_headers.select(
        *_ABOUT_FILE, F.posexplode(block_array).alias("block_no", "block")
    )
    if should_repartition:
        blocks = blocks.repartition(
            max(num_cores, num_partitions), "file_id", "block_no"
        )

    first_record_no = F.col("block_no").cast("bigint") * RECORDS_PER_BLOCK
    records = _split_records(blocks.withColumn("first_record_no", first_record_no))
    return RawExports(with_headers.select(*_ABOUT_FILE), records)


def exports_from_folder(spark: SparkSession, path: str) -> RawExports:
    """Read exports of any size from a folder or single file. ``file_id`` is a hash of the path."""
    empty_files = find_empty_files(spark, path)
    return exports_from_lines(read_text_lines(spark.read, path)).with_empty_files(
        empty_files
    )


def exports_from_lines(lines: DataFrame) -> RawExports:
    """Parse exports from ``read_text_lines`` output, which must include every line of each file."""
    headers, blocks = map(_with_file_metadata, build_record_blocks(lines))
    return RawExports(headers.select(*_ABOUT_FILE), _split_records(blocks))


def _with_file_metadata(rows: DataFrame) -> DataFrame:
    return _with_header_names(rows.withColumn("file_id", F.xxhash64("file_name")))


def _with_header_names(files: DataFrame) -> DataFrame:
    return with_computed_once(
        files, "names", F.coalesce(split_fields(F.col("header")), F.array())
    )


def _split_records(blocks: DataFrame) -> DataFrame:
    """Explode each text ``block`` into records, dropping the header (record 0)."""
    return (
        blocks.select(
            "*", F.posexplode(split_records(F.col("block"))).alias("place", "record")
        )
        .withColumn("record_no", F.col("first_record_no") + F.col("place"))
        .filter(F.col("record_no") > 0)
        .transform(with_computed_once, "fields", split_fields(F.col("record")))
        .select(*_ABOUT_FILE, "record_no", "fields")
    )
