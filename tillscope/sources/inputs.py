"""Read job inputs, detecting their storage format."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators.conversion import cast_columns, nullify_non_finite
from tillscope.operators.features import with_recency
from tillscope.schema import (
    FEATURES_SCHEMA,
    INVOICE_LINES_SCHEMA,
    SEGMENTS_SCHEMA,
    require_columns,
    with_standard_names,
)
from tillscope.sources.catalog import stream_parquet
from tillscope.sources.csv_files import read_csv_text
from tillscope.sources.files import Folder, require_input
from tillscope.sources.invoices import InvoiceFiles
from tillscope.sources.raw_exports import (
    RawExports,
    exports_from_folder,
    exports_from_table,
)
from tillscope.sources.tables import ParquetTable, Table
from tillscope.sources.text_pieces import read_text_lines

Location = str | Table


def read_rows(spark: SparkSession, location: Location) -> DataFrame:
    """Read a table, plain Parquet or CSV with standard column names. CSV columns remain strings."""
    if not isinstance(location, str):
        return with_standard_names(location.read())
    require_input(spark, location)
    if _is_table(spark, location):
        return read_rows(spark, ParquetTable(spark, location))
    if _is_parquet(spark, location):
        return with_standard_names(spark.read.parquet(location))
    return read_csv_text(spark, location)


def read_header_names(spark: SparkSession, path: str) -> list[str]:
    """Return the original header names for CSV, or the :func:`read_rows` columns otherwise."""
    if _is_table(spark, path) or _is_parquet(spark, path):
        return read_rows(spark, path).columns
    return spark.read.csv(path, header=True, escape='"').columns


def read_customers(spark: SparkSession, location: Location) -> DataFrame:
    """Read typed customer features or segments, keeping any optional columns.

    NaN and infinities become null. Tables maintained by a streaming job store ``last_purchase``
    instead of ``recency_days``, so recency is derived on read.
    """
    df = read_rows(spark, location)
    if "last_purchase" in df.columns and "recency_days" not in df.columns:
        df = with_recency(df).drop("last_purchase")
    df = nullify_non_finite(require_columns(df, FEATURES_SCHEMA))
    return nullify_non_finite(cast_columns(df, SEGMENTS_SCHEMA))


def read_lines(spark: SparkSession, location: Location) -> DataFrame:
    """Read typed invoice lines. All eight invoice columns are required."""
    return cast_columns(
        require_columns(read_rows(spark, location), INVOICE_LINES_SCHEMA),
        INVOICE_LINES_SCHEMA,
    )


def read_exports(spark: SparkSession, path: str) -> RawExports:
    """Read raw CSV exports from a file, a folder, or a Parquet table with one file per row."""
    require_input(spark, path)
    if _is_parquet(spark, path):
        return exports_from_table(spark.read.parquet(path))
    return exports_from_folder(spark, path)


def read_invoices(spark: SparkSession, path: str) -> InvoiceFiles:
    """Parse the output of :func:`read_exports` into typed lines, bad records and rejected files."""
    return InvoiceFiles.parse(read_exports(spark, path))


def stream_exports(spark: SparkSession, path: str) -> DataFrame:
    """Stream raw exports as one row per file from Parquet, or as text lines from a folder."""
    require_input(spark, path)
    if _is_parquet(spark, path):
        return stream_parquet(spark, path)
    return read_text_lines(spark.readStream, path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash metadata to detect added, removed or modified files under ``path``. No data is read."""
    require_input(spark, path)
    if _is_table(spark, path):
        folders = " ".join(ParquetTable(spark, path).data_folders())
        return hashlib.sha256(folders.encode()).hexdigest()
    listing = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*listing.select(F.count("*"), digest).first())


def _is_table(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).is_folder() and ParquetTable(spark, path).exists()


def _is_parquet(spark: SparkSession, path: str) -> bool:
    """Detect Parquet from the path's extension, or else its first data file or partition folder."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    entry = next(
        (name for name in Folder(spark, path).names() if name[0] not in "._"), ""
    )
    return entry.endswith(".parquet") or (
        "=" in entry and _is_parquet(spark, f"{path}/{entry}")
    )
