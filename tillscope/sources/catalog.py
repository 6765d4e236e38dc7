"""Access to input tables, each stored as a ``<name>.parquet`` file or folder in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.files import Folder
from tillscope.sources.tables import ParquetTable
from tillscope.workspace import new_run_folder


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, table_name))


def create_working_copy(
    spark: SparkSession, data_dir: str, table_name: str
) -> ParquetTable:
    """Create a writable copy of the table in a new run folder."""
    copy = ParquetTable(spark, new_run_folder(spark))
    copy.replace(read_table(spark, data_dir, table_name))
    return copy


def stream_parquet(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files at ``path``, inferring the schema from the existing files."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # Spark can stream a folder or a glob but not a single file, so turn a file name into a glob.
    source = (
        path if Folder(spark, path).is_folder() else f"{parent}{separator}{{{name}}}"
    )
    return (
        spark.readStream.schema(spark.read.parquet(path).schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table as a streaming DataFrame."""
    return stream_parquet(spark, table_path(data_dir, table_name))
