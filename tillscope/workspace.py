"""Helpers for materializing intermediate results in storage that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.schema import to_ddl

MAX_BROADCAST_ROWS = 10_000


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share one process and filesystem."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillscope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique run path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` so it can be reused without recomputation."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def materialize_as_parquet(table: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet for selective reads of large tables."""
    spark = table.sparkSession
    path = new_run_folder(spark)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache ``table`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def materialize_statistics(stats_df: DataFrame) -> DataFrame:
    """Materialize per-group statistics as a local relation if small, otherwise as a checkpoint."""
    collected_stats = stats_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if collected_stats.num_rows > MAX_BROADCAST_ROWS:
        return materialize(stats_df)
    return stats_df.sparkSession.createDataFrame(collected_stats, stats_df.schema)


def build_lookup_table(stats_df: DataFrame) -> DataFrame:
    """Materialize per-group statistics as a lookup table to join back to the source rows.

    Tables of up to ``MAX_BROADCAST_ROWS`` rows are broadcast to avoid shuffling the large side on
    a low-cardinality join key. Larger tables get no broadcast hint and rely on adaptive query
    execution to handle skewed keys.
    """
    lookup_df = materialize_statistics(stats_df)
    return F.broadcast(lookup_df) if lookup_df.isLocal() else lookup_df


def create_inline_table(
    spark: SparkSession, column_types: Mapping[str, str], rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame, such as cluster centroids, embedded in the query plan."""
    columns = list(zip(*rows)) or [()] * len(column_types)
    return spark.createDataFrame(
        pa.table(dict(zip(column_types, map(list, columns)))), to_ddl(column_types)
    )
