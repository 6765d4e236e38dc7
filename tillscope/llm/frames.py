"""Column expressions and DataFrame helpers shared across operators.

A documents DataFrame has an integer ``doc_id`` column, a ``text`` column, and optionally others.
"""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.workspace import materialize_as_parquet

MAX_BROADCAST_KEYS = 250_000

_ROWS_PER_BLOCK = 4096


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> Column:
    """Build an (id, text hash) join key to distinguish documents with duplicate or null ids."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:8]}"


def compute_num_groups(total: int | None, group_size: int) -> int:
    """Return the number of groups of ``group_size`` needed to hold ``total``, at least 1."""
    return max(1, -(-(total or 0) // group_size))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``keys`` has at most ``MAX_BROADCAST_KEYS`` rows.

    Runs a count, and expects materialized, fixed-width rows. Broadcasting avoids shuffling the
    document text; above the threshold, the join shuffles both sides.
    """
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``table`` with a broadcast semi join so a later join shuffles only matching rows.

    Expects materialized, fixed-width ``keys``. Returns ``table`` unchanged if there are too many
    keys to broadcast.
    """
    if keys.count() > MAX_BROADCAST_KEYS:
        return table
    return table.join(F.broadcast(keys), keys.columns, "semi")


def exclude_keys(
    documents: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Anti-join ``documents`` on ``key`` against the single-column ``excluded_keys``."""
    key_col = temp_column_name("key")
    keys = broadcast_if_small(
        materialize_as_parquet(excluded_keys.toDF(key_col).distinct())
    )
    return documents.join(keys, key == F.col(key_col), "anti")


def find_skewed_hashes(
    df: DataFrame, hash_col: str, weight: Column, room: float
) -> DataFrame | None:
    """Return the skewed values of ``hash_col``, or ``None`` if there are none.

    A hash is skewed if the total ``weight`` of its rows, excluding the largest, exceeds ``room``.
    Partitioning by hash would put all of those rows in one group, however many there are.
    """
    duplicate_weight = (F.sum(weight) - F.max(weight)).alias("repeats")
    skewed_hashes = (
        df.groupBy(hash_col)
        .agg(duplicate_weight)
        .filter(F.col("repeats") > room)
        .select(hash_col)
    )
    return materialize_as_parquet(skewed_hashes) if skewed_hashes.count() else None


def salt_skewed_hashes(df: DataFrame, skewed_hashes: DataFrame) -> DataFrame:
    """Rehash the rows that match ``skewed_hashes`` with a per-row salt.

    These rows can only be distinguished by position, so the salt is nondeterministic. The salted
    rows are materialized to keep task retries consistent.
    """
    (hash_col,), skewed_hashes = skewed_hashes.columns, broadcast_if_small(
        skewed_hashes
    )
    salted_hash = F.xxhash64(hash_col, F.monotonically_increasing_id())
    salted = materialize_as_parquet(
        df.join(skewed_hashes, hash_col, "semi").withColumn(hash_col, salted_hash)
    )
    return df.join(skewed_hashes, hash_col, "anti").unionByName(salted)


def with_start_offset(parts: DataFrame, number: str, size: str) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size`` in ``number`` order, summed in blocks."""
    with_block = parts.withColumn("block", F.floor(F.col(number) / _ROWS_PER_BLOCK))
    block_offsets = (
        with_block.groupBy("block")
        .agg(F.sum(size).alias(size))
        .select(
            "block",
            (F.sum(size).over(Window.orderBy("block")) - F.col(size)).alias("start"),
        )
    )
    local_offset = F.sum(size).over(
        Window.partitionBy("block").orderBy(number)
    ) - F.col(size)
    return (
        with_block.join(block_offsets, "block")
        .withColumn("start", F.col("start") + local_offset)
        .drop("block")
    )
