"""Global row indexing and top-N selection without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.workspace import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def with_global_row_index(
    table: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the zero-based row index in sort order, and ``num_rows``, the row count.

    The sort is range-partitioned, and each partition is offset by the row count of those before it.
    """
    indexed_df = materialize(
        table.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(
        indexed_df.groupBy(partition_id).count().collect()
    )  # One row per partition.
    offsets = [0]
    for index in range(max(partition_sizes, default=-1) + 1):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    return indexed_df.select(
        *table.columns,
        (F.get(F.lit(offsets), partition_id) + F.col("_id") % 2**_ROW_BITS).alias(
            "position"
        ),
        F.lit(offsets[-1]).cast("bigint").alias("num_rows"),
    )


def top_per_group(
    table: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order_by``, numbered from 1 in column ``rank``.

    Up to the session's ``windowGroupLimitThreshold``, Spark applies the limit before the shuffle.
    For larger limits, a partial top-N within each input partition has the same effect.
    """

    def select_top_rows(df: DataFrame, *group_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*order_by)
        )
        return df.withColumn(rank, row_number).filter(F.col(rank) <= limit)

    if limit > int(
        table.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_df = table.withColumn("_part", F.spark_partition_id())
        table = select_top_rows(salted_df, *by, "_part").drop("_part", rank)
    return select_top_rows(table, *by)
