"""Customer features, updated incrementally from a stream of invoice lines."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.numbers import sum_or_zero
from tillscope.operators.features import (
    filter_identified_lines,
    with_recency,
    with_spend_measures,
)
from tillscope.operators.value import with_churn_risk
from tillscope.schema import FEATURES_SCHEMA
from tillscope.sources.tables import ParquetTable
from tillscope.streaming.runner import MicroBatch, start_foreach_batch


class LiveFeatures:
    """Maintains the ``<folder>/features`` table, with no watermark so late data is never dropped.

    The table stores each customer's last purchase rather than their recency, which would change for
    every customer in every batch. A batch therefore rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.table = ParquetTable(spark, f"{folder}/features")

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming a stream of invoice lines."""
        return start_foreach_batch(
            _aggregate_streaming_activity(lines_df), self._store, self._folder, interval
        )

    def read(self) -> DataFrame:
        """Return each customer's measures and churn label as of the latest purchase seen."""
        return with_churn_risk(with_recency(self.table.read()).select(*FEATURES_SCHEMA))

    def _store(self, batch: MicroBatch) -> None:
        # The rows are running totals rather than deltas, so replaying a batch is idempotent.
        self.table.replace_keys(
            with_spend_measures(batch.rows).drop("spend"), "customer_id"
        )


def _aggregate_streaming_activity(lines_df: DataFrame) -> DataFrame:
    """Aggregate a stream into spend, order count and last purchase per customer.

    Each order has its own state entry instead of belonging to a per-customer set. This avoids skew
    by spreading customers with many orders across all state partitions.
    """
    identified_df = filter_identified_lines(lines_df)
    new_orders_df = (
        identified_df.select("customer_id", "invoice_no")
        .filter(F.col("invoice_no").isNotNull())
        .transform(_deduplicate_within_batches)
        .dropDuplicates(["customer_id", "invoice_no"])
    )
    return (
        identified_df.select("customer_id", "total_amount", "invoice_date")
        .unionByName(new_orders_df, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            sum_or_zero("total_amount").alias("spend"),
            F.count("invoice_no").alias("num_orders"),
            F.max("invoice_date").alias("last_purchase"),
        )
    )


def _deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` shuffles every row, so a very large invoice would cause task skew.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)
