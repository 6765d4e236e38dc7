"""Incremental batch updates to customer features, without reprocessing historical lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.numbers import sum_or_zero
from tillscope.operators.features import filter_identified_lines, with_measures
from tillscope.schema import FEATURES_SCHEMA
from tillscope.sources.files import AppliedBatchRegistry
from tillscope.sources.tables import ParquetTable
from tillscope.workspace import materialize_as_parquet

log = logging.getLogger(__name__)

MAX_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_ROW = 40
_ORDER = ["customer_id", "invoice_no"]


class IncrementalFeatures:
    """Aggregated state of all merged invoice lines, stored in two tables under ``path``.

    ``orders`` has one row per customer and invoice, and deduplicates orders across batches.
    ``features`` has the measures, plus the exact spend and last purchase that the next merge needs.
    A batch is committed once the ``features`` metadata records its id and the matching ``orders``
    version. Uncommitted writes are rolled back, so a failed batch can be retried with the same or
    corrected data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._orders = ParquetTable(spark, f"{path}/orders")
        self._features = ParquetTable(spark, f"{path}/features")
        self._batches = AppliedBatchRegistry(spark, path)

    def read(self) -> DataFrame:
        """Return the features with the last batch's ``change``: 'new', 'updated' or 'untouched'."""
        return self._features.read().select(*FEATURES_SCHEMA, "change")

    def merge(self, lines: DataFrame, batch: str) -> bool:
        """Merge a batch of lines. Skip it and return False if ``batch`` was already merged."""
        last_commit = self._features.notes()
        if not self._batches.is_new(batch, last_commit.get("batch")):
            log.info("batch %s is already merged", batch)
            return False
        self._orders.restore(last_commit.get("orders", 0))

        invoice_totals = materialize_as_parquet(
            filter_identified_lines(lines)
            .groupBy(*_ORDER)
            .agg(
                sum_or_zero("total_amount").alias("spend"),
                F.max("invoice_date").alias("last_purchase"),
            )
        )
        orders = invoice_totals.filter(F.col("invoice_no").isNotNull()).select(*_ORDER)
        self._orders.append(
            _find_new_orders(orders, self._orders.read()) if last_commit else orders
        )
        new_orders = self._orders.read_folders(self._orders.data_folders()[-1:])

        order_counts = new_orders.select("customer_id", F.lit(1).alias("num_orders"))
        deltas = invoice_totals.drop("invoice_no").unionByName(
            order_counts, allowMissingColumns=True
        )
        previous = (
            self._features.read().select(*deltas.columns)
            if last_commit
            else deltas.limit(0)
        )
        deltas = deltas.withColumn("batch", F.lit(batch))
        totals = _totals(deltas.unionByName(previous, allowMissingColumns=True))
        self._features.replace(
            totals, {"batch": batch, "orders": self._orders.version()}
        )
        log.info("merged batch %s", batch)
        return True


def _find_new_orders(orders: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the orders that are not in ``existing``.

    Small batches are broadcast to prefilter the history with a semi join, which avoids shuffling it.
    """
    (size_bytes,) = orders.select(
        sum_or_zero(F.octet_length("invoice_no") + _BYTES_PER_ROW)
    ).first()
    if size_bytes <= MAX_BROADCAST_BYTES:
        existing = existing.join(
            F.broadcast(orders.select(*_ORDER)), _ORDER, "left_semi"
        )
    return orders.join(existing, _ORDER, "left_anti")


def _totals(partial_totals: DataFrame) -> DataFrame:
    """Aggregate partial totals per customer. Only rows from the current batch have a ``batch``."""
    num_batch_rows = F.count("batch")
    change = F.when(num_batch_rows == 0, "untouched").when(
        num_batch_rows == F.count("*"), "new"
    )
    activity = partial_totals.groupBy("customer_id").agg(
        F.sum("spend").alias("spend"),
        sum_or_zero("num_orders").alias("num_orders"),
        F.max("last_purchase").alias("last_purchase"),
        change.otherwise("updated").alias("change"),
    )
    return with_measures(activity).select(
        *FEATURES_SCHEMA, "change", "spend", "last_purchase"
    )
