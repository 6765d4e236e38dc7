"""Track lapses into high churn risk and customer reactivations from a stream of invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.labels import CHURN_DAYS
from tillscope.operators.spells import (
    has_next_spell,
    merge_purchase_intervals,
    aggregate_purchase_intervals,
    with_outcome,
)
from tillscope.sources.tables import ParquetTable
from tillscope.streaming.runner import MicroBatch, start_foreach_batch
from tillscope.workspace import cached


class LiveSpells:
    """Maintains the ``<folder>/spells`` table.

    An arbitrarily late line can merge two spells, which rules out session windows because they need
    a watermark to evict state. Instead, each batch overwrites all spells of the affected customers.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = CHURN_DAYS):
        self._folder = folder
        self._days = days
        self.table = ParquetTable(spark, f"{folder}/spells")

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming a stream of invoice lines."""
        return start_foreach_batch(lines_df, self._merge, self._folder, interval)

    def read(self) -> DataFrame:
        """Return one row per customer and spell with its outcome as of the latest purchase seen."""
        return with_outcome(self.table.read(), self._days)

    def _merge(self, batch: MicroBatch) -> None:
        if batch.is_in(self.table):
            return
        with cached(
            aggregate_purchase_intervals(batch.rows, self._days)
        ) as intervals_df:
            if self.table.exists():
                existing_df = self.table.read_keys(intervals_df, "customer_id")
                intervals_df = existing_df.drop("followed").unionByName(intervals_df)
            spells_df = merge_purchase_intervals(intervals_df, self._days).withColumn(
                "followed", has_next_spell()
            )
            self.table.replace_keys(spells_df, "customer_id", batch.mark)
