"""Daily spend per stored cluster, from a stream of invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.numbers import sum_or_zero
from tillscope.operators.features import filter_dated_lines
from tillscope.operators.value import with_cluster_label
from tillscope.sources.tables import ParquetTable
from tillscope.streaming.runner import MicroBatch, start_foreach_batch

_KEY_COLUMNS = ("day", "cluster_label")
_METRIC_COLUMNS = ("num_lines", "spend", "late_lines")


class DailySpend:
    """Maintains the ``<folder>/daily_spend`` table. Late lines count towards their purchase day.

    Each batch is pre-aggregated by customer and day to avoid skew in the join with the clusters.
    The totals table is small and is the job's only state.
    """

    def __init__(self, spark: SparkSession, folder: str, clusters: DataFrame):
        self._folder = folder
        self._clusters = clusters
        self.table = ParquetTable(spark, f"{folder}/daily_spend")

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming a stream of invoice lines with a ``delivered_on`` date column."""
        return start_foreach_batch(lines_df, self._add, self._folder, interval)

    def read(self) -> DataFrame:
        """Return the line count and spend per day and cluster.

        ``late_lines`` counts the lines delivered more than one day after the purchase.
        """
        total_spend = F.col("spend").cast("double").alias("total_spend")
        return self.table.read().select(
            *_KEY_COLUMNS, "num_lines", total_spend, "late_lines"
        )

    def _add(self, batch: MicroBatch) -> None:
        if batch.is_in(self.table):
            return
        customer_daily_df = (
            filter_dated_lines(batch.rows)
            .withColumn("day", F.col("invoice_date").cast("date"))
            .groupBy("customer_id", "day")
            .agg(
                F.count("*").alias("num_lines"),
                sum_or_zero("total_amount").alias("spend"),
                F.count_if(F.datediff("delivered_on", "day") > 1).alias("late_lines"),
            )
        )
        metrics_df = with_cluster_label(customer_daily_df, self._clusters).select(
            *_KEY_COLUMNS, *_METRIC_COLUMNS
        )
        if self.table.exists():
            metrics_df = self.table.read().unionByName(metrics_df)
        totals_df = metrics_df.groupBy(*_KEY_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
        )
        self.table.replace(totals_df, batch.mark)
