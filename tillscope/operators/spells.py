"""Purchase spells: intervals of customer activity with no gap longer than the churn threshold."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.labels import CHURN_DAYS, is_lapsed
from tillscope.functions.numbers import sum_or_zero
from tillscope.functions.times import elapsed_days
from tillscope.operators.features import filter_dated_lines, with_recency


def aggregate_purchase_intervals(lines: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Aggregate each customer's invoice lines into date buckets too short to contain a lapse.

    This leaves only a few rows per customer and year for :func:`merge_purchase_intervals`.
    """
    date_bucket = F.floor(F.unix_date(F.col("invoice_date").cast("date")) / (days + 1))
    line_intervals = filter_dated_lines(lines).select(
        "customer_id",
        F.col("invoice_date").alias("first_purchase"),
        F.col("invoice_date").alias("last_purchase"),
        F.lit(1).alias("num_lines"),
        F.col("total_amount").alias("spend"),
        date_bucket.alias("part"),
    )
    return _aggregate_intervals(line_intervals)


def merge_purchase_intervals(intervals: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Merge possibly overlapping intervals into spells. The output can be merged again."""
    window = Window.partitionBy("customer_id").orderBy(
        "first_purchase", "last_purchase"
    )
    previous_end = F.max("last_purchase").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    after_lapse = is_lapsed(elapsed_days(previous_end, "first_purchase"), days)
    flagged = intervals.withColumn("after_lapse", after_lapse)
    return _aggregate_intervals(
        flagged.withColumn("part", F.count_if("after_lapse").over(window))
    )


def has_next_spell() -> Column:
    """Return whether the customer has a later spell."""
    return F.col("last_purchase") < F.max("last_purchase").over(
        Window.partitionBy("customer_id")
    )


def with_outcome(spells: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Add ``outcome``: 'returned', 'lapsed' or 'active'. Requires a ``followed`` flag column."""
    outcome = F.when(F.col("followed"), "returned").when(is_lapsed(days=days), "lapsed")
    return with_recency(spells).select(
        "customer_id",
        "first_purchase",
        "last_purchase",
        "num_lines",
        F.col("spend").cast("double").alias("total_spend"),
        outcome.otherwise("active").alias("outcome"),
    )


def _aggregate_intervals(intervals: DataFrame) -> DataFrame:
    return (
        intervals.groupBy("customer_id", "part")
        .agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            F.sum("num_lines").alias("num_lines"),
            sum_or_zero("spend").alias("spend"),
        )
        .drop("part")
    )
