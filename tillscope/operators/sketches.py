"""Approximate distinct counts using HyperLogLog sketches, for when exact counts are too costly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.labels import CHURN_DAYS
from tillscope.functions.numbers import sum_or_zero
from tillscope.operators.features import (
    filter_dated_lines,
    filter_identified_lines,
    with_measures,
)
from tillscope.schema import FEATURES_SCHEMA


def build_approx_features(lines: DataFrame, precision: int = 12) -> DataFrame:
    """Build customer features with an approximate ``num_orders``; spend and recency stay exact.

    Each task emits one sketch per customer instead of one row per invoice, so only one shuffle is
    needed. A sketch grows with cardinality up to ``2 ** precision`` registers; the default
    precision gives a relative error of about 1.6%.
    """
    # Sketches ignore empty strings, so hash first to count an empty invoice number too.
    invoice_hash = F.when(F.col("invoice_no").isNotNull(), F.xxhash64("invoice_no"))
    customer_activity = (
        filter_identified_lines(lines)
        .select(
            "customer_id", "total_amount", "invoice_date", invoice_hash.alias("invoice")
        )
        .groupBy("customer_id")
        .agg(
            sum_or_zero("total_amount").alias("spend"),
            _estimate_distinct_count(F.hll_sketch_agg("invoice", precision)).alias(
                "num_orders"
            ),
            F.max("invoice_date").alias("last_purchase"),
        )
    )
    return with_measures(customer_activity).select(*FEATURES_SCHEMA)


def estimate_active_customers(
    lines: DataFrame, window_days: int = CHURN_DAYS, precision: int = 14
) -> DataFrame:
    """Return the line count and estimated daily and rolling active customers per day with data.

    Lines are aggregated into one sketch per day. Days are then grouped into blocks of
    ``window_days``, so each trailing window is a suffix of one block plus a prefix of the next.
    Cumulative unions in both directions give those parts in three merges per day, regardless of
    window length.
    """
    daily_sketches = (
        filter_dated_lines(lines)
        .groupBy(F.unix_date(F.col("invoice_date").cast("date")).alias("day_no"))
        .agg(
            F.count("*").alias("num_lines"),
            F.hll_sketch_agg("customer_id", precision).alias("buyers"),
        )
    )
    # Emit each day twice: at its own position, and one block later, when it leaves the window.
    exploded_df = daily_sketches.withColumn(
        "is_own", F.explode(F.lit([True, False]))
    ).withColumn(
        "place", F.col("day_no") + F.when(F.col("is_own"), 0).otherwise(window_days)
    )
    block_window = Window.partitionBy(F.floor(F.col("place") / window_days))
    prefix_window = block_window.orderBy("place")
    suffix_window = block_window.orderBy(F.desc("place"), F.desc("is_own"))
    current_sketch = F.when(F.col("is_own"), F.col("buyers"))
    lagged_sketch = F.when(~F.col("is_own"), F.col("buyers"))
    cumulative_df = exploded_df.withColumns(
        {
            "this_block": F.hll_union_agg(current_sketch).over(prefix_window),
            "last_block": F.hll_union_agg(lagged_sketch).over(suffix_window),
            "has_last_block": F.count(lagged_sketch).over(suffix_window) > 0,
        }
    )
    merged_sketch = F.hll_union("this_block", "last_block")
    rolling_sketch = F.when(F.col("has_last_block"), merged_sketch).otherwise(
        F.col("this_block")
    )
    return cumulative_df.filter("is_own").select(
        F.date_from_unix_date("day_no").alias("day"),
        "num_lines",
        _estimate_distinct_count(F.col("buyers")).alias("active_day"),
        _estimate_distinct_count(rolling_sketch).alias(f"active_{window_days}_days"),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union makes the result independent of input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
