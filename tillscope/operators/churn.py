"""Observed churn: customers who made no purchase after a historical cutoff.

A label derived from the recency rule is a function of a feature, which causes target leakage.
Here the features use only data before the cutoff, and the label comes from subsequent activity.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.labels import CHURN_DAYS, is_lapsed
from tillscope.functions.numbers import safe_divide, sum_or_zero
from tillscope.functions.times import elapsed_days
from tillscope.operators.evaluation import confusion_counts
from tillscope.operators.features import filter_dated_lines, with_spend_measures
from tillscope.operators.quantiles import exact_quantiles
from tillscope.operators.value import with_cluster_label
from tillscope.schema import FEATURES_SCHEMA
from tillscope.workspace import materialize_as_parquet

BACKTEST_THRESHOLDS = (30, 60, 90, 120, 180)


def build_training_set(lines: DataFrame, horizon_days: int = CHURN_DAYS) -> DataFrame:
    """Build features as of ``horizon_days`` before the latest purchase, with outcome labels.

    ``churned`` is 1 for customers with no lines on or after the cutoff; ``future_spend`` is the
    total spend in that period.
    """
    dated_lines = filter_dated_lines(lines)
    cutoff = dated_lines.select(
        F.max("invoice_date") - F.make_dt_interval(F.lit(horizon_days))
    ).scalar()
    is_past = F.col("is_past")
    activity = (
        dated_lines.withColumn("is_past", F.col("invoice_date") < cutoff)
        .groupBy("customer_id")
        .agg(
            sum_or_zero(F.when(is_past, F.col("total_amount"))).alias("spend"),
            F.count_distinct(F.when(is_past, F.col("invoice_no"))).alias("num_orders"),
            F.max(F.when(is_past, F.col("invoice_date"))).alias("last_purchase"),
            F.bool_and(is_past).cast("int").alias("churned"),
            sum_or_zero(F.when(~is_past, F.col("total_amount"))).alias("future_spend"),
        )
        .filter(F.col("last_purchase").isNotNull())
    )
    return (
        with_spend_measures(activity)
        .withColumn("recency_days", elapsed_days("last_purchase", cutoff))
        .select(*FEATURES_SCHEMA, "churned", F.col("future_spend").cast("double"))
    )


def backtest_rule(
    training_df: DataFrame, thresholds: Sequence[int] = BACKTEST_THRESHOLDS
) -> DataFrame:
    """Evaluate how well recency above each threshold predicts ``churned`` in a training set."""
    threshold_metrics = (
        F.struct(
            F.lit(days).alias("limit_days"), *confusion_counts(is_lapsed(days=days))
        )
        for days in thresholds
    )
    true_positives = F.col("true_positives")
    return (
        training_df.agg(F.array(*threshold_metrics).alias("rows"))
        .select(F.inline("rows"))
        .withColumns(
            {
                "rule_precision": safe_divide(
                    true_positives, true_positives + F.col("false_positives")
                ),
                "rule_recall": safe_divide(
                    true_positives, true_positives + F.col("false_negatives")
                ),
            }
        )
    )


def purchase_intervals(
    lines: DataFrame, clusters: DataFrame, days: int = CHURN_DAYS
) -> DataFrame:
    """Summarize the days between each customer's consecutive purchase dates, per stored cluster.

    ``share_over_limit`` is the share of gaps in which the churn rule would have flagged a customer
    who later returned. Using a cluster's ``p90_days`` as the threshold makes that share 10%.
    """
    previous_day = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gaps = materialize_as_parquet(
        filter_dated_lines(lines)
        .select("customer_id", F.col("invoice_date").cast("date").alias("day"))
        .distinct()
        .select("customer_id", F.datediff("day", previous_day).alias("gap"))
        .filter(F.col("gap").isNotNull())
        .transform(with_cluster_label, clusters)
        .drop("customer_id")
    )
    quantiles = exact_quantiles(
        gaps, ["gap"], ["cluster_label"], {"median_days": 0.5, "p90_days": 0.9}
    )
    counts = gaps.groupBy("cluster_label").agg(
        F.count("*").alias("num_gaps"),
        F.avg(is_lapsed("gap", days).cast("int")).alias("share_over_limit"),
    )
    return counts.join(quantiles.drop("measure", "num_values"), "cluster_label")
