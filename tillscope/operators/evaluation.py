"""Validation splits and evaluation metrics for churn predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.numbers import bin_number, safe_divide
from tillscope.operators.ranking import with_global_row_index

HOLDOUT_FOLDS = 5


def assign_fold(num_folds: int, seed: int = 42) -> Column:
    """Assign a pseudorandom, zero-based fold that depends only on the customer id and the seed."""
    return F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(num_folds)).cast("int")


def with_holdout(examples: DataFrame) -> DataFrame:
    """Add ``held_out``, which flags a reproducible random 20% of customers."""
    return examples.withColumn("held_out", assign_fold(HOLDOUT_FOLDS) == 0)


def confusion_counts(predicted: Column) -> list[Column]:
    """Return confusion matrix aggregates for ``predicted`` against the ``churned`` column."""
    churned = F.col("churned") == 1
    return [
        F.count_if(predicted & churned).alias("true_positives"),
        F.count_if(predicted & ~churned).alias("false_positives"),
        F.count_if(~predicted & churned).alias("false_negatives"),
        F.count_if(~predicted & ~churned).alias("true_negatives"),
    ]


def compute_calibration(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Compare predicted and observed churn rates in equal-width bins of ``churn_probability``.

    Bins are numbered from 1. Where the rates agree, the probabilities are well calibrated and can
    be used directly, for example to price a win-back offer.
    """
    bin_no = bin_number("churn_probability", F.lit(0.0), F.lit(1.0), bins).alias("band")
    return predictions.groupBy(bin_no).agg(
        F.count("*").alias("num_customers"),
        F.avg("churn_probability").alias("predicted_share"),
        F.avg("churned").alias("churned_share"),
    )


def compute_roc_auc(predictions: DataFrame, score_col: str, *by: str) -> DataFrame:
    """Compute the exact ROC ``auc`` of ``score_col`` against ``churned`` for each group.

    Uses the Mann-Whitney rank-sum statistic with average ranks for equal scores, so ties count
    half. The result is null unless both classes are present.
    """
    # Also sort by id to avoid skew: a score shared by many customers is split across tasks.
    sort_keys = [*by, score_col, "customer_id"]
    ranked = with_global_row_index(predictions.select(*sort_keys, "churned"), sort_keys)
    tie_groups = ranked.groupBy(*by, score_col).agg(
        F.min("position").alias("first"),
        F.count("*").alias("size"),
        F.sum("churned").cast("double").alias("churners"),
    )
    positives = F.sum("churners")
    negatives = F.sum("size") - F.sum("churners")
    mean_position = F.col("first") + (F.col("size") - 1) / 2
    rank_sum = F.sum(mean_position * F.col("churners")) - F.min("first") * positives
    u_statistic = rank_sum - positives * (positives - 1) / 2
    return tie_groups.groupBy(*by).agg(
        safe_divide(u_statistic, positives * negatives).alias("auc")
    )
