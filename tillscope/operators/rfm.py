"""Recency, frequency and monetary value (RFM) scores from 1 to 5 for each customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.features import aggregate_customer_activity, with_measures
from tillscope.operators.ranking import with_global_row_index
from tillscope.workspace import materialize

NUM_SCORE_BINS = 5


def compute_rfm_scores(lines: DataFrame) -> DataFrame:
    """Compute ``r_score``, ``f_score`` and ``m_score`` per customer, concatenated as ``segment``.

    A score is 1 plus the number of full quintiles of customers that rank strictly lower, so ties
    share a score and the worst value scores 1. Customers without a dated purchase have a null
    recency score and segment, and are excluded from the recency quintiles.
    """
    customers = materialize(with_measures(aggregate_customer_activity(lines)))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("num_orders"),
        "m_score": F.col("spend"),
    }
    thresholds = _compute_score_thresholds(
        customers.select(*(metric.alias(name) for name, metric in metrics.items()))
    )

    def build_score(name: str) -> Column:
        exceeded_flags = (
            (metrics[name] > threshold).cast("int") for threshold in thresholds[name]
        )
        return F.when(metrics[name].isNotNull(), sum(exceeded_flags, F.lit(1))).alias(
            name
        )

    scored_df = customers.select(
        "customer_id",
        "recency_days",
        "num_orders",
        "total_spend",
        *map(build_score, metrics)
    )
    return scored_df.withColumn(
        "segment", F.concat(*(F.col(name).cast("string") for name in metrics))
    )


def _compute_score_thresholds(metrics_df: DataFrame) -> dict[str, list]:
    """Return, for each column, the thresholds a value must exceed to reach each score above 1.

    All thresholds come from one range-partitioned sort. A unique row ID in the sort key spreads
    duplicate values across partitions to avoid skew.
    """
    columns = sorted(metrics_df.columns)
    positions, offset = [], 0
    for name, count in zip(columns, metrics_df.select(*map(F.count, columns)).first()):
        threshold_ranks = (
            -(-score * count // NUM_SCORE_BINS) for score in range(1, NUM_SCORE_BINS)
        )
        positions += [(name, offset + rank - 1) for rank in threshold_ranks if count]
        offset += count
    values_df = metrics_df.unpivot([], columns, "name", "value").filter(
        F.col("value").isNotNull()
    )
    salted_df = values_df.withColumn("serial", F.monotonically_increasing_id())
    indexed_df = with_global_row_index(salted_df, ["name", "value", "serial"])
    thresholds_df = indexed_df.filter(
        F.col("position").isin([pos for _, pos in positions])
    )
    value_by_position = dict(thresholds_df.select("position", "value").collect())
    return {
        name: [value_by_position[pos] for metric, pos in positions if metric == name]
        for name in columns
    }
