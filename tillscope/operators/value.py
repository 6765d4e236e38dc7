"""Customer lifetime value and churn risk metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.labels import CHURN_DAYS, cluster_label, is_lapsed, risk_label
from tillscope.functions.numbers import safe_divide, sum_or_zero
from tillscope.operators.features import aggregate_customer_activity, with_recency
from tillscope.operators.ranking import top_per_group, with_global_row_index


def with_churn_risk(customers: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Add ``churn_risk``: 'High' after more than ``days`` without a purchase, otherwise 'Low'.

    An existing ``churn_risk`` column, from analysts or from a model, is preserved.
    """
    if "churn_risk" in customers.columns:
        return customers
    return customers.withColumn("churn_risk", risk_label(is_lapsed(days=days)))


def with_lifetime_value(customers: DataFrame) -> DataFrame:
    """Add ``clv_estimate`` as the total spend to date, unless the column already exists."""
    if "clv_estimate" in customers.columns:
        return customers
    return customers.withColumn("clv_estimate", F.col("total_spend"))


def with_cluster_label(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add each customer's stored cluster as ``cluster_label``, 'unassigned' if there is none.

    Aggregate lines per customer first to avoid a skewed join.
    """
    assignments = clusters.select("customer_id", "cluster_no")
    return df.join(assignments, "customer_id", "left").select(
        *df.columns, cluster_label().alias("cluster_label")
    )


def compute_customer_values(lines: DataFrame) -> DataFrame:
    """Compute each customer's exact ``spend`` and ``recency_days``.

    Skipping the order count keeps this to one shuffle.
    """
    return with_recency(aggregate_customer_activity(lines).drop("num_orders")).drop(
        "last_purchase"
    )


def compute_value_and_risk(lines: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Compute each customer's historical lifetime value, recency and rule-based churn label."""
    customer_values = compute_customer_values(lines).select(
        "customer_id",
        F.col("spend").cast("double").alias("clv_estimate"),
        "recency_days",
    )
    return with_churn_risk(customer_values, days)


def value_at_risk(
    lines: DataFrame, clusters: DataFrame, days: int = CHURN_DAYS
) -> DataFrame:
    """Compute the total and high-risk customer value for each stored cluster."""
    lapsed = is_lapsed(days=days)
    return (
        with_cluster_label(compute_customer_values(lines), clusters)
        .groupBy("cluster_label")
        .agg(
            F.count("*").alias("num_customers"),
            F.sum("spend").cast("double").alias("total_value"),
            F.count_if(lapsed).alias("num_high"),
            sum_or_zero(F.when(lapsed, F.col("spend")))
            .cast("double")
            .alias("value_at_risk"),
        )
        .withColumn("share_at_risk", safe_divide("value_at_risk", "total_value"))
    )


def build_win_back_list(
    lines: DataFrame,
    clusters: DataFrame,
    per_cluster: int = 100,
    days: int = CHURN_DAYS,
) -> DataFrame:
    """Return each stored cluster's top high-risk customers by spend. Ties go to the lower id."""
    lapsed = with_cluster_label(
        compute_customer_values(lines).filter(is_lapsed(days=days)), clusters
    )
    ranked = top_per_group(
        lapsed,
        ["cluster_label"],
        [F.desc("spend"), "customer_id"],
        per_cluster,
        rank="value_rank",
    )
    return ranked.select(
        "cluster_label",
        "value_rank",
        "customer_id",
        F.col("spend").cast("double").alias("clv_estimate"),
        "recency_days",
    )


def compute_value_deciles(lines: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Summarise customer value and churn risk by spend decile, with top spenders in decile 1."""
    ranked = with_global_row_index(
        compute_customer_values(lines), [F.desc("spend"), "customer_id"]
    )
    grand_total = ranked.select(F.sum("spend")).scalar()
    return ranked.groupBy(
        (F.expr("10 * position div num_rows") + 1).cast("int").alias("decile")
    ).agg(
        F.count("*").alias("num_customers"),
        F.min("spend").cast("double").alias("min_value"),
        F.max("spend").cast("double").alias("max_value"),
        F.sum("spend").cast("double").alias("total_value"),
        safe_divide(F.sum("spend"), grand_total).alias("value_share"),
        F.count_if(is_lapsed(days=days)).alias("num_high"),
    )
