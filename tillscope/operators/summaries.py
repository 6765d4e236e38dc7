"""Customer summary statistics by cluster, segment or country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.labels import HIGH_RISK, normalize_country, fill_unknown
from tillscope.functions.numbers import null_if_non_finite, sum_or_zero
from tillscope.operators.features import filter_identified_lines, with_measures
from tillscope.operators.quantiles import exact_quantiles
from tillscope.operators.ranking import top_per_group
from tillscope.operators.reshape import drop_null_group_keys
from tillscope.operators.value import with_churn_risk, with_cluster_label
from tillscope.schema import CHARTED_MEASURES, require_columns

MEAN_ALIASES = {
    "total_spend": "avg_total_spend",
    "num_orders": "avg_num_orders",
    "recency_days": "avg_recency",
}


def summarise_clusters(segments: DataFrame, by: str = "cluster_no") -> DataFrame:
    """Compute the customer count, measure means and high-risk count for each ``by`` group.

    ``avg_clv`` is included only if the input has ``clv_estimate``. If there is no ``churn_risk``
    column, it is derived from recency.
    """
    mean_aliases = dict(MEAN_ALIASES)
    require_columns(segments, [by, "customer_id", *mean_aliases])
    if "clv_estimate" in segments.columns:
        mean_aliases["clv_estimate"] = "avg_clv"
    return (
        drop_null_group_keys(with_churn_risk(segments), [by])
        .groupBy(by)
        .agg(
            F.count("customer_id").alias("num_customers"),
            *(
                F.avg(null_if_non_finite(measure)).alias(name)
                for measure, name in mean_aliases.items()
            ),
            F.count_if(F.col("churn_risk") == HIGH_RISK).alias("num_high_churn_risk"),
        )
    )


def summarise_segments(segments: DataFrame) -> DataFrame:
    """Compute the customer count and mean lifetime value per analyst-defined segment.

    Returns no rows if there is no ``segment`` column. Without ``clv_estimate``, ``avg_clv`` falls
    back to the customer count, which is what consumers of the summary file expect.
    """
    if "segment" not in segments.columns:
        segments = segments.withColumn("segment", F.lit(None).cast("string"))
    num_customers = F.count("customer_id")
    avg_clv = (
        F.avg(null_if_non_finite("clv_estimate"))
        if "clv_estimate" in segments.columns
        else num_customers
    )
    return (
        drop_null_group_keys(segments, ["segment"])
        .groupBy("segment")
        .agg(
            num_customers.alias("num_customers"),
            avg_clv.cast("double").alias("avg_clv"),
        )
    )


def profile_clusters(
    clusters: DataFrame, quartiles: DataFrame | None = None
) -> DataFrame:
    """Compute the means, sums and exact medians of the measures per cluster.

    Pass precomputed ``quartiles`` of the charted measures to reuse their medians.
    """
    if quartiles is None:
        quartiles = exact_quantiles(
            clusters, CHARTED_MEASURES, ["cluster_no"], {"median": 0.5}
        )
    spend = null_if_non_finite("total_spend")
    cluster_stats = (
        drop_null_group_keys(clusters, ["cluster_no"])
        .groupBy("cluster_no")
        .agg(
            F.avg(spend).alias("total_spend_mean"),
            sum_or_zero(spend).alias("total_spend_sum"),
            F.avg("num_orders").alias("num_orders_mean"),
            sum_or_zero("num_orders").alias("num_orders_sum"),
            F.avg(null_if_non_finite("avg_order_value")).alias("avg_order_value_mean"),
            F.avg("recency_days").alias("recency_days_mean"),
        )
    )
    medians = quartiles.groupBy("cluster_no").agg(
        F.map_from_entries(F.collect_list(F.struct("measure", "median"))).alias(
            "medians"
        )
    )
    return cluster_stats.join(medians, "cluster_no", "left").select(
        "cluster_no",
        "total_spend_mean",
        F.col("medians")["total_spend"].alias("total_spend_median"),
        "total_spend_sum",
        "num_orders_mean",
        "num_orders_sum",
        "avg_order_value_mean",
        "recency_days_mean",
        F.col("medians")["recency_days"].alias("recency_days_median"),
    )


def get_top_products(
    lines: DataFrame, clusters: DataFrame, per_cluster: int = 10
) -> DataFrame:
    """Return each stored cluster's top products by spend, net of returns.

    Ties go to the lower stock code. To limit skew, lines are aggregated before the join, so each
    customer contributes at most one row per product.
    """
    purchases = (
        drop_null_group_keys(filter_identified_lines(lines), ["stock_code"])
        .groupBy("customer_id", "stock_code")
        .agg(sum_or_zero("total_amount").alias("spend"))
    )
    products = (
        with_cluster_label(purchases, clusters)
        .groupBy("cluster_label", "stock_code")
        .agg(F.sum("spend").alias("spend"), F.count("*").alias("num_buyers"))
    )
    order_by = [F.desc("spend"), "stock_code"]
    return top_per_group(
        products, ["cluster_label"], order_by, per_cluster, "spend_rank"
    ).select(
        "cluster_label",
        "spend_rank",
        "stock_code",
        F.col("spend").cast("double").alias("total_spend"),
        "num_buyers",
    )


def summarise_countries(lines: DataFrame) -> DataFrame:
    """Compute the :func:`summarise_clusters` metrics by each customer's most recent country.

    The country comes from the customer's latest line that has one. Undated lines count as oldest,
    and ties go to the first country in code point order.

    Invoices are range-partitioned by customer and invoice to handle skew. Most customers fall in
    one partition and reduce to one row, while those with very many invoices span several.
    """
    invoices = (
        filter_identified_lines(lines)
        .groupBy("customer_id", "invoice_no", "country")
        .agg(
            sum_or_zero("total_amount").alias("spend"),
            F.max("invoice_date").alias("seen"),
        )
        .withColumn("country", normalize_country())
        .repartitionByRange("customer_id", "invoice_no")
    )
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("seen")
    sort_key = F.struct(F.isnull("country"), F.isnull("seen"), age, "country")
    # Keep the aggregates in the order they are used below, or the recency subquery repeats the shuffles.
    activity = invoices.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("num_orders"),
        F.min(sort_key)["country"].alias("country"),
        F.max("seen").alias("last_purchase"),
        F.sum("spend").alias("spend"),
    )
    customers = with_measures(activity).withColumn("country", fill_unknown("country"))
    return summarise_clusters(customers, by="country")
