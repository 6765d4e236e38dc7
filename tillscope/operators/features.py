"""Aggregate invoice lines into four measures per customer.

Dropping guest lines is the only cleaning rule: duplicates, returns and zero or negative prices are
kept. Amounts are summed as decimals, so totals do not depend on row order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.labels import normalize_country, fill_unknown
from tillscope.functions.numbers import null_if_non_finite, safe_divide, sum_or_zero
from tillscope.functions.times import elapsed_days
from tillscope.schema import (
    FEATURES_SCHEMA,
    INVOICE_LINES_SCHEMA,
    MEASURES,
    require_columns,
)
from tillscope.workspace import build_lookup_table, materialize


def with_line_amount(lines: DataFrame) -> DataFrame:
    """Validate the eight invoice columns and add ``total_amount``: quantity times unit price."""
    require_columns(lines, INVOICE_LINES_SCHEMA)
    return lines.withColumn("total_amount", F.col("quantity") * F.col("unit_price"))


def filter_identified_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null ``customer_id`` and add their amounts."""
    return with_line_amount(lines).filter(F.col("customer_id").isNotNull())


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null ``customer_id`` and ``invoice_date``, and add their amounts."""
    return filter_identified_lines(lines).filter(F.col("invoice_date").isNotNull())


def aggregate_customer_activity(
    lines: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute exact ``spend``, ``num_orders`` and ``last_purchase`` per ``by`` group and customer.

    Each of ``extra_aggs`` adds a column named after its keyword.

    Spark plans the distinct count as a shuffle by customer and invoice, then a shuffle of partial
    counts. A heavily skewed customer's lines are therefore distributed across all tasks.
    """
    return (
        filter_identified_lines(lines)
        .groupBy(*by, "customer_id")
        .agg(
            sum_or_zero("total_amount").alias("spend"),
            F.count_distinct("invoice_no").alias("num_orders"),
            F.max("invoice_date").alias("last_purchase"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def with_recency(activity: DataFrame) -> DataFrame:
    """Add ``recency_days``: whole days from ``last_purchase`` to the latest one in the table.

    The latest timestamp comes from a max over a struct of all columns. The subquery then needs the
    same columns as the main query, so Spark reuses one shuffle for both and scans the lines once.
    For the same reason, drop unneeded columns before this step rather than after it.
    """
    return activity.withColumn(
        "recency_days", elapsed_days("last_purchase", _max_last_purchase(activity))
    )


def _max_last_purchase(activity: DataFrame) -> Column:
    other_cols = [name for name in activity.columns if name != "last_purchase"]
    return activity.select(
        F.max(F.struct("last_purchase", *other_cols))["last_purchase"]
    ).scalar()


def with_spend_measures(activity: DataFrame) -> DataFrame:
    """Add ``total_spend`` and ``avg_order_value``. The average is null if there are no orders."""
    return activity.withColumns(
        {
            "total_spend": F.col("spend").cast("double"),
            "avg_order_value": safe_divide("spend", "num_orders"),
        }
    )


def with_measures(activity: DataFrame) -> DataFrame:
    """Add recency and spend measures to rows in the :func:`aggregate_customer_activity` schema."""
    return with_spend_measures(with_recency(activity))


def customer_features(lines: DataFrame) -> DataFrame:
    """Compute spend, order count, average order value and recency for each identified customer."""
    return with_measures(aggregate_customer_activity(lines)).select(*FEATURES_SCHEMA)


def build_features_with_tenure(lines: DataFrame) -> DataFrame:
    """Build customer features with an additional ``tenure_days`` column.

    Tenure is the whole days from a customer's first purchase to the latest by any customer.
    """
    activity = aggregate_customer_activity(lines, first_purchase=F.min("invoice_date"))
    start_cols = {"recency_days": "last_purchase", "tenure_days": "first_purchase"}
    return (
        with_spend_measures(activity.withColumn("latest", _max_last_purchase(activity)))
        .withColumns(
            {
                name: elapsed_days(start_col, "latest")
                for name, start_col in start_cols.items()
            }
        )
        .select(*FEATURES_SCHEMA, "tenure_days")
    )


def build_market_features(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build customer features independently for each market.

    The ``by`` columns identify the market and must not be null. Recency is relative to the market's
    latest purchase. The result is backed by a checkpoint, so it is cheap to read repeatedly.
    """
    activity = materialize(aggregate_customer_activity(lines, by))
    reference_times = activity.groupBy(*by).agg(F.max("last_purchase").alias("latest"))
    return (
        with_spend_measures(
            activity.join(build_lookup_table(reference_times), list(by))
        )
        .withColumn("recency_days", elapsed_days("last_purchase", "latest"))
        .select(*by, *FEATURES_SCHEMA)
    )


def build_country_features(lines: DataFrame) -> DataFrame:
    """Run :func:`build_market_features` by normalised country, using 'unknown' where missing."""
    return build_market_features(
        lines.withColumn("country", fill_unknown(normalize_country())), ["country"]
    )


def build_order_table_features(
    lineitem: DataFrame,
    orders: DataFrame,
    part: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
) -> DataFrame:
    """Build customer features, including the customer's country, from normalised order tables.

    Line items without a matching part, order, customer and nation are dropped. Items are aggregated
    per order before the orders join, and orders per customer before the customer join, so those
    joins are one-to-one and no distinct count is needed. If ``part`` is too large to broadcast,
    adaptive query execution splits skewed part keys across tasks.
    """
    order_totals = (
        lineitem.join(part, F.col("l_partkey") == F.col("p_partkey"))
        .groupBy("l_orderkey")
        .agg(
            F.sum(
                null_if_non_finite("l_quantity") * null_if_non_finite("p_retailprice")
            ).alias("amount")
        )
    )
    activity = (
        order_totals.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy(F.col("o_custkey").alias("customer_id"))
        .agg(
            sum_or_zero("amount").alias("spend"),
            F.count("*").alias("num_orders"),
            F.max("o_orderdate").alias("last_purchase"),
        )
    )
    activity_with_country = (
        activity.join(customer, F.col("customer_id") == F.col("c_custkey"))
        .join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
        .select(*activity.columns, F.col("n_name").alias("country"))
    )
    return with_measures(materialize(activity_with_country)).select(
        "customer_id", "country", *MEASURES
    )
