"""Monthly history of customer features, churn risk and spend."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillscope.functions.labels import CHURN_DAYS, is_lapsed
from tillscope.functions.numbers import safe_divide, sum_or_zero
from tillscope.functions.times import elapsed_days, truncate_to_month
from tillscope.operators.features import (
    aggregate_customer_activity,
    filter_dated_lines,
    with_spend_measures,
)
from tillscope.operators.value import with_cluster_label
from tillscope.schema import FEATURES_SCHEMA
from tillscope.workspace import build_lookup_table, materialize


def build_monthly_snapshots(lines: DataFrame) -> DataFrame:
    """Build each customer's features as of the end of every month that has purchases.

    The lines are scanned once. An invoice is counted in the first month in which it has a line, and
    running totals are forward-filled through the customer's inactive months.
    """
    first_month = F.min("month").over(Window.partitionBy("customer_id", "invoice_no"))
    is_new_order = F.col("invoice_no").isNotNull() & (F.col("month") == first_month)
    active_months = materialize(
        _with_month(lines)
        .groupBy("customer_id", "invoice_no", "month")
        .agg(
            F.sum("total_amount").alias("amount"), F.max("invoice_date").alias("latest")
        )
        .withColumn("opens_order", is_new_order)
        .groupBy("customer_id", "month")
        .agg(
            sum_or_zero("amount").alias("spend"),
            F.count_if("opens_order").alias("num_orders"),
            F.max("latest").alias("last_purchase"),
        )
    )
    running_totals = active_months.withColumns(
        {
            name: F.sum(name).over(_customer_month_window())
            for name in ("spend", "num_orders")
        }
    )
    snapshots = _forward_fill_months(running_totals, _build_calendar(active_months))
    return (
        with_spend_measures(snapshots)
        .withColumn("recency_days", elapsed_days("last_purchase", "clock"))
        .select("month", *FEATURES_SCHEMA)
    )


def compute_churn_trend(lines: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Count cumulative, high-risk, newly lapsed and reactivated customers at each month end."""
    active_months = materialize(
        _with_month(lines)
        .groupBy("customer_id", "month")
        .agg(F.max("invoice_date").alias("last_purchase"))
    )
    previous_purchase = F.lag("last_purchase").over(_customer_month_window())
    snapshots = _forward_fill_months(
        active_months.withColumn("purchase_before", previous_purchase),
        _build_calendar(active_months),
    )
    last_purchase_before_month = F.when(
        truncate_to_month("last_purchase") == F.col("month"), F.col("purchase_before")
    ).otherwise(F.col("last_purchase"))
    is_high_risk = is_lapsed(elapsed_days("last_purchase", "clock"), churn_days)
    was_high_risk = is_lapsed(
        elapsed_days(last_purchase_before_month, "previous_clock"), churn_days
    )
    return snapshots.groupBy("month").agg(
        F.count("*").alias("num_customers"),
        F.count_if(is_high_risk).alias("num_high"),
        F.count_if(is_high_risk & ~was_high_risk).alias("newly_high"),
        F.count_if(was_high_risk & ~is_high_risk).alias("won_back"),
    )


def compute_monthly_cluster_spend(lines: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute buyers, orders, spend and share of monthly spend per month and stored cluster."""
    totals = (
        with_cluster_label(
            aggregate_customer_activity(_with_month(lines), by=["month"]), clusters
        )
        .groupBy("month", "cluster_label")
        .agg(
            F.count("*").alias("num_customers"),
            F.sum("num_orders").alias("num_orders"),
            F.sum("spend").alias("spend"),
        )
    )
    monthly_spend = F.sum("spend").over(Window.partitionBy("month"))
    return (
        with_spend_measures(totals)
        .withColumn("spend_share", safe_divide("spend", monthly_spend))
        .drop("spend")
    )


def compute_cohort_activity(lines: DataFrame) -> DataFrame:
    """Compute monthly buyer counts and retention for cohorts defined by first purchase month."""
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = F.months_between("month", "cohort").cast("int").alias("months_since")
    cohort_size = F.max("num_buyers").over(Window.partitionBy("cohort"))
    return (
        _with_month(lines)
        .select("customer_id", "month")
        .distinct()
        .withColumn("cohort", cohort)
        .groupBy("cohort", months_since)
        .agg(F.count("*").alias("num_buyers"))
        .withColumn("share", safe_divide("num_buyers", cohort_size))
    )


def _with_month(lines: DataFrame) -> DataFrame:
    return filter_dated_lines(lines).withColumn(
        "month", truncate_to_month("invoice_date")
    )


def _customer_month_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("month")


def _build_calendar(active_months: DataFrame) -> DataFrame:
    """Build a lookup table of months with purchases, numbered from 0.

    ``clock`` is the month's latest purchase timestamp. There is at most one row per calendar month,
    regardless of the input size.
    """
    reference_times = active_months.groupBy("month").agg(
        F.max("last_purchase").alias("clock")
    )
    sorted_months = reference_times.agg(
        F.sort_array(F.collect_list(F.struct("month", "clock"))).alias("months")
    )
    return build_lookup_table(
        sorted_months.select(
            "months", F.posexplode("months").alias("month_no", "entry")
        ).select(
            "month_no",
            "entry.*",
            F.get("months", F.col("month_no") - 1)["clock"].alias("previous_clock"),
            F.size("months").alias("num_months"),
        )
    )


def _forward_fill_months(active_months: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill each row through the calendar until the customer's next active month."""
    next_month_no = F.coalesce(
        F.lead("month_no").over(_customer_month_window()), "num_months"
    )
    return (
        active_months.join(calendar.select("month", "month_no", "num_months"), "month")
        .withColumn("covered", F.sequence("month_no", next_month_no - 1))
        .withColumn("month_no", F.explode("covered"))
        .drop("month", "num_months", "covered")
        .join(calendar, "month_no")
    )
