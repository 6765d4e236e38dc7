"""Metrics and chart data for the segment dashboard. A selection is 'All' or a single cluster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.labels import format_currency, round_metric
from tillscope.functions.numbers import null_if_non_finite
from tillscope.operators.distributions import (
    DASHBOARD_BINS,
    compute_histogram,
    filter_plottable,
)
from tillscope.operators.ranking import with_global_row_index
from tillscope.operators.reshape import drop_null_group_keys
from tillscope.operators.value import with_churn_risk, with_lifetime_value
from tillscope.workspace import materialize_statistics

ALL = "All"


def select_cluster(segments: DataFrame, cluster_no: int | None = None) -> DataFrame:
    """Filter to one cluster, or return all rows if ``cluster_no`` is None."""
    return (
        segments
        if cluster_no is None
        else segments.filter(F.col("cluster_no") == cluster_no)
    )


def selection_menu(segments: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``menu_position``, ``num_customers`` and any extra aggregates for each selection.

    'All' is at position 0, and the clusters follow in numeric order.
    """
    metrics = [F.count("*").alias("num_customers"), *aggregates]
    overall = segments.agg(
        F.lit(ALL).alias("selection"), F.lit(0).alias("menu_position"), *metrics
    )
    per_cluster = (
        drop_null_group_keys(segments, ["cluster_no"])
        .groupBy("cluster_no")
        .agg(*metrics)
    )
    cluster_entries = with_global_row_index(per_cluster, ["cluster_no"]).withColumns(
        {
            "selection": F.col("cluster_no").cast("string"),
            "menu_position": (F.col("position") + 1).cast("int"),
        }
    )
    return overall.unionByName(cluster_entries.select(*overall.columns))


def compute_kpis(segments: DataFrame) -> DataFrame:
    """Compute customer count, mean spend and mean recency per selection, raw and formatted."""
    return _with_display_columns(selection_menu(segments, *_kpi_aggregates()))


def compute_selection_kpis(
    segments: DataFrame, cluster_no: int | None = None
) -> DataFrame:
    """Compute the KPIs for one selection. A cluster that does not exist has 0 customers."""
    selected = select_cluster(segments, cluster_no)
    return _with_display_columns(
        selected.agg(F.count("*").alias("num_customers"), *_kpi_aggregates())
    )


def axis_ranges(segments: DataFrame) -> DataFrame:
    """Return one row of axis limits from the unfiltered table, so that charts stay comparable."""
    label_counts = _with_churn_labels(segments).groupBy("churn_risk").count()
    return segments.agg(
        F.min(null_if_non_finite("total_spend")).alias("min_spend"),
        F.max(null_if_non_finite("total_spend")).alias("max_spend"),
        F.min("recency_days").alias("min_recency"),
        F.max("recency_days").alias("max_recency"),
    ).withColumn("max_churn_count", label_counts.select(F.max("count")).scalar())


def churn_counts(segments: DataFrame) -> DataFrame:
    """Count rows per selection and churn label, with 0 for labels seen only in other selections."""
    cluster_counts = materialize_statistics(
        with_churn_risk(segments).groupBy("cluster_no", "churn_risk").count()
    )
    selections = F.array_compact(
        F.array(F.lit(ALL), F.col("cluster_no").cast("string"))
    )
    counts = (
        cluster_counts.withColumn("selection", F.explode(selections))
        .groupBy("selection", "churn_risk")
        .agg(F.sum("count").alias("num_customers"))
    )
    menu = selection_menu(cluster_counts).select("selection", "menu_position")
    last_position = menu.select(F.max("menu_position")).scalar()
    all_pairs = (
        _with_churn_labels(cluster_counts)
        .select("churn_risk")
        .distinct()
        .withColumn("positions", F.sequence(F.lit(0), last_position))
        .select("churn_risk", F.explode("positions").alias("menu_position"))
        .join(menu, "menu_position")
        .drop("menu_position")
    )
    return all_pairs.join(counts, ["selection", "churn_risk"], "left").fillna(
        0, ["num_customers"]
    )


def spend_histogram(segments: DataFrame, bins: int = DASHBOARD_BINS) -> DataFrame:
    """Compute a spend histogram for each cluster, using shared bin edges."""
    return compute_histogram(segments, ["total_spend"], ["cluster_no"], bins).drop(
        "measure"
    )


def scatter_points(segments: DataFrame, cluster_no: int | None = None) -> DataFrame:
    """Return spend and recency for each plottable customer in the selection."""
    return filter_plottable(select_cluster(segments, cluster_no)).select(
        "customer_id", "total_spend", "recency_days", "cluster_no"
    )


def consolidated_points(segments: DataFrame) -> DataFrame:
    """Return scatter points with lifetime value and churn risk, reusing those columns if present."""
    return with_churn_risk(with_lifetime_value(filter_plottable(segments))).select(
        "customer_id",
        "total_spend",
        "recency_days",
        "cluster_no",
        "clv_estimate",
        "churn_risk",
    )


def _kpi_aggregates() -> list[Column]:
    return [
        F.avg(null_if_non_finite("total_spend")).alias("avg_total_spend"),
        F.avg("recency_days").alias("avg_recency"),
    ]


def _with_display_columns(kpis: DataFrame) -> DataFrame:
    return kpis.withColumns(
        {
            "spend_shown": format_currency("avg_total_spend"),
            "recency_shown": round_metric("avg_recency"),
        }
    )


def _with_churn_labels(segments: DataFrame) -> DataFrame:
    return drop_null_group_keys(with_churn_risk(segments), ["churn_risk"])
