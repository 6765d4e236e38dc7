"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from tillscope.operators import quantiles
from tillscope.queries import distributions, features, ingest, reports, value
from tillscope.sources import raw_exports


def get_executed_plan_nodes(df):
    """Run the query and list its physical plan nodes. Reused exchanges and subqueries appear once."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    plan_nodes = []
    while stack:
        node = stack.pop()
        name = node.nodeName()
        plan_nodes.append(node.simpleString(100))
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif not name.startswith("Reused"):
            for subplans in (node.children(), node.subqueries()):
                stack += [subplans.apply(index) for index in range(subplans.size())]
    return plan_nodes


def filter_plan_nodes(plan_nodes, pattern):
    return [node for node in plan_nodes if re.search(pattern, node)]


@pytest.mark.parametrize(
    "query",
    [
        features.customer_features,
        features.approx_customer_features,
        value.churn_risk_labels,
        value.value_at_risk_by_cluster,
        value.top_customers_at_risk,
        value.cluster_spend_by_month,
        value.approx_active_customers,
        value.country_customer_summary,
    ],
)
def test_lines_are_scanned_once_with_filter_pushdown_and_column_pruning(
    spark, small_data, query
):
    plan_nodes = get_executed_plan_nodes(query(spark, small_data))
    (scan,) = filter_plan_nodes(plan_nodes, r"FileScan.*invoice_date")
    assert "IsNotNull(customer_id)" in scan
    assert "description" not in scan
    assert not filter_plan_nodes(plan_nodes, "Cartesian|NestedLoop")


def test_lines_are_shuffled_by_invoice_to_avoid_customer_skew(spark, small_data):
    plan_nodes = get_executed_plan_nodes(features.customer_features(spark, small_data))
    by_customer, by_invoice = filter_plan_nodes(
        plan_nodes, "^Exchange hashpartitioning"
    )
    assert "invoice_no" in by_invoice and "invoice_no" not in by_customer


def test_country_summary_runs_each_shuffle_once_and_avoids_customer_skew(
    spark, small_data
):
    plan_nodes = get_executed_plan_nodes(
        value.country_customer_summary(spark, small_data)
    )
    by_customer, by_range, by_invoice = filter_plan_nodes(
        plan_nodes, r"^Exchange \w+\(customer_id"
    )
    assert "invoice_no" in by_invoice and "invoice_no" not in by_customer
    assert "rangepartitioning" in by_range and "invoice_no" in by_range


@pytest.mark.parametrize(
    "query", [value.top_customers_at_risk, distributions.scatter_sample]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, small_data, query):
    assert filter_plan_nodes(
        get_executed_plan_nodes(query(spark, small_data)), "WindowGroupLimit.*Partial"
    )


def test_analysis_computes_cluster_quantiles_once(spark, small_data, monkeypatch):
    groupings = []
    original_fn = quantiles._bucketed_values
    monkeypatch.setattr(
        quantiles,
        "_bucketed_values",
        lambda *args: groupings.append(args[2]) or original_fn(*args),
    )
    distributions.cluster_analysis_report(spark, small_data)
    assert groupings.count(["cluster_no"]) == 1


def test_cluster_filter_is_pushed_down_to_scan(spark, small_data, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    plan_nodes = get_executed_plan_nodes(
        reports.cluster_scatter_points(spark, small_data)
    )
    assert filter_plan_nodes(plan_nodes, r"PushedFilters.*EqualTo\(cluster_no,0\)")


def test_exports_with_sufficient_parallelism_are_parsed_without_shuffle(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(raw_exports, "_TASKS_PER_CORE", 0)
    plan_nodes = get_executed_plan_nodes(ingest.read_invoice_files(spark, small_data))
    assert len(filter_plan_nodes(plan_nodes, "FileScan")) == 1
    assert not filter_plan_nodes(plan_nodes, "Exchange|Python|Arrow|Pandas")
