"""Check reports on a small synthetic dataset against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from tests.support import (
    DELIVERED_LINES_SCHEMA,
    FILES_SCHEMA,
    line,
    create_lines_df,
    collect_sorted_rows,
)
from tillscope.operators import membership
from tillscope.operators.rfm import compute_rfm_scores
from tillscope.operators.summaries import summarise_countries
from tillscope.operators.value import build_win_back_list
from tillscope.queries import find_queries
from tillscope.schema import CLUSTERS_SCHEMA, FEATURES_SCHEMA
from tillscope.sources.catalog import read_table
from tillscope.workspace import create_inline_table

JANUARY = date(2024, 1, 1)
APRIL = date(2024, 4, 1)
JULY = date(2024, 7, 1)

# The last purchase is at noon on July 1, so the cutoff is 90 days earlier, at noon on April 2.
LINES = [
    line(1, "a", "2024-01-01 12:00", "10"),
    line(1, "b", "2024-07-01 12:00", "30"),
    line(2, "c", "2024-01-03 12:00", "5"),
    line(2, "d", "2024-04-02 12:00", "15"),
    line(3, "e", "2024-04-01 12:00", "10"),
    line(3, "e", "2024-04-01 12:00", "10"),
    line(4, None, "2024-01-02 12:00", "20"),
    line(5, "f", None, None),
    line(None, "g", "2024-07-03 12:00", "7", -1),
]
STORED_CLUSTERS = [
    (1, 0.0, 2, 20.0, 0, 0),
    (2, 40.0, 2, math.nan, 80, 0),
    (3, 1.0, 1, 1.0, 1, 1),
    (4, 1.5, 0, None, 1, 1),
    (5, 9.0, 1, 1.0, 1, None),
]
UPDATES = [
    (update_id, customer_id, None, None, None, None, cluster_no, date(2024, 1, day))
    for update_id, customer_id, cluster_no, day in [
        (6, 1, 0, 3),
        (1, 1, 0, 9),
        (2, 1, 1, 2),
        (3, 1, 1, 2),
        (4, 1, None, 3),
        (5, 1, None, 3),
        (7, 2, None, 4),
        (7, 2, None, 4),
        (-8, 9, 1, 5),
    ]
]
TABLES = {
    "invoice_lines": (DELIVERED_LINES_SCHEMA, LINES),
    "dim_customer_clusters": (CLUSTERS_SCHEMA, STORED_CLUSTERS),
    "cluster_updates": (
        {"update_id": "bigint", **CLUSTERS_SCHEMA, "written_on": "date"},
        UPDATES,
    ),
    "dim_customer_features": (
        FEATURES_SCHEMA,
        [
            STORED_CLUSTERS[0][:5],
            STORED_CLUSTERS[0][:5],
            (1, 3.0, 2, 20.0, 0),
            (2, 40.0, 2, None, 80),
        ]
        + [(3, 1.0, 1, 1.0, None), (8, 1.0, 1, 1.0, 1), (None, 1.0, 1, 1.0, 1)],
    ),
    "prior_features": (
        FEATURES_SCHEMA,
        [(1, 5.0, 1, math.inf, 10), (2, 15.0, 1, None, 30)],
    ),
    "invoice_files": (
        FILES_SCHEMA,
        [
            (3, "a.csv", b"x"),
            (1, "b.csv", b"x"),
            (2, "b.csv", b"x\n"),
            (4, "c.csv", b"x"),
        ],
    ),
    "lineitem": (
        {"l_orderkey": "bigint", "l_partkey": "bigint", "l_quantity": "double"},
        [
            (1, 1, 2.0),
            (1, 1, 2.0),
            (2, 1, math.nan),
            (3, 1, 1.0),
            (4, 9, 1.0),
            (5, 1, 1.0),
        ],
    ),
    "orders": (
        {"o_orderkey": "bigint", "o_custkey": "bigint", "o_orderdate": "timestamp_ntz"},
        [
            (n, customer_id, datetime(2024, 1, n))
            for n, customer_id in enumerate([1, 1, 2, 2, None], 1)
        ],
    ),
    "part": ({"p_partkey": "bigint", "p_retailprice": "double"}, [(1, 2.5)]),
    "customer": (
        {"c_custkey": "bigint", "c_nationkey": "int"},
        [(1, 0), (2, 0), (3, 0)],
    ),
    "nation": ({"n_nationkey": "int", "n_name": "string"}, [(0, "Arden")]),
}
EXPECTED = {
    "churn_trend_by_month": [
        (JANUARY, 3, 0, 0, 0),
        (APRIL, 4, 2, 2, 0),
        (JULY, 4, 2, 1, 1),
    ],
    "cluster_spend_by_month": [
        (JANUARY, "0", 2, 2, 15.0, 7.5, 15 / 35),
        (JANUARY, "1", 1, 0, 20.0, None, 20 / 35),
        (APRIL, "0", 1, 1, 15.0, 15.0, 15 / 35),
        (APRIL, "1", 1, 1, 20.0, 20.0, 20 / 35),
        (JULY, "0", 1, 1, 30.0, 30.0, 1.0),
    ],
    "cohort_retention": [
        (JANUARY, 0, 3, 1.0),
        (JANUARY, 3, 1, 1 / 3),
        (JANUARY, 6, 1, 1 / 3),
        (APRIL, 0, 1, 1.0),
    ],
    "purchase_gaps_by_cluster": [("0", 2, 0.5, 136.0, 90 + 0.9 * 92)],
    "cluster_top_products": [
        ("0", 1, "A1", 60.0, 2),
        ("1", 1, "A1", 40.0, 2),
        ("unassigned", 1, "A1", 0.0, 1),
    ],
    "resent_invoice_files": [(3, "a.csv", 1, 3), (4, "c.csv", 1, 3)],
    "cluster_migration": [
        ("0", "0", 1, 0.5),
        ("0", "unassigned", 1, 0.5),
        ("1", "1", 2, 1.0),
        ("absent", "1", 1, 1.0),
        ("unassigned", "unassigned", 1, 1.0),
    ],
    "cluster_membership_history": [
        (1, 1, 0, None, date(2024, 1, 2), False),
        (1, 2, 1, date(2024, 1, 2), date(2024, 1, 3), False),
        (1, 3, None, date(2024, 1, 3), date(2024, 1, 3), False),
        (1, 4, 0, date(2024, 1, 3), None, True),
        (2, 1, 0, None, date(2024, 1, 4), False),
        (2, 2, None, date(2024, 1, 4), None, True),
        (3, 1, 1, None, None, True),
        (4, 1, 1, None, None, True),
        (5, 1, None, None, None, True),
        (9, 1, 1, date(2024, 1, 5), None, True),
    ],
    "dimension_reconciliation": [
        (1, 3, 2, "match"),
        (2, 1, 1, "match"),
        (3, 1, 1, "differs"),
        (4, 0, 0, "clusters_only"),
        (5, 0, 0, "clusters_only"),
        (8, 1, 1, "features_only"),
    ],
    "feature_drift": [
        ("avg_order_value", 0, None, None, 4, 12.5, math.sqrt(68.75), None),
        ("num_orders", 2, 1.0, 0.0, 5, 1.2, math.sqrt(0.56), None),
        ("recency_days", 2, 20.0, 10.0, 4, 90.5, math.sqrt(4095.25), 7.05),
        ("total_spend", 2, 10.0, 5.0, 5, 20.0, math.sqrt(160), 2.0),
    ],
    "guest_lines_audit": [
        ("2024-01", 3, 0, 0, 0.0, 35.0),
        ("2024-04", 3, 0, 0, 0.0, 35.0),
        ("2024-07", 2, 1, 0, -7.0, 30.0),
        ("undated", 1, 0, 1, 0.0, 0.0),
    ],
    "lifetime_value_deciles": [
        (1, 1, 40.0, 40.0, 40.0, 0.4, 0),
        (3, 1, 20.0, 20.0, 20.0, 0.2, 0),
        (5, 1, 20.0, 20.0, 20.0, 0.2, 1),
        (7, 1, 20.0, 20.0, 20.0, 0.2, 1),
        (9, 1, 0.0, 0.0, 0.0, 0.0, 0),
    ],
    "value_at_risk_by_cluster": [
        ("0", 2, 60.0, 0, 0.0, 0.0),
        ("1", 2, 40.0, 2, 40.0, 1.0),
        ("unassigned", 1, 0.0, 0, 0.0, None),
    ],
    "top_customers_at_risk": [("1", 1, 3, 20.0, 91), ("1", 2, 4, 20.0, 181)],
    "features_from_order_tables": [
        (1, "Arden", 10.0, 2, 5.0, 1),
        (2, "Arden", 2.5, 1, 2.5, 0),
    ],
    "spend_recency_grid": [
        (0, 1, 1, 1, 0.0, 0.0),
        (0, 40, 40, 1, 40.0, 80.0),
        (1, 2, 1, 2, 1.25, 1.0),
    ],
    "churn_training_set": [
        (1, 10.0, 1, 10.0, 92, 0, 30.0),
        (2, 5.0, 1, 5.0, 90, 0, 15.0),
        (3, 20.0, 1, 20.0, 1, 1, 0.0),
        (4, 20.0, 0, None, 91, 1, 0.0),
    ],
    "churn_rule_backtest": [
        (30, 1, 2, 1, 0, 1 / 3, 0.5),
        (60, 1, 2, 1, 0, 1 / 3, 0.5),
        (90, 1, 1, 1, 1, 0.5, 0.5),
        (120, 0, 0, 2, 2, None, 0.0),
        (180, 0, 0, 2, 2, None, 0.0),
    ],
    "rfm_segments_job": [
        (1, 0, 2, 40.0, 4, 4, 5, "445"),
        (2, 90, 2, 20.0, 3, 4, 2, "342"),
        (3, 91, 1, 20.0, 2, 2, 2, "222"),
        (4, 181, 0, 20.0, 1, 1, 2, "112"),
        (5, None, 1, 0.0, None, 2, 1, None),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    for name, (schema, rows) in TABLES.items():
        create_inline_table(spark, schema, rows).coalesce(2).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


def round_floats(rows):
    return [
        tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in rows
    ]


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_rows(spark, shop, name):
    assert round_floats(
        collect_sorted_rows(find_queries()[name](spark, shop))
    ) == round_floats(EXPECTED[name])


@pytest.mark.parametrize("ids_per_block", [1, 2, 3])
def test_membership_periods_span_update_blocks(spark, shop, monkeypatch, ids_per_block):
    monkeypatch.setattr(membership, "UPDATE_IDS_PER_BLOCK", ids_per_block)
    name = "cluster_membership_history"
    assert collect_sorted_rows(find_queries()[name](spark, shop)) == EXPECTED[name]


def test_win_back_list_breaks_ties_by_lowest_customer_id(spark, shop):
    tables = (
        read_table(spark, shop, name)
        for name in ("invoice_lines", "dim_customer_clusters")
    )
    assert collect_sorted_rows(
        build_win_back_list(*tables, per_cluster=1), "customer_id"
    ) == [(3,)]


def test_customer_is_assigned_latest_non_blank_country(spark, folder):
    rows = [
        line(1, "a", "2024-01-01", "4", country="Zora"),
        line(1, "a", "2024-01-01", "4", country=" ARDEN "),
        line(1, "b", "2024-04-01", "2", country=" "),
        line(2, "c", None, "5", country="Aaland"),
        line(2, "d", "2024-01-01", "15", country="arden"),
        line(3, None, "2024-01-02", "1", country=None),
    ]
    create_lines_df(spark, *rows).write.parquet(f"{folder}/invoice_lines.parquet")
    assert collect_sorted_rows(
        find_queries()["country_customer_summary"](spark, folder)
    ) == [
        ("arden", 2, 15.0, 2.0, 45.5, 1),
        ("unknown", 1, 1.0, 0.0, 90.0, 0),
    ]


def test_multi_country_invoice_counts_as_one_order(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        line(1, invoice, "2024-01-01", country=country)
        for invoice in (None, "", *"abcdefghi")
        for country in ("Zora", "Zora", "arden", " Arden", None)
    ]
    rows += [line(2, "a", None, None, country=""), line(None, "a", "2025-01-01")]
    assert collect_sorted_rows(summarise_countries(create_lines_df(spark, *rows))) == [
        ("arden", 1, 55.0, 10.0, 0.0, 0),
        ("unknown", 1, 0.0, 1.0, None, 0),
    ]


def test_country_summary_is_empty_without_customers(spark):
    assert collect_sorted_rows(summarise_countries(create_lines_df(spark))) == []
    assert (
        collect_sorted_rows(
            summarise_countries(create_lines_df(spark, line(None, "a", "2024-01-01")))
        )
        == []
    )


def test_rfm_scores_handle_empty_input_and_single_undated_customer(spark):
    assert compute_rfm_scores(create_lines_df(spark)).isEmpty()
    scores_df = compute_rfm_scores(create_lines_df(spark, line(1, "a", None)))
    assert collect_sorted_rows(scores_df) == [(1, None, 1, 1.0, None, 1, 1, None)]
