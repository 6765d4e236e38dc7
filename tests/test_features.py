from datetime import date
from pathlib import Path

import pytest

from tests.support import line, create_lines_df, collect_sorted_rows
from tillscope.operators.features import build_country_features, customer_features
from tillscope.operators.value import with_churn_risk
from tillscope.plans import incremental
from tillscope.plans.incremental import IncrementalFeatures
from tillscope.plans.snapshots import backfill_snapshots
from tillscope.schema import MissingColumnsError
from tillscope.sources.tables import ParquetTable


def test_customer_features_handle_edge_cases(spark):
    lines_df = create_lines_df(
        spark,
        line(1, "1001", "2011-12-01 10:00", "5", 2),
        line(1, "1001", "2011-12-01 10:00", "5", 2),
        line(1, "1002", "2011-12-09 12:00", "30"),
        line(1, "C1003", "2011-12-05 09:00", "20", -1),
        line(2, "1004", "2011-09-09 13:00", "4", 3),
        line(3, "1004", "2011-09-09 12:00", "4"),
        line(4, "1006", "2011-12-08 23:00", "0.001"),
        line(5, "1007", "2011-12-02 12:00", None),
        line(6, None, "2011-12-07 12:00", "8"),
        line(7, "1008", None, "9"),
        line(None, "1009", "2011-12-31 12:00", "99"),
    )
    assert collect_sorted_rows(with_churn_risk(customer_features(lines_df))) == [
        (1, 30.0, 3, 10.0, 0, "Low"),
        (2, 12.0, 1, 12.0, 90, "Low"),
        (3, 4.0, 1, 4.0, 91, "High"),
        (4, 0.001, 1, 0.001, 0, "Low"),
        (5, 0.0, 1, 0.0, 7, "Low"),
        (6, 8.0, 0, None, 2, "Low"),
        (7, 9.0, 1, 9.0, None, "Low"),
    ]


def test_error_lists_missing_invoice_columns(spark):
    with pytest.raises(
        MissingColumnsError, match="missing required columns: stock_code, country"
    ):
        customer_features(create_lines_df(spark).drop("country", "stock_code"))


def test_recency_uses_per_country_reference_date(spark):
    lines_df = create_lines_df(
        spark,
        line(1, "1", "2024-01-01", country="Élan"),
        line(2, "2", "2024-01-11", country=" ÉLAN "),
        line(1, "3", "2024-06-01", country=" "),
        line(1, "4", "2024-06-02", country=None),
    )
    result_df = build_country_features(lines_df)
    assert collect_sorted_rows(
        result_df, "country", "customer_id", "num_orders", "recency_days"
    ) == [
        ("unknown", 1, 2, 0),
        ("élan", 1, 1, 10),
        ("élan", 2, 1, 0),
    ]


HISTORY = [line(1, "a", "2024-03-01", "5"), line(2, "b", "2024-03-05", "7")]
NEW_LINES = [line(1, "a", "2024-02-01", "1"), line(3, "a", "2024-03-11", "2")]
EXPECTED_MERGED_FEATURES = [
    (1, 6.0, 1, 6.0, 10),
    (2, 7.0, 1, 7.0, 6),
    (3, 2.0, 1, 2.0, 0),
]


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_merge_is_idempotent_and_counts_split_invoices_once(
    spark, folder, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", broadcast_bytes)
    store = IncrementalFeatures(spark, folder)
    assert store.merge(create_lines_df(spark, *HISTORY), "first")
    assert store.merge(create_lines_df(spark, *NEW_LINES), "second")
    assert not IncrementalFeatures(spark, folder).merge(
        create_lines_df(spark, *NEW_LINES), "second"
    )
    changes = ("updated", "untouched", "new")
    assert collect_sorted_rows(store.read()) == [
        (*row, change) for row, change in zip(EXPECTED_MERGED_FEATURES, changes)
    ]


def test_partially_failed_merge_can_be_retried_after_another_batch(
    spark, folder, monkeypatch
):
    store = IncrementalFeatures(spark, folder)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(ParquetTable, "replace")
        store.merge(create_lines_df(spark, *NEW_LINES), "second")
    store.merge(create_lines_df(spark, *HISTORY), "first")
    assert collect_sorted_rows(store.read(), "customer_id", "num_orders") == [
        (1, 1),
        (2, 1),
    ]
    store.merge(create_lines_df(spark, *NEW_LINES), "second")
    assert collect_sorted_rows(store.read().drop("change")) == EXPECTED_MERGED_FEATURES


def test_backfill_overwrites_only_requested_month_partition(spark, folder):
    lines = [line(1, "a", "2024-01-31 23:59", "5"), line(2, "b", "2024-03-01", "7")]
    backfill_snapshots(create_lines_df(spark, *lines), folder)
    march_files = set(Path(folder, "snapshots", "month=2024-03-01").iterdir())

    corrected_df = create_lines_df(spark, *lines, line(1, "c", "2024-01-02", "1"))
    snapshots_df = backfill_snapshots(corrected_df, folder, [date(2024, 1, 15)])

    assert set(Path(folder, "snapshots", "month=2024-03-01").iterdir()) == march_files
    assert collect_sorted_rows(
        snapshots_df, "month", "customer_id", "total_spend", "recency_days"
    ) == [
        (date(2024, 1, 1), 1, 6.0, 0),
        (date(2024, 3, 1), 1, 5.0, 29),
        (date(2024, 3, 1), 2, 7.0, 0),
    ]
