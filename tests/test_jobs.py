"""End-to-end tests for the batch jobs. The CSV exports and their errors are synthetic."""

import math
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from tests.support import (
    HEADER,
    assert_valid_kmeans_clusters,
    filter_complete_rows,
    read_csv_lines,
    features_table,
    line,
    create_lines_df,
    generate_clustered_customers,
    collect_sorted_rows,
    to_pandas,
)
from tillscope.operators.segmentation import TooFewPointsError
from tillscope.plans import incremental, resumable
from tillscope.plans.ingest import build_features, inspect_exports
from tillscope.plans.resumable import ResumableRun
from tillscope.plans.segmentation import run_full_segmentation, run_segmentation_upsert
from tillscope.plans.snapshots import backfill_snapshots
from tillscope.queries import features, ingest, segmentation
from tillscope.schema import CLUSTERS_SCHEMA, FEATURES_SCHEMA
from tillscope.sources.csv_files import write_csv
from tillscope.sources.tables import ParquetTable
from tillscope.workspace import create_inline_table

FEATURES_HEADER = "CustomerID,TotalSpend,NumOrders,AvgOrderValue,RecencyDays"


@pytest.fixture
def exports(tmp_path):
    file_contents = {
        "a.csv": f"{HEADER}\n1,A,café,2,12/1/2011 10:00,5.00,17,Arden\n"
        "2,A,lamp,six,12/1/2011 10:00,5.00,17,Arden\n3,A,lamp,1,12/31/2011 10:00,9,NA,Arden\n",
        "b.csv": f"{HEADER}\r\n4,A,mug,1,2011-12-09 12:00:00,30,17.0,Arden\r\n"
        "5,A,mug,1,9/9/2011 12:00,4,3,Arden",
        "c.csv": "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice\n6,A,d,1,,1\n",
    }
    (tmp_path / "exports").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "exports" / name).write_bytes(text.encode("latin-1"))
    return str(tmp_path / "exports")


def test_features_job_reports_loaded_quarantined_and_rejected_input(
    spark, exports, folder
):
    run = build_features(spark, exports, f"{folder}/out")

    assert (run.lines_read, run.bad_records, run.rejected_files) == (4, 1, 1)
    assert run.customers_written == 2
    output_lines = read_csv_lines(f"{folder}/out/customer_features")
    assert output_lines == [FEATURES_HEADER, "3,4.0,1,4.0,91", "17,40.0,2,20.0,0"]
    (bad_record,) = ParquetTable(spark, f"{folder}/out/quarantine").read().collect()
    assert (
        Path(bad_record.file_name).name,
        bad_record.record_no,
        bad_record.reason,
    ) == ("a.csv", 2, "quantity")
    assert bad_record.fields[:4] == ["2", "A", "lamp", "six"]
    (rejected_file,) = (
        ParquetTable(spark, f"{folder}/out/rejected_files").read().collect()
    )
    assert Path(rejected_file.file_name).name == "c.csv"
    assert rejected_file.missing_columns == "CustomerID,Country"


def test_inspection_reports_totals_and_first_records(spark, exports):
    report = inspect_exports(spark, exports)
    assert (report.num_records, report.num_columns, len(report.first_records)) == (
        6,
        8,
        5,
    )
    single_file_records = inspect_exports(spark, f"{exports}/a.csv").first_records
    assert [row.fields[2] for row in single_file_records] == ["café", "lamp", "lamp"]


def test_full_run_publishes_features_with_valid_clusters(spark, small_data):
    result_df = segmentation.segmentation_full_run(spark, small_data)
    assert collect_sorted_rows(result_df, *FEATURES_SCHEMA) == collect_sorted_rows(
        ingest.customer_features_job(spark, small_data)
    )
    assert_valid_kmeans_clusters(to_pandas(result_df))


def test_full_run_raises_on_failed_fit_and_preserves_existing_clusters(
    spark, exports, folder
):
    clusters = ParquetTable(spark, f"{folder}/clusters")
    clusters.replace(
        create_inline_table(spark, CLUSTERS_SCHEMA, [(1, 1.0, 1, 1.0, 1, 0)])
    )
    with pytest.raises(TooFewPointsError):
        run_full_segmentation(
            spark, exports, folder, ParquetTable(spark, f"{folder}/features"), clusters
        )
    assert collect_sorted_rows(clusters.read()) == [(1, 1.0, 1, 1.0, 1, 0)]


def test_upsert_quarantines_incomplete_customers_and_is_idempotent(spark, folder):
    customers = [*generate_clustered_customers(), (-1, 5.0, 0, math.inf, 1)]
    write_csv(features_table(spark, customers), f"{folder}/features")
    table = ParquetTable(spark, f"{folder}/clusters")
    table.replace(
        create_inline_table(
            spark, CLUSTERS_SCHEMA, [(n, 1.0, 1, 1.0, 1, 9) for n in (-2, -1, 0)]
        )
    )

    run_segmentation_upsert(spark, f"{folder}/features", folder, table)
    first_run_rows = collect_sorted_rows(table.read())
    run_segmentation_upsert(spark, f"{folder}/features", folder, table)

    assert collect_sorted_rows(table.read()) == first_run_rows
    assert first_run_rows[:2] == [(-2, 1.0, 1, 1.0, 1, 9), (-1, 1.0, 1, 1.0, 1, 9)]
    assert first_run_rows[2:] == [
        (*row, row[0] // 25) for row in generate_clustered_customers()
    ]
    assert read_csv_lines(f"{folder}/set_aside")[1:] == ["-1,5.0,0,,1"]
    assert [row.split(",")[0] for row in read_csv_lines(f"{folder}/elbow")] == list(
        "k23456789"
    )
    assert (
        read_csv_lines(f"{folder}/customer_segments")[0] == f"{FEATURES_HEADER},Cluster"
    )


def test_upsert_modifies_only_clustered_customers(spark, small_data):
    result_df = segmentation.segmentation_upsert_run(spark, small_data)
    clustered_ids = filter_complete_rows(
        pd.read_parquet(f"{small_data}/prior_features.parquet")
    ).customer_id
    refreshed_pdf = to_pandas(result_df.where("refreshed"))
    assert sorted(refreshed_pdf.customer_id) == sorted(clustered_ids)
    assert_valid_kmeans_clusters(refreshed_pdf)
    existing_rows = collect_sorted_rows(
        spark.read.parquet(f"{small_data}/dim_customer_clusters.parquet")
    )
    unchanged_rows = [row for row in existing_rows if row[0] not in set(clustered_ids)]
    assert (
        collect_sorted_rows(result_df.where("NOT refreshed"), *CLUSTERS_SCHEMA)
        == unchanged_rows
    )


def test_restarted_run_matches_uninterrupted_run(spark, small_data, folder):
    restarted_df = segmentation.segmentation_run_restart(spark, small_data)
    uninterrupted_run = ResumableRun(
        spark, f"{small_data}/invoice_lines.parquet", folder
    )
    uninterrupted_run.run()
    assert collect_sorted_rows(restarted_df) == collect_sorted_rows(
        uninterrupted_run.segments.read()
    )
    assert collect_sorted_rows(restarted_df, *FEATURES_SCHEMA) == collect_sorted_rows(
        features.customer_features(spark, small_data)
    )
    assert_valid_kmeans_clusters(to_pandas(restarted_df))


def test_restart_runs_only_incomplete_or_stale_stages(spark, folder, monkeypatch):
    def append_lines(*customer_ids):
        rows = [line(n, "a", f"2024-01-{n:02}", str(n * n)) for n in customer_ids]
        create_lines_df(spark, *rows).write.parquet(f"{folder}/lines", mode="append")

    def run(k=4, **options):
        return ResumableRun(spark, f"{folder}/lines", f"{folder}/out", k).run(**options)

    append_lines(1, 2, 3, 4, 5)
    assert run(stop_after="features") == ["features"]
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(resumable, "export_summaries")
        run()
    assert run() == ["summary"]
    assert run() == []

    Path(folder, "out", "summaries", "cluster_summary", "_SUCCESS").unlink()
    assert run() == ["summary"]
    assert run(k=2) == ["segments", "summary"]
    append_lines(6)
    assert run(k=2) == ["features", "segments", "summary"]
    summary = read_csv_lines(f"{folder}/out/summaries/cluster_summary")[1:]
    assert sum(int(row.split(",")[1]) for row in summary) == 6


@pytest.mark.parametrize(
    "months", [(), [date(2031, 1, 9), date(2024, 2, 1)]], ids=["all", "named"]
)
def test_backfill_removes_snapshot_for_month_without_lines(spark, folder, months):
    def backfill(second_purchase_date, months=()):
        lines_df = create_lines_df(
            spark, line(1, "a", "2024-01-05"), line(1, "b", second_purchase_date)
        )
        return collect_sorted_rows(
            backfill_snapshots(lines_df, folder, months), "month", "num_orders"
        )

    assert backfill("2031-01-05") == [(date(2024, 1, 1), 1), (date(2031, 1, 1), 2)]
    assert backfill("2024-02-05", months) == [
        (date(2024, 1, 1), 1),
        (date(2024, 2, 1), 2),
    ]


def test_failed_merge_does_not_affect_corrected_retry(spark, folder, monkeypatch):
    def create_batch(*orders):
        return create_lines_df(spark, *(line(*order, "2024-01-01") for order in orders))

    store = incremental.IncrementalFeatures(spark, folder)
    for batch_id, failed_orders, corrected_orders in [
        ("first", [(1, "z")], [(1, "a")]),
        ("second", [(1, "b"), (2, "c")], [(1, "a"), (1, "b"), (3, "d")]),
    ]:
        with monkeypatch.context() as patch, pytest.raises(NameError):
            patch.delattr(incremental, "_totals")
            store.merge(create_batch(*failed_orders), batch_id)
        assert store.merge(create_batch(*corrected_orders), batch_id)
    assert store.merge(create_batch((1, "z"), (2, "c")), "third")
    assert not store.merge(create_batch((4, "e")), "first")
    columns = ("customer_id", "total_spend", "num_orders")
    assert collect_sorted_rows(store.read(), *columns) == [
        (1, 4.0, 3),
        (2, 1.0, 1),
        (3, 1.0, 1),
    ]
