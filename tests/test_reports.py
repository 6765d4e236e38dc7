from pathlib import Path

import pytest

from tests.support import read_csv_lines, collect_sorted_rows
from tillscope.operators import dashboard
from tillscope.plans import reports
from tillscope.schema import SEGMENTS_SCHEMA, MissingColumnsError, with_csv_names
from tillscope.sources.csv_files import write_csv
from tillscope.workspace import create_inline_table

CLUSTER_HEADER = "Cluster,Num_Customers,Avg_TotalSpend,Avg_NumOrders,Avg_Recency"
SEGMENT_HEADER = "Segment,Num_Customers,Avg_CLV"
OPTIONAL_COLUMNS = ("churn_risk", "clv_estimate", "segment")


@pytest.fixture
def segments(spark):
    rows = [
        (1, 2000.0, 2, 1000.0, 200, 10, "Low", 10.0, "a"),
        (2, 469.0, 1, 469.0, 91, 10, None, 30.0, "a"),
        (3, -3.0, 1, -3.0, 90, 0, "High", 5.0, "b"),
    ]
    return create_inline_table(spark, SEGMENTS_SCHEMA, rows)


def export(segments_df, output_dir):
    write_csv(segments_df, f"{output_dir}/segments")
    reports.export_summaries(
        segments_df.sparkSession, f"{output_dir}/segments", output_dir
    )
    return read_csv_lines(f"{output_dir}/cluster_summary"), read_csv_lines(
        f"{output_dir}/segment_summary"
    )


def test_export_uses_optional_columns_when_present(segments, folder):
    assert export(segments, folder) == (
        [
            f"{CLUSTER_HEADER},Avg_CLV,Num_High_ChurnRisk",
            "0,1,-3.0,1.0,90.0,5.0,1",
            "10,2,1234.5,1.5,145.5,20.0,0",
        ],
        [SEGMENT_HEADER, "a,2,20.0", "b,1,5.0"],
    )


def test_export_falls_back_to_recency_rule_without_optional_columns(segments, folder):
    assert export(segments.drop(*OPTIONAL_COLUMNS), folder) == (
        [
            f"{CLUSTER_HEADER},Num_High_ChurnRisk",
            "0,1,-3.0,1.0,90.0,0",
            "10,2,1234.5,1.5,145.5,2",
        ],
        [SEGMENT_HEADER],
    )


def test_segment_avg_clv_falls_back_to_customer_count_without_estimates(
    segments, folder
):
    _, segment_summary = export(segments.drop("clv_estimate"), folder)
    assert segment_summary == [SEGMENT_HEADER, "a,2,2.0", "b,1,1.0"]


def test_kpis_are_formatted_for_display(segments):
    columns = (
        "menu_position",
        "selection",
        "num_customers",
        "spend_shown",
        "recency_shown",
    )
    assert collect_sorted_rows(dashboard.compute_kpis(segments), *columns) == [
        (0, "All", 3, "$822.00", 127),
        (1, "0", 1, "$-3.00", 90),
        (2, "10", 2, "$1,234.50", 145.5),
    ]
    assert collect_sorted_rows(dashboard.compute_kpis(segments.limit(0)), *columns) == [
        (0, "All", 0, None, None)
    ]


@pytest.mark.parametrize(("cluster_no", "ids"), [(0, [3]), (None, [1, 2, 3]), (7, [])])
def test_cluster_filter_distinguishes_zero_from_none(segments, cluster_no, ids):
    points_df = dashboard.scatter_points(segments, cluster_no)
    assert collect_sorted_rows(points_df, "customer_id") == [
        (customer_id,) for customer_id in ids
    ]
    (kpis,) = dashboard.compute_selection_kpis(segments, cluster_no).collect()
    assert (kpis.num_customers, kpis.spend_shown is None) == (len(ids), not ids)


def test_existing_clv_estimates_and_churn_labels_are_preserved(segments):
    def collect_clv_and_risk(df):
        return collect_sorted_rows(
            dashboard.consolidated_points(df), "clv_estimate", "churn_risk"
        )

    assert collect_clv_and_risk(segments) == [(5, "High"), (10, "Low"), (30, None)]
    assert collect_clv_and_risk(segments.drop(*OPTIONAL_COLUMNS)) == [
        (-3, "Low"),
        (469, "High"),
        (2000, "High"),
    ]


def test_dashboard_job_writes_all_outputs_and_is_idempotent(spark, segments, folder):
    write_csv(segments.drop(*OPTIONAL_COLUMNS), f"{folder}/segments")
    for _ in range(2):
        reports.refresh_dashboard(spark, f"{folder}/segments", folder)
    assert [row.split(",")[0] for row in read_csv_lines(f"{folder}/headlines")[1:]] == [
        "All",
        "0",
        "10",
    ]
    assert read_csv_lines(f"{folder}/axis_ranges")[1:] == ["-3.0,2000.0,90,200,2"]
    assert len(read_csv_lines(f"{folder}/spend_histogram")[1:]) == 2 * 40
    assert {"0,High,0", "10,High,2", "All,Low,1"} < set(
        read_csv_lines(f"{folder}/churn_breakdown")
    )
    assert read_csv_lines(f"{folder}/points/cluster_no=0")[1:] == ["3,-3.0,90"]


def test_dashboard_job_raises_on_missing_input_or_cluster_column(
    spark, segments, folder
):
    with pytest.raises(FileNotFoundError, match="input not found"):
        reports.refresh_dashboard(spark, f"{folder}/segments", folder)
    write_csv(segments.drop("cluster_no"), f"{folder}/segments")
    with pytest.raises(MissingColumnsError, match="cluster_no"):
        reports.refresh_dashboard(spark, f"{folder}/segments", folder)


def test_analysis_job_accepts_column_name_variants_and_writes_all_tables(
    spark, segments, folder
):
    clusters_df = segments.drop(*OPTIONAL_COLUMNS)
    with_csv_names(clusters_df.drop("cluster_no").limit(2)).write.parquet(
        f"{folder}/features"
    )
    clusters_df.toDF(*map(str.upper, clusters_df.columns)).write.parquet(
        f"{folder}/clusters"
    )

    reports.analyse_clusters(
        spark, f"{folder}/features", f"{folder}/clusters", f"{folder}/out"
    )

    assert {
        path.name: len(read_csv_lines(path)) - 1
        for path in Path(folder, "out").iterdir()
    } == {
        "row_counts": 2,
        "features_preview": 2,
        "clusters_preview": 3,
        "description": 6,
        "histograms": 100,
        "density_curves": 400,
        "box_stats": 4,
        "cluster_profile": 2,
        "correlations": 36,
    }
    assert read_csv_lines(f"{folder}/out/row_counts")[1:] == [
        "features,2",
        "clusters,3",
    ]
