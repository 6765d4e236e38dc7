"""End-to-end tests for CLI commands, chained as an operator would run them."""

import shlex

import pyarrow.parquet as pq
import pytest

from tests.support import HEADER, read_csv_lines, collect_sorted_rows
from tillscope.cli import main
from tillscope.sources.csv_files import read_csv
from tillscope.sources.inputs import read_rows
from tillscope.sources.tables import ParquetTable


def run(command):
    assert main(shlex.split(command)) == 0


@pytest.fixture(scope="module")
def exports(small_data, tmp_path_factory):
    exports_dir = tmp_path_factory.mktemp("exports")
    for file in pq.read_table(f"{small_data}/invoice_files.parquet").to_pylist():
        (exports_dir / f"{file['file_id']}.csv").write_bytes(file["file_bytes"])
    return exports_dir


def test_summary_uses_predicted_churn_and_clv(spark, small_data, folder):
    train_args = f"--lines {small_data}/invoice_lines.parquet --output {folder}"
    clusters_path = f"{small_data}/dim_customer_clusters.parquet"
    run(f"train-churn {train_args}")
    run(f"train-spend {train_args}")
    run(
        f"score-churn --features {clusters_path} --model {folder}/churn_model --output {folder}"
    )
    features_arg = f"--features {folder}/scored_customers"
    run(f"forecast-value {features_arg} --model {folder}/spend_model --output {folder}")
    run(f"summarise --segments {folder}/valued_customers --output {folder}")

    predictions_df = (
        ParquetTable(spark, f"{folder}/valued_customers")
        .read()
        .filter("cluster_no = 0")
    )
    expected = predictions_df.selectExpr(
        "count_if(churn_risk = 'High')", "avg(clv_estimate)"
    ).first()
    summary_df = read_csv(spark, f"{folder}/cluster_summary").filter("cluster_no = 0")
    assert collect_sorted_rows(summary_df, "num_high_churn_risk", "avg_clv") == [
        pytest.approx(tuple(expected))
    ]


def test_stream_ingest_and_merge_match_batch_features(spark, exports, folder):
    run(f"stream-ingest --exports {exports} --output {folder}/ingest")
    run(f"merge --lines {folder}/ingest/lines --batch first --output {folder}/merged")
    run(f"features --exports {exports} --output {folder}")
    batch_df = read_csv(spark, f"{folder}/customer_features")
    merged_df = ParquetTable(spark, f"{folder}/merged/features").read()
    assert collect_sorted_rows(merged_df, *batch_df.columns) == collect_sorted_rows(
        batch_df
    )


def test_stream_features_consumes_stream_ingest_output(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    batches = {
        "a.csv": (f"{HEADER}\n1,A,mug,2,1/1/2024 10:00,5,7,Arden\n", [(7, 10.0, 1)]),
        "b.csv": (f"{HEADER}\n1,A,mug,1,1/1/2024 10:00,5,7,Arden\n", [(7, 15.0, 1)]),
        "empty.csv": ("", [(7, 15.0, 1)]),
    }
    for file_name, (text, expected) in batches.items():
        (tmp_path / "exports" / file_name).write_text(text)
        run(f"stream-ingest --exports {tmp_path}/exports --output {tmp_path}/ingest")
        run(f"stream-features --lines {tmp_path}/ingest/lines --output {tmp_path}/live")
        features_df = read_rows(spark, f"{tmp_path}/live/features")
        assert (
            collect_sorted_rows(features_df, "customer_id", "total_spend", "num_orders")
            == expected
        )
    ledger_df = spark.read.parquet(f"{tmp_path}/ingest/ledger")
    assert collect_sorted_rows(ledger_df, "accepted") == [(False,), (True,), (True,)]


def test_stream_segments_reassigns_inactive_customers(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    header = "CustomerID,TotalSpend,NumOrders,AvgOrderValue,RecencyDays,Cluster"
    (tmp_path / "earlier.csv").write_text(f"{header}\n1,5,1,5,0,3\n2,5,1,5,100,4\n")

    def ingest_and_collect_segments(file_name, customer_id, invoice_date):
        (tmp_path / "exports" / file_name).write_text(
            f"{HEADER}\n1,A,mug,1,{invoice_date} 9:00,5,{customer_id},X"
        )
        run(
            f"stream-segments --exports {tmp_path}/exports --segments {tmp_path}/earlier.csv "
            f"--table {tmp_path}/segments --output {tmp_path}/live"
        )
        segments_df = read_rows(spark, f"{tmp_path}/segments")
        return collect_sorted_rows(
            segments_df, "customer_id", "recency_days", "cluster_no", "churn_risk"
        )

    assert ingest_and_collect_segments("a.csv", 7, "1/1/2024") == [(7, 0, 3, "Low")]
    assert ingest_and_collect_segments("b.csv", 8, "4/1/2024") == [
        (7, 91, 4, "High"),
        (8, 0, 3, "Low"),
    ]
    summary_df = read_rows(spark, f"{tmp_path}/live/summary")
    assert collect_sorted_rows(summary_df, "cluster_no", "num_high_churn_risk") == [
        (3, 0),
        (4, 1),
    ]


@pytest.mark.parametrize(
    "command",
    [
        "segment-file",
        "segment --measures NumOrders Returns --clusters-table {out}/table",
    ],
)
def test_segmentation_recovers_clusters_from_extra_feature_column(
    spark, tmp_path, command
):
    header = "CustomerID,TotalSpend,NumOrders,AvgOrderValue,RecencyDays,Returns"
    rows = [f"{n},5,1,5,0,{n % 4 * 100 + n / 10}" for n in range(40)]
    (tmp_path / "features.csv").write_text("\n".join([header, *rows]))
    options = f"--features {tmp_path}/features.csv --output {tmp_path} --max-k 4"
    run(f"{command.format(out=tmp_path)} {options}")
    segments_df = read_csv(spark, f"{tmp_path}/customer_segments")
    assert collect_sorted_rows(segments_df, "customer_id", "cluster_no") == [
        (n, n % 4) for n in range(40)
    ]
    assert (
        read_csv_lines(f"{tmp_path}/customer_segments")[0].lower()
        == f"{header},Cluster".lower()
    )
    assert [row.split(",")[0] for row in read_csv_lines(f"{tmp_path}/elbow")] == list(
        "k23"
    )


def test_non_numeric_measure_error_includes_column_name(spark, tmp_path, caplog):
    (tmp_path / "features.csv").write_text("CustomerID,Shoe size\n1,40\n2,large\n")
    command = f"segment-file --features {tmp_path}/features.csv --output {tmp_path}"
    assert main(command.split()) == 1
    assert "shoe_size must be numeric, but holds 'large'" in caplog.text


def test_report_writes_builtin_query_as_csv(spark, small_data, folder):
    run(f"report --query churn_rule_backtest --data {small_data} --output {folder}")
    thresholds = [
        row.split(",")[0] for row in read_csv_lines(f"{folder}/churn_rule_backtest")
    ]
    assert thresholds == ["limit_days", "30", "60", "90", "120", "180"]


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            "segment {features} --clusters-table {out}/table --clusters 3 --output {out}",
            "table",
        ),
        ("run {lines} --stop-after features --output {out}", "features"),
        ("refresh {features} --table {out}/table", "table"),
        ("upsert {updates} --table {out}/table", "table"),
        ("history {segments} {updates} --output {out}", "membership_history"),
        ("rfm {lines} --output {out}", "rfm_segments"),
        ("backfill {lines} --months 2024-02-01 --output {out}", "snapshots"),
        ("stream-features {lines} --output {out}", "features"),
        ("stream-lapses {lines} --output {out}", "spells"),
        ("stream-spend {lines} {segments} --output {out}", "daily_spend"),
        ("stream-clusters {updates} {segments} --output {out}", "summary"),
        ("stream-centres {updates} {segments} --output {out}", "centres"),
        ("stream-labels {features} {segments} --output {out}", "labelled"),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_output_is_readable_by_downstream_jobs(
    spark, small_data, folder, command, written
):
    tables = {
        "lines": "invoice_lines",
        "features": "prior_features",
        "segments": "dim_customer_clusters",
        "updates": "cluster_updates",
    }
    inputs = {
        option: f"--{option} {small_data}/{name}.parquet"
        for option, name in tables.items()
    }
    run(command.format(out=folder, **inputs))
    assert not read_rows(spark, f"{folder}/{written}").isEmpty()


def test_missing_input_logs_error_and_exits_nonzero(spark, folder, caplog):
    assert (
        main(["dashboard", "--segments", f"{folder}/nothing", "--output", folder]) == 1
    )
    assert "input not found" in caplog.text


def test_missing_option_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["features", "--output", "somewhere"])
    assert "--exports" in capsys.readouterr().err
