"""Streaming results match batch results regardless of arrival order, batch size and restarts."""

import math
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    FILES_SCHEMA,
    HEADER,
    assert_same_rows,
    create_files_df,
    line,
    create_lines_df,
    collect_sorted_rows,
    run_sql,
)
from tillscope.operators.stored_centres import StoredCentres
from tillscope.queries import ingest, streams
from tillscope.schema import CLUSTERS_SCHEMA, FEATURES_SCHEMA
from tillscope.sources.catalog import read_table, stream_parquet
from tillscope.sources.inputs import read_customers
from tillscope.streaming.clusters import (
    CentreUpdateJob,
    ClusterUpsertJob,
    ClusterAssignmentJob,
    LiveSummary,
)
from tillscope.streaming.features import LiveFeatures
from tillscope.streaming.ingest import FileIngestJob
from tillscope.streaming.lapses import LiveSpells
from tillscope.streaming.runner import process_available
from tillscope.streaming.spend import DailySpend
from tillscope.workspace import create_inline_table


class FileStreamSource:
    """An input folder for a streaming job, read one file per micro-batch."""

    def __init__(self, spark, tmp_path):
        self._spark = spark
        self._path = tmp_path / "inbox"
        self._path.mkdir()
        self.job_folder = str(tmp_path / "job")

    def deliver(self, job, *batches):
        for batch in batches:
            pq.write_table(
                batch, self._path / f"{len(list(self._path.iterdir()))}.parquet"
            )
        return process_available(
            job, stream_parquet(self._spark, str(self._path), files_per_batch=1)
        )

    def lose_last_commit(self):
        """Delete the last checkpoint commit to simulate a post-write crash and force a replay."""
        commits_dir = Path(self.job_folder, "checkpoint", "commits")
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)

    def deliver_with_mishaps(self, job_factory, source_path):
        """Stream the rows in random order and uneven batches, with a crash and restart midway."""
        rows = pq.read_table(source_path)
        rows = rows.take(np.random.default_rng(0).permutation(len(rows)))
        midpoint = len(rows) // 2
        self.deliver(job_factory(), rows[:1], rows[1:midpoint])
        self.lose_last_commit()
        return self.deliver(job_factory(), rows[midpoint:], rows[:0])


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (LiveFeatures, streams.STREAM_CUSTOMER_FEATURES_SQL),
        (LiveSpells, streams.STREAM_CHURN_LAPSES_SQL),
    ],
    ids=["features", "spells"],
)
def test_invoice_line_jobs_match_batch_after_recovery(
    spark, small_data, inbox, job, sql
):
    source_path = f"{small_data}/invoice_lines.parquet"
    result_df = inbox.deliver_with_mishaps(
        lambda: job(spark, inbox.job_folder), source_path
    )
    assert_same_rows(result_df.toArrow(), run_sql(sql, small_data))


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (DailySpend, "invoice_lines", streams.STREAM_DAILY_CLUSTER_SPEND_SQL),
        (ClusterUpsertJob, "cluster_updates", streams.STREAM_CLUSTERS_UPSERT_SQL),
        (LiveSummary, "cluster_updates", streams.STREAM_CLUSTER_SUMMARY_SQL),
    ],
    ids=["spend", "upsert", "summary"],
)
def test_cluster_jobs_match_batch_after_recovery(
    spark, small_data, inbox, job, table, sql
):
    clusters_df = read_table(spark, small_data, "dim_customer_clusters")
    source_path = f"{small_data}/{table}.parquet"
    result_df = inbox.deliver_with_mishaps(
        lambda: job(spark, inbox.job_folder, clusters_df), source_path
    )
    assert_same_rows(result_df.toArrow(), run_sql(sql, small_data))


def test_cluster_assignment_matches_batch_after_recovery(spark, small_data, inbox):
    model = StoredCentres.from_labels(
        read_table(spark, small_data, "dim_customer_clusters")
    )
    source_path = f"{small_data}/prior_features.parquet"
    result_df = inbox.deliver_with_mishaps(
        lambda: ClusterAssignmentJob(spark, inbox.job_folder, model), source_path
    )
    expected = run_sql(streams.STREAM_CLUSTER_ASSIGNMENT_SQL, small_data)
    assert_same_rows(result_df.select(*expected.column_names).toArrow(), expected)


def test_file_ingest_matches_batch_after_recovery(spark, small_data, inbox):
    source_path = f"{small_data}/invoice_files.parquet"
    ledger_df = inbox.deliver_with_mishaps(
        lambda: FileIngestJob(spark, inbox.job_folder), source_path
    )

    job = FileIngestJob(spark, inbox.job_folder)
    header_check_df = ingest.invoice_header_check(spark, small_data)
    quarantine_df = ingest.invoice_record_quarantine(spark, small_data)
    assert collect_sorted_rows(ledger_df, "file_id", "accepted") == collect_sorted_rows(
        header_check_df, "file_id", "accepted"
    )
    assert collect_sorted_rows(job.lines.read()) == collect_sorted_rows(
        ingest.read_invoice_files(spark, small_data)
    )
    assert collect_sorted_rows(
        job.quarantine.read(), *quarantine_df.columns
    ) == collect_sorted_rows(quarantine_df)
    rejected = collect_sorted_rows(job.rejected_files.read(), "file_id")
    assert rejected == collect_sorted_rows(
        header_check_df.filter("NOT accepted"), "file_id"
    )


def test_file_ingest_scans_a_table_once_for_records_and_once_for_headers(spark, folder):
    # The file contents are synthetic.
    contents = [f"{HEADER}\n1,A,mug,2,,3,17,Arden", HEADER, "a,b\n1,2", ""]
    create_files_df(spark, *contents).write.parquet(f"{folder}/files")
    query = FileIngestJob(spark, f"{folder}/job").start(
        stream_parquet(spark, f"{folder}/files")
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        contents
    )


def test_file_ingest_tracks_empty_malformed_and_duplicate_files(spark, inbox):
    # The file contents and their errors are synthetic.
    csv_bytes = f"{HEADER}\n1,A,mug,2,,3,17,Arden\n1,A,mug,two,,3,17,Arden".encode()
    contents = [
        (1, csv_bytes),
        (1, csv_bytes),
        (2, HEADER.encode()),
        (3, b"a,b\n1,2"),
        (4, b""),
        (5, None),
    ]
    rows = [
        (file_id, "export.csv", content)
        for file_id, content in [*contents, (None, csv_bytes)]
    ]
    job = FileIngestJob(spark, inbox.job_folder)
    ledger_df = inbox.deliver(
        job, create_inline_table(spark, FILES_SCHEMA, rows).toArrow()
    )
    assert collect_sorted_rows(ledger_df.drop("file_name")) == [
        (1, True, 2, 2, 12.0),
        (1, True, 2, 2, 12.0),
        (2, True, 0, 0, 0.0),
        (3, False, 0, 0, 0.0),
        (4, False, 0, 0, 0.0),
        (5, False, 0, 0, 0.0),
        (None, True, 0, 0, 0.0),
    ]
    rejected = collect_sorted_rows(job.rejected_files.read(), "file_id", "reason")
    assert rejected == [(3, "missing_columns"), (4, "empty_file"), (5, "empty_file")]
    assert job.lines.read().count() == job.quarantine.read().count() == 3


def test_recency_updates_for_customers_absent_from_batch(spark, inbox):
    job = LiveFeatures(spark, inbox.job_folder)
    first_df = inbox.deliver(
        job, create_lines_df(spark, line(1, "a", "2024-01-01")).toArrow()
    )
    assert collect_sorted_rows(first_df) == [(1, 1.0, 1, 1.0, 0, "Low")]
    second_df = inbox.deliver(
        job, create_lines_df(spark, line(2, "a", "2024-04-01")).toArrow()
    )
    assert collect_sorted_rows(second_df) == [
        (1, 1.0, 1, 1.0, 91, "High"),
        (2, 1.0, 1, 1.0, 0, "Low"),
    ]
    assert collect_sorted_rows(
        read_customers(spark, job.table.path), *FEATURES_SCHEMA
    ) == collect_sorted_rows(second_df, *FEATURES_SCHEMA)


def test_streaming_features_count_duplicates_and_skip_nulls_across_batches(
    spark, inbox
):
    first_batch = [
        line(1, "a", "2024-01-01", "0.1"),
        line(1, "a", "2024-01-01", "0.1"),
        line(1, "a", None, None),
        line(1, None, "2024-01-02", "0.1"),
        line(2, None, None, "5", quantity=None),
        line(3, "", "2024-01-01", "2", quantity=-1),
        line(None, "a", "2025-01-01", "9"),
    ]
    second_batch = [
        line(1, "a", "2024-04-01", "4"),
        line(1, None, None, "1"),
        line(3, "a", None, "1"),
    ]
    batches = (
        create_lines_df(spark, *rows).toArrow() for rows in (first_batch, second_batch)
    )
    assert collect_sorted_rows(
        inbox.deliver(LiveFeatures(spark, inbox.job_folder), *batches)
    ) == [
        (1, 5.3, 1, 5.3, 0, "Low"),
        (2, 0.0, 0, None, None, "Low"),
        (3, -1.0, 2, -0.5, 91, "High"),
    ]


def test_late_arriving_line_merges_two_purchase_spells(spark, inbox):
    def process_purchase(customer_id, timestamp):
        batch = create_lines_df(spark, line(customer_id, "a", timestamp)).toArrow()
        spells_df = inbox.deliver(LiveSpells(spark, inbox.job_folder), batch)
        return collect_sorted_rows(
            spells_df.filter("customer_id = 1"), "last_purchase", "num_lines", "outcome"
        )

    january = datetime(2024, 1, 1)
    april = datetime(2024, 4, 1)
    assert process_purchase(1, "2024-01-01") == [(january, 1, "active")]
    assert process_purchase(2, "2024-04-01") == [(january, 1, "lapsed")]
    assert process_purchase(1, "2024-04-01") == [
        (january, 1, "returned"),
        (april, 1, "active"),
    ]
    assert process_purchase(1, "2024-01-01 00:00:01") == [(april, 3, "active")]


def test_centres_reflect_latest_member_records(spark, inbox):
    def make_updates(*changes):
        rows = [
            (update_id, customer_id, spend, 1, 1.0, 1, 9)
            for update_id, customer_id, spend in changes
        ]
        return create_inline_table(
            spark, {"update_id": "bigint", **CLUSTERS_SCHEMA}, rows
        ).toArrow()

    # The stored spend values have mean 0 and standard deviation 1, so they equal their z-scores.
    stored_rows = [(n, 2.0 * (n % 2) - 1, 1, 1.0, 1, n % 2) for n in range(4)]
    job = CentreUpdateJob(
        spark,
        inbox.job_folder,
        create_inline_table(spark, CLUSTERS_SCHEMA, stored_rows),
    )
    columns = ("cluster_no", "z_total_spend", "num_customers", "distance_moved")

    result_df = inbox.deliver(
        job, make_updates((5, 0, 4.0), (5, 0, 4.0), (6, 7, math.nan))
    )
    assert collect_sorted_rows(result_df, *columns) == [
        pytest.approx((0, -1, 1, 0)),
        pytest.approx((1, 2, 3, 1)),
    ]

    inbox.lose_last_commit()
    result_df = inbox.deliver(job, make_updates((4, 0, -50.0), (8, 8, 0.4)))
    assert collect_sorted_rows(result_df, *columns) == [
        pytest.approx((0, -0.3, 2, 0.7)),
        pytest.approx((1, 2, 3, 1)),
    ]
    assert collect_sorted_rows(job.model().table, "z_total_spend")[0] == pytest.approx(
        (-0.3,)
    )


def test_single_update_refreshes_summary_by_scanning_one_partition(
    spark, inbox, monkeypatch
):
    def make_update(update_id, spend):
        rows = [(update_id, 0, spend, 1, 1.0, 91, 1)]
        return create_inline_table(
            spark, {"update_id": "bigint", **CLUSTERS_SCHEMA}, rows
        ).toArrow()

    stored_df = create_inline_table(
        spark, CLUSTERS_SCHEMA, [(n, 0.25, 1, 1.0, 1, n % 2) for n in range(100)]
    )
    job = LiveSummary(spark, inbox.job_folder, stored_df)
    inbox.deliver(job, make_update(1, 1e300))
    assert len(job.table.data_folders()) > 1

    scanned_folders = []
    original_scan = job.table._scan
    monkeypatch.setattr(
        job.table,
        "_scan",
        lambda *args: scanned_folders.append(args[0]) or original_scan(*args),
    )
    result_df = inbox.deliver(job, make_update(2, 0.25))
    assert {len(folders) for folders in scanned_folders} == {1}
    columns = ("cluster_no", "num_customers", "avg_total_spend", "num_high_churn_risk")
    assert collect_sorted_rows(result_df, *columns) == [
        (0, 49, 0.25, 0),
        (1, 51, 0.25, 1),
    ]
