"""Queries that run a streaming job over a full table and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.stored_centres import StoredCentres
from tillscope.queries.features import CUSTOMER_FEATURES_SQL
from tillscope.queries.loads import UPDATED_CLUSTERS_SQL
from tillscope.queries.reports import SUMMARY_FIGURES_SQL
from tillscope.queries.segmentation import NEAREST_STORED_CLUSTER_SQL
from tillscope.queries.value import CLUSTERED_LINES_SQL
from tillscope.sources.catalog import read_table, stream_table, table_path
from tillscope.sources.tables import ParquetTable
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
from tillscope.streaming.segments import run_streaming_segmentation
from tillscope.streaming.spend import DailySpend
from tillscope.workspace import new_run_folder


def _clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_customer_clusters")


def stream_invoice_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all raw exports and return the ingestion ledger."""
    job = FileIngestJob(spark, new_run_folder(spark))
    return process_available(job, stream_table(spark, data_dir, "invoice_files")).drop(
        "file_name"
    )


def stream_exports_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw exports and return customer segments based on the stored clusters."""
    output_dir = new_run_folder(spark)
    exports_path = table_path(data_dir, "invoice_files")
    segments = ParquetTable(spark, f"{output_dir}/segments")
    run_streaming_segmentation(
        spark, exports_path, output_dir, _clusters(spark, data_dir), segments
    )
    return segments.read()


STREAM_CUSTOMER_FEATURES_SQL = f"""
SELECT *, if(recency_days > 90, 'High', 'Low') AS churn_risk FROM ({CUSTOMER_FEATURES_SQL})
"""


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all invoice lines and return each customer's features and churn label."""
    job = LiveFeatures(spark, new_run_folder(spark))
    return process_available(job, stream_table(spark, data_dir, "invoice_lines"))


STREAM_CLUSTERS_UPSERT_SQL = UPDATED_CLUSTERS_SQL


def stream_clusters_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all streamed updates into the clusters table and return the result."""
    job = ClusterUpsertJob(spark, new_run_folder(spark), _clusters(spark, data_dir))
    return process_available(job, stream_table(spark, data_dir, "cluster_updates"))


STREAM_CLUSTER_SUMMARY_SQL = f"""
SELECT cluster_no, {SUMMARY_FIGURES_SQL}
FROM ({UPDATED_CLUSTERS_SQL}) WHERE cluster_no IS NOT NULL GROUP BY cluster_no
"""


def stream_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all cluster updates and return the resulting cluster summary."""
    job = LiveSummary(spark, new_run_folder(spark), _clusters(spark, data_dir))
    return process_available(job, stream_table(spark, data_dir, "cluster_updates"))


def stream_centre_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all cluster updates and return the updated centres of the stored clusters."""
    job = CentreUpdateJob(spark, new_run_folder(spark), _clusters(spark, data_dir))
    return process_available(job, stream_table(spark, data_dir, "cluster_updates"))


STREAM_DAILY_CLUSTER_SPEND_SQL = f"""
SELECT invoice_date::DATE AS day, cluster_label, count(*) AS num_lines,
       coalesce(sum(quantity * unit_price), 0)::DOUBLE AS total_spend,
       count(*) FILTER (delivered_on - invoice_date::DATE > 1) AS late_lines
FROM ({CLUSTERED_LINES_SQL}) GROUP BY 1, 2
"""


def stream_daily_cluster_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all invoice lines and return daily spend per stored cluster, including late data."""
    job = DailySpend(spark, new_run_folder(spark), _clusters(spark, data_dir))
    return process_available(job, stream_table(spark, data_dir, "invoice_lines"))


STREAM_CHURN_LAPSES_SQL = """
WITH gaps AS (
    SELECT *, lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS previous,
           invoice_date >= previous + INTERVAL 91 DAY AS after_lapse
    FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
), spells AS (
    SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
           count(*) AS num_lines, coalesce(sum(quantity * unit_price), 0)::DOUBLE AS total_spend
    FROM (SELECT *, count(*) FILTER (after_lapse)
                        OVER (PARTITION BY customer_id ORDER BY invoice_date) AS spell FROM gaps)
    GROUP BY customer_id, spell
)
SELECT *,
       CASE WHEN last_purchase < max(last_purchase) OVER (PARTITION BY customer_id) THEN 'returned'
            WHEN max(last_purchase) OVER () >= last_purchase + INTERVAL 91 DAY THEN 'lapsed'
            ELSE 'active' END AS outcome
FROM spells
"""


def stream_churn_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each customer's purchases into spells labelled active, lapsed or returned."""
    job = LiveSpells(spark, new_run_folder(spark))
    return process_available(job, stream_table(spark, data_dir, "invoice_lines"))


STREAM_CLUSTER_ASSIGNMENT_SQL = f"""
WITH arrivals AS (FROM prior_features)
SELECT customer_id, cluster_no, squared_distance, if(recency_days > 90, 'High', 'Low') AS churn_risk
FROM ({NEAREST_STORED_CLUSTER_SQL})
"""


def stream_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each streamed feature row to the nearest stored cluster."""
    model = StoredCentres.from_labels(_clusters(spark, data_dir))
    job = ClusterAssignmentJob(spark, new_run_folder(spark), model)
    assignments = process_available(
        job, stream_table(spark, data_dir, "prior_features")
    )
    return assignments.select(
        "customer_id", "cluster_no", "squared_distance", "churn_risk"
    )
