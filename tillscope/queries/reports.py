"""Queries for the summary export and the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import dashboard, summaries
from tillscope.plans import reports
from tillscope.sources.catalog import read_table, table_path
from tillscope.sources.csv_files import read_csv
from tillscope.workspace import new_run_folder

SUMMARY_EXPORT_SQL = """
SELECT cluster_no, count(customer_id) AS num_customers,
       avg(total_spend) FILTER (isfinite(total_spend)) AS avg_total_spend,
       avg(num_orders) AS avg_num_orders, avg(recency_days) AS avg_recency,
       avg(clv_estimate) FILTER (isfinite(clv_estimate)) AS avg_clv,
       count(*) FILTER (churn_risk = 'High') AS num_high_churn_risk
FROM labelled_segments WHERE cluster_no IS NOT NULL GROUP BY cluster_no
"""


def summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export job and read back the cluster summary CSV."""
    output = new_run_folder(spark)
    reports.export_summaries(spark, table_path(data_dir, "labelled_segments"), output)
    return read_csv(spark, f"{output}/{reports.CLUSTER_SUMMARY_CSV}")


SUMMARY_FIGURES_SQL = """
count(*) AS num_customers, avg(total_spend) FILTER (isfinite(total_spend)) AS avg_total_spend,
avg(num_orders) AS avg_num_orders, avg(recency_days) AS avg_recency,
count(*) FILTER (recency_days > 90) AS num_high_churn_risk
"""

CLUSTER_SUMMARY_BY_RULE_SQL = f"""
SELECT cluster_no, {SUMMARY_FIGURES_SQL}
FROM dim_customer_clusters WHERE cluster_no IS NOT NULL GROUP BY cluster_no
"""


def cluster_summary_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored clusters, deriving churn risk from the 90-day recency rule."""
    return summaries.summarise_clusters(
        read_table(spark, data_dir, "dim_customer_clusters")
    )


SEGMENT_SUMMARY_SQL = """
SELECT segment, count(customer_id) AS num_customers,
       avg(clv_estimate) FILTER (isfinite(clv_estimate)) AS avg_clv
FROM labelled_segments WHERE segment IS NOT NULL GROUP BY segment
"""


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and mean lifetime value per analyst-labelled segment."""
    return summaries.summarise_segments(
        read_table(spark, data_dir, "labelled_segments")
    )


SELECTED_SEGMENTS_SQL = """
SELECT 'All' AS selection, * FROM labelled_segments
UNION ALL
SELECT cluster_no::VARCHAR, * FROM labelled_segments WHERE cluster_no IS NOT NULL
"""

DASHBOARD_REFRESH_SQL = f"""
SELECT selection,
       (row_number() OVER (ORDER BY try_cast(selection AS INT) NULLS FIRST) - 1)::INT
           AS menu_position,
       count(*) AS num_customers,
       avg(total_spend) FILTER (isfinite(total_spend)) AS avg_total_spend,
       avg(recency_days) AS avg_recency,
       '$' || format('{{:,.2f}}', avg_total_spend) AS spend_shown,
       round(avg_recency, 2) AS recency_shown
FROM ({SELECTED_SEGMENTS_SQL}) GROUP BY selection
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard refresh job and return the KPIs for each selection."""
    segments_path = table_path(data_dir, "labelled_segments")
    return reports.refresh_dashboard(spark, segments_path, new_run_folder(spark))


DASHBOARD_AXIS_RANGES_SQL = """
SELECT min(total_spend) FILTER (isfinite(total_spend)) AS min_spend,
       max(total_spend) FILTER (isfinite(total_spend)) AS max_spend,
       min(recency_days) AS min_recency, max(recency_days) AS max_recency,
       (SELECT max(size) FROM (SELECT count(*) AS size FROM labelled_segments
                               WHERE churn_risk IS NOT NULL GROUP BY churn_risk))
           AS max_churn_count
FROM labelled_segments
"""


def dashboard_axis_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shared axis limits so that charts are comparable across selections."""
    return dashboard.axis_ranges(read_table(spark, data_dir, "labelled_segments"))


CHURN_BREAKDOWN_SQL = f"""
WITH selected AS ({SELECTED_SEGMENTS_SQL}), bars AS (
    SELECT selection,
           unnest((SELECT list_distinct(list(churn_risk)) FROM labelled_segments)) AS churn_risk
    FROM (SELECT DISTINCT selection FROM selected)
)
SELECT selection, churn_risk, count(selected.selection) AS num_customers
FROM bars LEFT JOIN selected USING (selection, churn_risk) GROUP BY 1, 2
"""


def churn_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per selection and churn label, including zero counts."""
    return dashboard.churn_counts(read_table(spark, data_dir, "labelled_segments"))


SPEND_HISTOGRAM_BY_CLUSTER_SQL = """
WITH binned AS (
    SELECT cluster_no, min(total_spend) OVER () AS lo, max(total_spend) OVER () AS hi,
           if(lo = hi, 1, least(floor(40 * (total_spend - lo) / (hi - lo)) + 1, 40))::INT AS bin
    FROM labelled_segments WHERE isfinite(total_spend)
), bars AS (
    SELECT *, unnest(range(1, 41))::INT AS bin
    FROM (SELECT DISTINCT cluster_no, lo, hi FROM binned WHERE cluster_no IS NOT NULL)
)
SELECT cluster_no, bin, lo + (bin - 1) * (hi - lo) / 40 AS bin_low,
       lo + bin * (hi - lo) / 40 AS bin_high, count(binned.bin) AS num_customers
FROM bars LEFT JOIN binned USING (cluster_no, lo, hi, bin) GROUP BY 1, 2, 3, 4
"""


def spend_histogram_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin spend histogram per cluster, using shared bin edges."""
    return dashboard.spend_histogram(read_table(spark, data_dir, "labelled_segments"))


CLUSTER_SCATTER_POINTS_SQL = """
SELECT customer_id, total_spend, recency_days, cluster_no FROM labelled_segments
WHERE cluster_no = 0 AND isfinite(total_spend) AND recency_days IS NOT NULL
"""


def cluster_scatter_points(
    spark: SparkSession, data_dir: str, cluster_no: int | None = 0
) -> DataFrame:
    """Return spend and recency scatter points for ``cluster_no``, or all customers if ``None``."""
    return dashboard.scatter_points(
        read_table(spark, data_dir, "labelled_segments"), cluster_no
    )


VALUE_RISK_POINTS_SQL = """
SELECT customer_id, total_spend, recency_days, cluster_no, total_spend AS clv_estimate,
       if(recency_days > 90, 'High', 'Low') AS churn_risk
FROM dim_customer_clusters WHERE isfinite(total_spend) AND recency_days IS NOT NULL
"""


def value_risk_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster, spend, recency, lifetime value and churn risk of each stored customer."""
    return dashboard.consolidated_points(
        read_table(spark, data_dir, "dim_customer_clusters")
    )
