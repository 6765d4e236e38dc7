"""Queries on lifetime value, churn risk and activity, by group and over time."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import churn, history, sketches, summaries, value
from tillscope.plans.reports import export_rfm_segments
from tillscope.queries.features import (
    CUSTOMER_FEATURES_SQL,
    MONTHLY_FEATURE_SNAPSHOTS_SQL,
)
from tillscope.queries.reports import SUMMARY_FIGURES_SQL
from tillscope.sources.catalog import read_table
from tillscope.workspace import new_run_folder


def _read_lines_and_clusters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, data_dir, "invoice_lines")
    return lines, read_table(spark, data_dir, "dim_customer_clusters")


CHURN_RISK_LABELS_SQL = f"""
SELECT customer_id, total_spend AS clv_estimate, recency_days,
       if(recency_days > 90, 'High', 'Low') AS churn_risk
FROM ({CUSTOMER_FEATURES_SQL})
"""


def churn_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's historical lifetime value and rule-based churn label."""
    return value.compute_value_and_risk(read_table(spark, data_dir, "invoice_lines"))


CLUSTERED_VALUES_SQL = f"""
SELECT labels.*, coalesce(cluster_no::VARCHAR, 'unassigned') AS cluster_label
FROM ({CHURN_RISK_LABELS_SQL}) labels LEFT JOIN dim_customer_clusters USING (customer_id)
"""

VALUE_AT_RISK_BY_CLUSTER_SQL = f"""
SELECT cluster_label, count(*) AS num_customers, sum(clv_estimate) AS total_value,
       count(*) FILTER (churn_risk = 'High') AS num_high,
       coalesce(sum(clv_estimate) FILTER (churn_risk = 'High'), 0) AS value_at_risk,
       value_at_risk / nullif(total_value, 0) AS share_at_risk
FROM ({CLUSTERED_VALUES_SQL}) GROUP BY cluster_label
"""


def value_at_risk_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lifetime value of high-risk customers and its share of each stored cluster."""
    return value.value_at_risk(*_read_lines_and_clusters(spark, data_dir))


TOP_CUSTOMERS_AT_RISK_SQL = f"""
SELECT cluster_label,
       row_number() OVER (PARTITION BY cluster_label ORDER BY clv_estimate DESC, customer_id)::INT
           AS value_rank,
       customer_id, clv_estimate, recency_days
FROM ({CLUSTERED_VALUES_SQL}) WHERE recency_days > 90 QUALIFY value_rank <= 100
"""


def top_customers_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 high-risk customers by lifetime value in each stored cluster."""
    return value.build_win_back_list(*_read_lines_and_clusters(spark, data_dir))


LIFETIME_VALUE_DECILES_SQL = f"""
WITH ranked AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY total_spend DESC, customer_id) - 1)
              // count(*) OVER () + 1 AS decile
    FROM ({CUSTOMER_FEATURES_SQL})
)
SELECT decile::INT AS decile, count(*) AS num_customers, min(total_spend) AS min_value,
       max(total_spend) AS max_value, sum(total_spend) AS total_value,
       total_value / nullif(sum(sum(total_spend)) OVER (), 0) AS value_share,
       count(*) FILTER (recency_days > 90) AS num_high
FROM ranked GROUP BY decile
"""


def lifetime_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lifetime value and churn risk by customer value decile."""
    return value.compute_value_deciles(read_table(spark, data_dir, "invoice_lines"))


COUNTRY_CUSTOMER_SUMMARY_SQL = f"""
WITH homes AS (
    SELECT customer_id, lower(trim(country, ' ')) AS home FROM invoice_lines WHERE home <> ''
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY invoice_date DESC NULLS LAST, home) = 1
)
SELECT coalesce(home, 'unknown') AS country, {SUMMARY_FIGURES_SQL}
FROM ({CUSTOMER_FEATURES_SQL}) LEFT JOIN homes USING (customer_id) GROUP BY 1
"""


def country_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise spend, orders, recency and churn risk by customers' latest purchase country."""
    return summaries.summarise_countries(read_table(spark, data_dir, "invoice_lines"))


CHURN_TREND_BY_MONTH_SQL = f"""
WITH flagged AS (
    SELECT month, recency_days > 90 AS is_high,
           lag(recency_days > 90, 1, false) OVER (PARTITION BY customer_id ORDER BY month)
               AS was_high
    FROM ({MONTHLY_FEATURE_SNAPSHOTS_SQL})
)
SELECT month, count(*) AS num_customers, count(*) FILTER (is_high) AS num_high,
       count(*) FILTER (is_high AND NOT was_high) AS newly_high,
       count(*) FILTER (was_high AND NOT is_high) AS won_back
FROM flagged GROUP BY month
"""


def churn_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-risk, newly lapsed and reactivated customers at each month end."""
    return history.compute_churn_trend(read_table(spark, data_dir, "invoice_lines"))


CLUSTERED_LINES_SQL = """
SELECT invoice_lines.*, coalesce(cluster_no::VARCHAR, 'unassigned') AS cluster_label
FROM invoice_lines LEFT JOIN dim_customer_clusters USING (customer_id)
WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
"""

CLUSTER_SPEND_BY_MONTH_SQL = f"""
WITH totals AS (
    SELECT date_trunc('month', invoice_date)::DATE AS month, cluster_label,
           count(DISTINCT customer_id) AS num_customers,
           count(DISTINCT (customer_id, invoice_no)) FILTER (invoice_no IS NOT NULL) AS num_orders,
           coalesce(sum(quantity * unit_price), 0) AS spend
    FROM ({CLUSTERED_LINES_SQL}) GROUP BY 1, 2
)
SELECT * EXCLUDE (spend), spend::DOUBLE AS total_spend,
       total_spend / nullif(num_orders, 0) AS avg_order_value,
       total_spend / nullif(sum(spend) OVER (PARTITION BY month), 0) AS spend_share
FROM totals
"""


def cluster_spend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers, orders and spend by stored cluster and month."""
    return history.compute_monthly_cluster_spend(
        *_read_lines_and_clusters(spark, data_dir)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day and over a trailing 90-day window."""
    return sketches.estimate_active_customers(
        read_table(spark, data_dir, "invoice_lines")
    )


COHORT_RETENTION_SQL = """
WITH aged AS (
    SELECT customer_id, invoice_date,
           date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
), counted AS (
    SELECT cohort, date_diff('month', cohort, invoice_date)::INT AS months_since,
           count(DISTINCT customer_id) AS num_buyers
    FROM aged GROUP BY 1, 2
)
SELECT *, num_buyers / first(num_buyers) OVER (PARTITION BY cohort ORDER BY months_since) AS share
FROM counted
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly retention rate of each cohort, defined by month of first purchase."""
    return history.compute_cohort_activity(read_table(spark, data_dir, "invoice_lines"))


PURCHASE_GAPS_BY_CLUSTER_SQL = f"""
WITH gaps AS (
    SELECT cluster_label, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer_id, cluster_label, invoice_date::DATE AS day
          FROM ({CLUSTERED_LINES_SQL}))
)
SELECT cluster_label, count(*) AS num_gaps, avg((gap > 90)::INT) AS share_over_limit,
       median(gap) AS median_days, quantile_cont(gap, 0.9) AS p90_days
FROM gaps WHERE gap IS NOT NULL GROUP BY cluster_label
"""


def purchase_gaps_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored cluster's purchase intervals with the 90-day churn threshold."""
    return churn.purchase_intervals(*_read_lines_and_clusters(spark, data_dir))


CLUSTER_TOP_PRODUCTS_SQL = f"""
WITH products AS (
    SELECT cluster_label, stock_code, coalesce(sum(quantity * unit_price), 0) AS spend,
           count(DISTINCT customer_id) AS num_buyers
    FROM invoice_lines JOIN ({CLUSTERED_VALUES_SQL}) USING (customer_id)
    WHERE stock_code IS NOT NULL GROUP BY 1, 2
)
SELECT cluster_label,
       row_number() OVER (PARTITION BY cluster_label ORDER BY spend DESC, stock_code)::INT
           AS spend_rank,
       stock_code, spend::DOUBLE AS total_spend, num_buyers
FROM products QUALIFY spend_rank <= 10
"""


def cluster_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by spend in each stored cluster."""
    return summaries.get_top_products(*_read_lines_and_clusters(spark, data_dir))


RFM_SEGMENTS_JOB_SQL = f"""
SELECT *, r_score::VARCHAR || f_score || m_score AS segment FROM (
    SELECT customer_id, recency_days, num_orders, total_spend,
           if(recency_days IS NULL, NULL, 5 * (rank() OVER (ORDER BY -recency_days NULLS LAST) - 1)
              // count(recency_days) OVER () + 1)::INT AS r_score,
           (5 * (rank() OVER (ORDER BY num_orders) - 1) // count(*) OVER () + 1)::INT AS f_score,
           (5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () + 1)::INT AS m_score
    FROM ({CUSTOMER_FEATURES_SQL})
)
"""


def rfm_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the RFM export job and return each customer's recency, frequency and monetary scores."""
    return export_rfm_segments(
        read_table(spark, data_dir, "invoice_lines"), new_run_folder(spark)
    )
