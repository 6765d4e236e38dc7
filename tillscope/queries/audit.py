"""Audit queries that reconcile tables against each other and against prior runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import audit
from tillscope.operators.features import customer_features
from tillscope.operators.membership import build_membership_periods
from tillscope.operators.profiling import profile_columns
from tillscope.operators.updates import count_cluster_transitions
from tillscope.queries.features import CUSTOMER_FEATURES_SQL
from tillscope.queries.loads import FEATURES_TABLE_DEDUPE_SQL, UPDATED_CLUSTERS_SQL
from tillscope.sources.catalog import read_table
from tillscope.sources.tables import publish
from tillscope.workspace import new_run_folder

PROFILED_TABLES = (
    "invoice_lines",
    "prior_features",
    "dim_customer_features",
    "dim_customer_clusters",
)


def table_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tables that jobs load: row count and column position, type and filled count."""
    profiles = (
        read_table(spark, data_dir, name)
        .transform(profile_columns)
        .select(F.lit(name).alias("table_name"), "*")
        for name in PROFILED_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)


GUEST_LINES_AUDIT_SQL = """
SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'undated') AS month, count(*) AS num_lines,
       count(*) FILTER (customer_id IS NULL) AS guest_lines,
       count(customer_id) FILTER (quantity IS NULL OR unit_price IS NULL) AS unpriced_lines,
       coalesce(sum(quantity * unit_price) FILTER (customer_id IS NULL), 0)::DOUBLE AS guest_amount,
       coalesce(sum(quantity * unit_price) FILTER (customer_id IS NOT NULL), 0)::DOUBLE
           AS identified_amount
FROM invoice_lines GROUP BY 1
"""


def guest_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly line counts and revenue excluded from the customer features."""
    return audit.revenue_coverage(read_table(spark, data_dir, "invoice_lines"))


DIMENSION_RECONCILIATION_SQL = f"""
SELECT customer_id, coalesce(sum(copies), 0)::BIGINT AS feature_rows,
       count(copies) AS feature_versions,
       CASE WHEN count(c.customer_id) = 0 THEN 'features_only'
            WHEN count(copies) = 0 THEN 'clusters_only'
            WHEN bool_or(
                f.total_spend IS NOT DISTINCT FROM if(isfinite(c.total_spend), c.total_spend, NULL)
                AND f.avg_order_value
                    IS NOT DISTINCT FROM if(isfinite(c.avg_order_value), c.avg_order_value, NULL)
                AND f.num_orders IS NOT DISTINCT FROM c.num_orders
                AND f.recency_days IS NOT DISTINCT FROM c.recency_days) THEN 'match'
            ELSE 'differs' END AS status
FROM ({FEATURES_TABLE_DEDUPE_SQL}) f FULL JOIN dim_customer_clusters c USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY 1
"""


def dimension_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the features and clusters tables to find missing, duplicate and stale customers."""
    return audit.reconcile(
        read_table(spark, data_dir, "dim_customer_features"),
        read_table(spark, data_dir, "dim_customer_clusters"),
    )


FEATURE_DRIFT_SQL = f"""
WITH measured AS (
    SELECT is_prior,
           unnest(['total_spend', 'num_orders', 'avg_order_value', 'recency_days']) AS measure,
           unnest([total_spend, num_orders, avg_order_value, recency_days]) AS value
    FROM (SELECT true AS is_prior, * FROM prior_features
          UNION ALL SELECT false, * FROM ({CUSTOMER_FEATURES_SQL}))
), sides AS (
    SELECT measure, if(is_prior AND isfinite(value), value, NULL) AS was,
           if(is_prior, NULL, value) AS now
    FROM measured
)
SELECT measure, count(was) AS prior_count, avg(was) AS prior_mean, stddev_pop(was) AS prior_stddev,
       count(now) AS current_count, avg(now) AS current_mean, stddev_pop(now) AS current_stddev,
       (current_mean - prior_mean) / nullif(prior_stddev, 0) AS mean_shift
FROM sides GROUP BY measure
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the current features and those of the prior run."""
    current = customer_features(read_table(spark, data_dir, "invoice_lines"))
    return audit.measure_drift(read_table(spark, data_dir, "prior_features"), current)


CLUSTER_MIGRATION_SQL = f"""
WITH moves AS (
    SELECT if(was.customer_id IS NULL, 'absent', coalesce(was.cluster_no::VARCHAR, 'unassigned'))
               AS from_cluster,
           coalesce(now.cluster_no::VARCHAR, 'unassigned') AS to_cluster, count(*) AS num_customers
    FROM ({UPDATED_CLUSTERS_SQL}) now LEFT JOIN dim_customer_clusters was USING (customer_id)
    GROUP BY 1, 2
)
SELECT *, num_customers / sum(num_customers) OVER (PARTITION BY from_cluster) AS share FROM moves
"""


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cluster transitions that applying the pending updates would produce."""
    return count_cluster_transitions(
        read_table(spark, data_dir, "dim_customer_clusters"),
        read_table(spark, data_dir, "cluster_updates"),
    )


RESENT_INVOICE_FILES_SQL = """
SELECT file_id, file_name, min(file_id) OVER copies AS first_file_id,
       count(*) OVER copies AS num_deliveries
FROM invoice_files WHERE octet_length(file_bytes) > 0
WINDOW copies AS (PARTITION BY file_bytes) QUALIFY file_id > first_file_id
"""


def resent_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicates of earlier exports, which cause double counting."""
    return audit.find_duplicate_files(read_table(spark, data_dir, "invoice_files"))


CLUSTER_MEMBERSHIP_HISTORY_SQL = """
WITH versions AS (
    SELECT customer_id, cluster_no FROM dim_customer_clusters
    UNION BY NAME SELECT customer_id, cluster_no, update_id, written_on FROM cluster_updates
), changes AS (
    SELECT * FROM versions
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY update_id NULLS FIRST)
    QUALIFY row_number() OVER in_order = 1
         OR cluster_no IS DISTINCT FROM lag(cluster_no) OVER in_order
)
SELECT customer_id, (row_number() OVER in_order)::INT AS period_no, cluster_no,
       written_on AS valid_from, lead(written_on) OVER in_order AS valid_to,
       lead(customer_id) OVER in_order IS NULL AS is_current
FROM changes WINDOW in_order AS (PARTITION BY customer_id ORDER BY update_id NULLS FIRST)
"""


def cluster_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SCD Type 2 history of each customer's cluster membership."""
    clusters = read_table(spark, data_dir, "dim_customer_clusters")
    periods = build_membership_periods(
        clusters, read_table(spark, data_dir, "cluster_updates")
    )
    return publish(periods, new_run_folder(spark))
