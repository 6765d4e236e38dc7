"""Queries that compute customer features from parsed invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import features, sketches
from tillscope.plans.incremental import IncrementalFeatures
from tillscope.plans.snapshots import backfill_snapshots
from tillscope.sources.catalog import read_table
from tillscope.workspace import new_run_folder

NEW_DELIVERY_DAYS = 30

CUSTOMER_FEATURES_SQL = """
SELECT customer_id,
       coalesce(sum(quantity * unit_price), 0)::DOUBLE AS total_spend,
       count(DISTINCT invoice_no) AS num_orders,
       total_spend / nullif(num_orders, 0) AS avg_order_value,
       (epoch_us(max(max(invoice_date)) OVER ()) - epoch_us(max(invoice_date))) // 86400000000
           AS recency_days
FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total spend, order count, average order value and recency per customer."""
    return features.customer_features(read_table(spark, data_dir, "invoice_lines"))


IDENTIFIED_LINE_AMOUNTS_SQL = """
SELECT customer_id, invoice_no, stock_code, invoice_date, quantity, unit_price,
       (quantity * unit_price)::DECIMAL(38, 4) AS total_amount
FROM invoice_lines WHERE customer_id IS NOT NULL
"""


def identified_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines that have a customer ID, with their exact decimal amounts."""
    return features.filter_identified_lines(
        read_table(spark, data_dir, "invoice_lines")
    ).select(
        "customer_id",
        "invoice_no",
        "stock_code",
        "invoice_date",
        "quantity",
        "unit_price",
        "total_amount",
    )


FEATURES_FROM_ORDER_TABLES_SQL = """
SELECT o_custkey AS customer_id, n_name AS country,
       coalesce(sum(l_quantity * p_retailprice)
                FILTER (isfinite(l_quantity) AND isfinite(p_retailprice)), 0) AS total_spend,
       count(DISTINCT o_orderkey) AS num_orders,
       total_spend / num_orders AS avg_order_value,
       (epoch_us(max(max(o_orderdate)) OVER ()) - epoch_us(max(o_orderdate))) // 86400000000
           AS recency_days
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN part ON l_partkey = p_partkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
GROUP BY o_custkey, n_name
"""


def features_from_order_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer features, including country, from the normalised order tables."""
    names = ("lineitem", "orders", "part", "customer", "nation")
    return features.build_order_table_features(
        *(read_table(spark, data_dir, name) for name in names)
    )


def approx_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer features with approximate distinct order counts."""
    return sketches.build_approx_features(read_table(spark, data_dir, "invoice_lines"))


INCREMENTAL_FEATURES_MERGE_SQL = f"""
WITH marked AS (
    SELECT customer_id, max(delivered_on) OVER () - delivered_on < 30 AS is_new FROM invoice_lines
), changes AS (
    SELECT customer_id,
           CASE WHEN bool_and(is_new) THEN 'new' WHEN bool_or(is_new) THEN 'updated'
                ELSE 'untouched' END AS change
    FROM marked GROUP BY customer_id
)
SELECT * FROM ({CUSTOMER_FEATURES_SQL}) JOIN changes USING (customer_id)
"""


def incremental_features_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last 30 days of deliveries into the saved history and return the features."""
    lines = read_table(spark, data_dir, "invoice_lines")
    (history_end,) = lines.select(
        F.date_sub(F.max("delivered_on"), NEW_DELIVERY_DAYS)
    ).first()
    is_new = F.col("delivered_on") > F.lit(history_end)
    store = IncrementalFeatures(spark, new_run_folder(spark))
    store.merge(lines.filter(~is_new), batch=f"through {history_end}")
    store.merge(lines.filter(is_new), batch=f"after {history_end}")
    return store.read()


MONTHLY_FEATURE_SNAPSHOTS_SQL = """
WITH dated AS (
    SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
), months AS (
    SELECT date_trunc('month', invoice_date)::DATE AS month, max(invoice_date) AS clock
    FROM dated GROUP BY 1
)
SELECT month, customer_id,
       coalesce(sum(quantity * unit_price), 0)::DOUBLE AS total_spend,
       count(DISTINCT invoice_no) AS num_orders,
       total_spend / nullif(num_orders, 0) AS avg_order_value,
       (epoch_us(clock) - epoch_us(max(invoice_date))) // 86400000000 AS recency_days
FROM months JOIN dated ON invoice_date <= clock GROUP BY month, clock, customer_id
"""


def monthly_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the month-end feature snapshots for every customer."""
    return backfill_snapshots(
        read_table(spark, data_dir, "invoice_lines"), new_run_folder(spark)
    )
