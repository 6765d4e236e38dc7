"""Queries on the distribution of measures in the stored clusters table."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import density, distributions, profiling, quantiles
from tillscope.plans.reports import analyse_clusters
from tillscope.schema import CHARTED_MEASURES, MEASURES
from tillscope.sources.catalog import read_table, table_path
from tillscope.workspace import new_run_folder


def _clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_customer_clusters")


FINITE_VALUES_SQL = """
SELECT * FROM (
    SELECT customer_id, cluster_no,
           unnest(['customer_id', 'total_spend', 'num_orders', 'avg_order_value', 'recency_days',
                   'cluster_no']) AS measure,
           unnest([customer_id, total_spend, num_orders, avg_order_value, recency_days,
                   cluster_no]::DOUBLE[]) AS value
    FROM dim_customer_clusters
) WHERE isfinite(value)
"""

CHARTED_VALUES_SQL = f"""
SELECT * FROM ({FINITE_VALUES_SQL}) WHERE measure IN ('total_spend', 'recency_days')
"""

CLUSTER_ANALYSIS_REPORT_SQL = """
SELECT cluster_no, avg(spend) AS total_spend_mean, median(spend) AS total_spend_median,
       coalesce(sum(spend), 0) AS total_spend_sum, avg(num_orders) AS num_orders_mean,
       coalesce(sum(num_orders), 0)::BIGINT AS num_orders_sum,
       avg(avg_order_value) FILTER (isfinite(avg_order_value)) AS avg_order_value_mean,
       avg(recency_days) AS recency_days_mean, median(recency_days) AS recency_days_median
FROM (SELECT *, if(isfinite(total_spend), total_spend, NULL) AS spend FROM dim_customer_clusters)
WHERE cluster_no IS NOT NULL GROUP BY cluster_no
"""


def cluster_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job and return the profile of each cluster."""
    features_path = table_path(data_dir, "dim_customer_features")
    clusters_path = table_path(data_dir, "dim_customer_clusters")
    return analyse_clusters(spark, features_path, clusters_path, new_run_folder(spark))


DESCRIBE_CLUSTERS_TABLE_SQL = f"""
SELECT column_name, count(value) AS num_values, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (DESCRIBE dim_customer_clusters) LEFT JOIN ({FINITE_VALUES_SQL}) ON measure = column_name
GROUP BY column_name
"""


def describe_clusters_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's count, mean, standard deviation, min, max and exact quartiles."""
    return profiling.describe_numeric(_clusters(spark, data_dir))


CORRELATION_MATRIX_SQL = f"""
WITH finite AS ({FINITE_VALUES_SQL}), cells AS (
    SELECT column_name AS left_column, unnest(list(column_name) OVER ()) AS right_column
    FROM (DESCRIBE dim_customer_clusters)
), pairs AS (
    SELECT a.measure AS left_column, b.measure AS right_column, a.value AS x, b.value AS y
    FROM finite a JOIN finite b USING (customer_id)
)
SELECT left_column, right_column, count(x) AS num_pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM cells LEFT JOIN pairs USING (left_column, right_column) GROUP BY 1, 2
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise column correlations for the heat map."""
    return profiling.correlations(_clusters(spark, data_dir))


MEASURE_HISTOGRAMS_SQL = f"""
WITH binned AS (
    SELECT measure, min(value) OVER axis AS lo, max(value) OVER axis AS hi,
           if(lo = hi, 1, least(floor(50 * (value - lo) / (hi - lo)) + 1, 50))::INT AS bin
    FROM ({CHARTED_VALUES_SQL}) WINDOW axis AS (PARTITION BY measure)
), bars AS (
    SELECT *, unnest(range(1, 51))::INT AS bin FROM (SELECT DISTINCT measure, lo, hi FROM binned)
)
SELECT measure, bin, lo + (bin - 1) * (hi - lo) / 50 AS bin_low,
       lo + bin * (hi - lo) / 50 AS bin_high, count(binned.bin) AS num_customers
FROM bars LEFT JOIN binned USING (measure, lo, hi, bin) GROUP BY 1, 2, 3, 4
"""


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of customer spend and recency, each with 50 equal-width bins."""
    return distributions.compute_histogram(_clusters(spark, data_dir), CHARTED_MEASURES)


DENSITY_CURVES_SQL = f"""
WITH charted AS ({CHARTED_VALUES_SQL}), grid AS (
    SELECT measure, min(value) AS lo, max(value) AS hi, unnest(range(200))::INT AS point,
           stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM charted GROUP BY measure HAVING lo < hi
), curves AS (
    SELECT measure, point, x, bandwidth,
           sum(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))
               * (hi - lo) / 50) AS height
    FROM (SELECT *, lo + point * (hi - lo) / 199 AS x FROM grid) JOIN charted USING (measure)
    GROUP BY 1, 2, 3, 4
)
SELECT * REPLACE (if(height < 1e-9, 0, height) AS height) FROM curves
"""


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of spend and recency, scaled to overlay their histograms."""
    return density.compute_histogram_density(
        _clusters(spark, data_dir), CHARTED_MEASURES
    )


FENCED_VALUES_SQL = f"""
SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.75) OVER box AS q3,
       q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
       value BETWEEN low_fence AND high_fence AS is_within
FROM ({CHARTED_VALUES_SQL}) WHERE cluster_no IS NOT NULL
WINDOW box AS (PARTITION BY cluster_no, measure)
"""

CLUSTER_BOX_STATS_SQL = f"""
SELECT cluster_no, measure, count(*) AS num_values, q1, median(value) AS median, q3,
       min(value) FILTER (is_within) AS whisker_low, max(value) FILTER (is_within) AS whisker_high,
       count(*) FILTER (NOT is_within) AS num_outliers
FROM ({FENCED_VALUES_SQL}) GROUP BY cluster_no, measure, q1, q3
"""


def cluster_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for spend and recency per cluster."""
    return distributions.box_stats(
        _clusters(spark, data_dir), CHARTED_MEASURES, ["cluster_no"]
    )


CLUSTER_OUTLIERS_SQL = f"""
SELECT customer_id, measure, cluster_no, value AS measure_value,
       if(value < low_fence, 'low', 'high') AS side,
       if(value < low_fence, low_fence, high_fence) AS fence
FROM ({FENCED_VALUES_SQL}) WHERE NOT is_within
"""


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose spend or recency is an outlier within their cluster (1.5 * IQR rule)."""
    return distributions.find_outliers(
        _clusters(spark, data_dir), CHARTED_MEASURES, ["cluster_no"]
    )


SPEND_RECENCY_GRID_SQL = """
WITH points AS (
    SELECT *, total_spend - min(total_spend) OVER () AS x,
           recency_days - min(recency_days) OVER () AS y
    FROM dim_customer_clusters
    WHERE isfinite(total_spend) AND recency_days IS NOT NULL AND cluster_no IS NOT NULL
), spans AS (
    SELECT *, max(x) OVER () AS width, max(y) OVER () AS height FROM points
)
SELECT cluster_no, if(width = 0, 1, least(floor(40 * x / width) + 1, 40))::INT AS spend_bin,
       if(height = 0, 1, least(floor(40 * y / height) + 1, 40))::INT AS recency_bin,
       count(*) AS num_customers, avg(total_spend) AS mean_spend, avg(recency_days) AS mean_recency
FROM spans GROUP BY 1, 2, 3
"""


def spend_recency_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cluster's customers on a 40 by 40 grid of spend and recency bins."""
    return distributions.build_scatter_grid(_clusters(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 500 customers per cluster to plot; keep smaller clusters in full."""
    return distributions.sample_per_cluster(_clusters(spark, data_dir))


def approx_cluster_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of all four measures per cluster in a single scan."""
    return quantiles.approx_quartiles(
        _clusters(spark, data_dir), MEASURES, ["cluster_no"]
    )


def approx_cluster_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate binned spend and recency densities per cluster, accurate enough for plotting."""
    return density.estimate_binned_density(
        _clusters(spark, data_dir), CHARTED_MEASURES, ["cluster_no"]
    )
