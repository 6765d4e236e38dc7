"""Queries that fit, apply and evaluate customer clustering models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import segmentation
from tillscope.operators.cluster_quality import cluster_quality
from tillscope.operators.features import (
    build_country_features,
    customer_features,
    build_features_with_tenure,
)
from tillscope.operators.scaling import complete_rows, standardize, z_score_names
from tillscope.operators.stored_centres import StoredCentres
from tillscope.operators.summaries import summarise_clusters
from tillscope.operators.updates import with_key_exists_flag
from tillscope.plans.resumable import ResumableRun
from tillscope.plans.segmentation import (
    run_full_segmentation,
    segment_on_all_columns,
    run_segmentation_upsert,
)
from tillscope.queries.features import CUSTOMER_FEATURES_SQL
from tillscope.queries.reports import SUMMARY_FIGURES_SQL
from tillscope.sources.catalog import read_table, table_path, create_working_copy
from tillscope.sources.csv_files import write_csv
from tillscope.sources.models import load_segment_model, save_segment_model
from tillscope.sources.tables import ParquetTable
from tillscope.workspace import materialize, new_run_folder


def segmentation_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full segmentation job on the raw exports and return the published clusters table."""
    output = new_run_folder(spark)
    features = ParquetTable(spark, f"{output}/dim_customer_features")
    clusters = ParquetTable(spark, f"{output}/dim_customer_clusters")
    run_full_segmentation(
        spark, table_path(data_dir, "invoice_files"), output, features, clusters
    )
    return clusters.read()


def segmentation_upsert_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the features file, upsert into a copy of the clusters table and flag those rows."""
    target_table = create_working_copy(spark, data_dir, "dim_customer_clusters")
    features_path = table_path(data_dir, "prior_features")
    segments = run_segmentation_upsert(
        spark, features_path, new_run_folder(spark), target_table
    )
    return with_key_exists_flag(
        target_table.read(), segments, "customer_id", "refreshed"
    )


def segmentation_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after its first stage, resume it and return the resulting segments."""
    lines_path = table_path(data_dir, "invoice_lines")
    output = new_run_folder(spark)
    ResumableRun(spark, lines_path, output).run(stop_after="features")
    resumed_run = ResumableRun(spark, lines_path, output)
    resumed_run.run()
    return resumed_run.segments.read()


def segmentation_on_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers from a features file that includes tenure as a fifth measure."""
    output = new_run_folder(spark)
    features = build_features_with_tenure(read_table(spark, data_dir, "invoice_lines"))
    write_csv(features, f"{output}/features")
    return segment_on_all_columns(spark, f"{output}/features", output)


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means centres, cluster sizes and error for k from 2 to 9."""
    return segmentation.KMeansSweep(
        read_table(spark, data_dir, "prior_features")
    ).centres()


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to ``chosen_k`` clusters, selecting k with the elbow method."""
    features = read_table(spark, data_dir, "prior_features")
    sweep = segmentation.KMeansSweep(features)
    k = sweep.best_count()
    segments = segmentation.with_clusters(complete_rows(features), sweep.model(k))
    return segments.withColumn("chosen_k", F.lit(k))


def fit_segment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a four-cluster model, then return its cluster assignments."""
    features = read_table(spark, data_dir, "prior_features")
    model_path = new_run_folder(spark)
    save_segment_model(spark, segmentation.fit_segments(features), model_path)
    assignments = load_segment_model(spark, model_path).assign(complete_rows(features))
    return assignments.select("customer_id", "cluster_no", "squared_distance")


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cluster under three random seeds and whether all three agree."""
    return segmentation.compare_seeds(
        read_table(spark, data_dir, "prior_features"), (42, 43, 44)
    )


def segments_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features and clusters per country, using only that country's invoice lines."""
    features = build_country_features(read_table(spark, data_dir, "invoice_lines"))
    return segmentation.with_market_clusters(features, ["country"])


# Standardise "customers" into the z-score list "z", using the mean and stddev of "basis".
SCALED_CUSTOMERS_SQL = """
scaling AS (
    SELECT [avg(total_spend), avg(num_orders), avg(avg_order_value), avg(recency_days)] AS means,
           [stddev_pop(total_spend), stddev_pop(num_orders), stddev_pop(avg_order_value),
            stddev_pop(recency_days)] AS deviations
    FROM basis WHERE isfinite(total_spend + num_orders + avg_order_value + recency_days)
), scaled AS (
    SELECT *, list_transform([total_spend, num_orders, avg_order_value, recency_days],
               lambda x, i: if(deviations[i] = 0, 0, (x - means[i]) / deviations[i])) AS z
    FROM (SELECT *, (SELECT means FROM scaling) AS means,
                 (SELECT deviations FROM scaling) AS deviations FROM customers)
    WHERE isfinite(total_spend + num_orders + avg_order_value + recency_days)
)
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH customers AS (FROM prior_features), basis AS (FROM customers), {SCALED_CUSTOMERS_SQL}
SELECT customer_id, z[1] AS z_total_spend, z[2] AS z_num_orders, z[3] AS z_avg_order_value,
       z[4] AS z_recency_days
FROM scaled
"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four measures as z-scores."""
    features = read_table(spark, data_dir, "prior_features")
    return standardize(features).select("customer_id", *z_score_names())


NEAREST_STANDARD_CENTRE_SQL = f"""
WITH basis AS (FROM customers), {SCALED_CUSTOMERS_SQL}, measured AS (
    SELECT *, list_transform(
               [[-1, -1, 0, 2], [-0.5, -0.5, -1, 0], [0, -0.5, 1, 0], [1, 1, 0, -0.5]],
               lambda c: list_sum(list_transform(z, lambda x, i: pow(x - c[i], 2)))) AS distances
    FROM scaled
)
SELECT customer_id, total_spend, num_orders, avg_order_value, recency_days,
       (list_position(distances, list_min(distances)) - 1)::INT AS cluster_no,
       list_min(distances) AS squared_distance
FROM measured
"""

ASSIGN_TO_GIVEN_CENTRES_SQL = f"""
WITH customers AS (FROM prior_features) SELECT * FROM ({NEAREST_STANDARD_CENTRE_SQL})
"""


def assign_to_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the nearest of the four standard centres."""
    features = complete_rows(read_table(spark, data_dir, "prior_features"))
    return segmentation.build_model_from_centres(features).assign(features)


def refine_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means from the standard centres and return the final centres and iteration count."""
    features = read_table(spark, data_dir, "prior_features")
    model, iterations = segmentation.refine_model(
        segmentation.build_model_from_centres(features), features
    )
    return segmentation.describe_centres(model, features).withColumn(
        "rounds", F.lit(iterations)
    )


LINES_TO_CLUSTER_SUMMARY_SQL = f"""
WITH customers AS ({CUSTOMER_FEATURES_SQL})
SELECT cluster_no, {SUMMARY_FIGURES_SQL} FROM ({NEAREST_STANDARD_CENTRE_SQL}) GROUP BY cluster_no
"""


def lines_to_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from invoice lines, assign to the standard centres and summarise clusters."""
    features = materialize(
        customer_features(read_table(spark, data_dir, "invoice_lines"))
    )
    return summarise_clusters(
        segmentation.build_model_from_centres(features).assign(features)
    )


# Assign each row of "arrivals" to the stored cluster with the nearest centroid.
NEAREST_STORED_CLUSTER_SQL = f"""
WITH basis AS (FROM dim_customer_clusters WHERE cluster_no IS NOT NULL),
customers AS (FROM basis UNION ALL BY NAME FROM arrivals), {SCALED_CUSTOMERS_SQL}, centres AS (
    SELECT cluster_no, [avg(z[1]), avg(z[2]), avg(z[3]), avg(z[4])] AS place
    FROM scaled WHERE cluster_no IS NOT NULL GROUP BY cluster_no
), nearest AS (
    SELECT customer_id, centre.cluster_no,
           list_sum(list_transform(z, lambda x, i: pow(x - centre.place[i], 2))) AS squared_distance
    FROM (SELECT *, unnest((SELECT list(centres) FROM centres)) AS centre
          FROM scaled WHERE cluster_no IS NULL)
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY squared_distance, centre.cluster_no) = 1
)
SELECT * FROM arrivals LEFT JOIN nearest USING (customer_id)
"""

ASSIGN_TO_STORED_CLUSTERS_SQL = f"""
WITH arrivals AS ({CUSTOMER_FEATURES_SQL})
SELECT customer_id, before.cluster_no AS stored_cluster_no, placed.cluster_no, squared_distance
FROM ({NEAREST_STORED_CLUSTER_SQL}) placed
LEFT JOIN dim_customer_clusters before USING (customer_id)
"""


def assign_to_stored_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign current customers to the existing clusters and include their previous assignments."""
    clusters = read_table(spark, data_dir, "dim_customer_clusters")
    features = customer_features(read_table(spark, data_dir, "invoice_lines"))
    stored_labels = clusters.select(
        "customer_id", F.col("cluster_no").alias("stored_cluster_no")
    )
    return (
        StoredCentres.from_labels(clusters)
        .assign(features)
        .join(stored_labels, "customer_id", "left")
        .select("customer_id", "stored_cluster_no", "cluster_no", "squared_distance")
    )


def stored_cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error, misassigned customer count and silhouette score per stored cluster."""
    return cluster_quality(read_table(spark, data_dir, "dim_customer_clusters"))
