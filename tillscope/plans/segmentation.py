"""Jobs that fit the customer segments and publish them."""

import logging
import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators.conversion import cast_to_numeric, cast_columns
from tillscope.operators.scaling import complete_rows, is_complete
from tillscope.operators.segmentation import Clustering, with_clusters
from tillscope.parallel import run_concurrently
from tillscope.plans.ingest import FeaturesRunResult, build_features
from tillscope.schema import (
    CLUSTERS_SCHEMA,
    CSV_NAMES,
    FEATURES_SCHEMA,
    require_columns,
)
from tillscope.sources.csv_files import write_csv
from tillscope.sources.inputs import (
    Location,
    read_header_names,
    read_customers,
    read_rows,
)
from tillscope.sources.models import load_segment_model, save_segment_model
from tillscope.sources.tables import Table
from tillscope.workspace import materialize

log = logging.getLogger(__name__)

SEGMENTS_CSV = "customer_segments"


def run_full_segmentation(
    spark: SparkSession,
    exports_path: str,
    output: str,
    features_table: Table,
    clusters_table: Table,
    config: Clustering = Clustering(),
) -> FeaturesRunResult:
    """Build features and clusters from raw exports, write them as CSV and refresh both tables.

    This is the main job. It writes the outputs of :func:`build_features` and
    :func:`segment_customers` under ``output``. A failure in any stage is raised, and each table is
    replaced atomically.
    """
    result = build_features(spark, exports_path, output)
    _, segments = run_concurrently(
        lambda: features_table.replace(result.features),
        lambda: segment_customers(result.features, output, config),
    )
    clusters_table.create(CLUSTERS_SCHEMA, key="customer_id")
    clusters_table.replace(segments)
    log.info("refreshed %s and %s", features_table, clusters_table)
    return result


def run_segmentation_upsert(
    spark: SparkSession,
    features_source: Location,
    output: str,
    clusters_table: Table,
    config: Clustering = Clustering(),
) -> DataFrame:
    """Cluster a features file, upsert the segments into the clusters table and return them.

    Customers with a missing measure are written to ``<output>/set_aside``, and their existing table
    rows are left unchanged. The job is idempotent.
    """
    measures = config.measures
    customers = cast_to_numeric(read_customers(spark, features_source), measures)
    customers = materialize(
        customers.select(*dict.fromkeys([*FEATURES_SCHEMA, *measures]))
    )
    _, segments = run_concurrently(
        lambda: write_csv(
            customers.filter(~is_complete(measures)), f"{output}/set_aside"
        ),
        lambda: segment_customers(complete_rows(customers, measures), output, config),
    )
    clusters_table.create(CLUSTERS_SCHEMA, key="customer_id")
    clusters_table.upsert(segments, "customer_id")
    log.info("upserted the segments into %s", clusters_table)
    return segments


def segment_on_all_columns(
    spark: SparkSession,
    features_path: str,
    output: str,
    config: Clustering = Clustering(),
) -> DataFrame:
    """Cluster a features file on every column except the customer id and return the segments.

    Writes the same outputs as :func:`segment_customers`, keeping the file's original column names.
    Clusters are numbered by spend if the file has it, otherwise by its first measure.
    """
    df = require_columns(read_rows(spark, features_path), ["customer_id"])
    names = [re.sub(r"\W", "_", name) for name in df.columns]
    measures = sorted(set(names) - {"customer_id"}, key=["total_spend", *names].index)
    if not measures or "cluster_no" in measures:
        raise ValueError(
            f"{features_path} needs measures beside the customer id, and no cluster yet"
        )
    customers = materialize(
        cast_to_numeric(cast_columns(df.toDF(*names), FEATURES_SCHEMA), measures)
    )
    headers = dict(zip(names, read_header_names(spark, features_path)))
    custom_headers = {
        name: header for name, header in headers.items() if name not in CSV_NAMES
    }
    return segment_customers(
        customers, output, replace(config, measures=measures), custom_headers
    )


def segment_customers(
    features: DataFrame,
    output: str,
    config: Clustering = Clustering(),
    headers: dict[str, str] | None = None,
) -> DataFrame:
    """Fit the clustering model and assign customers to clusters.

    Writes ``segment_model`` and the ``elbow`` and ``customer_segments`` CSVs under ``output``.
    ``headers`` renames columns in ``customer_segments``. The model is reused from the sweep over k,
    so it needs no extra scan.
    """
    sweep = config.sweep(features)
    model = sweep.model(config.k)
    segments = with_clusters(features, model)
    elbow = sweep.elbow().filter(F.col("k") < config.max_k)
    renamed = segments.withColumnsRenamed(headers or {})
    run_concurrently(
        lambda: write_csv(elbow, f"{output}/elbow", sort_by="k"),
        lambda: write_csv(renamed, f"{output}/{SEGMENTS_CSV}", sort_by="customer_id"),
    )
    save_segment_model(features.sparkSession, model, f"{output}/segment_model")
    log.info("wrote %d clusters to %s", len(model.centres), output)
    return segments


def label_customers(
    spark: SparkSession, features_source: Location, model_path: str, output: str
) -> None:
    """Write ``<output>/customer_segments`` with a saved model, without fitting anything."""
    segments = with_clusters(
        read_customers(spark, features_source), load_segment_model(spark, model_path)
    )
    # Materialize before writing, because the output may overwrite the input file.
    write_csv(materialize(segments), f"{output}/{SEGMENTS_CSV}", sort_by="customer_id")
