"""Jobs that publish summaries and chart data as CSV."""

import logging
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import dashboard
from tillscope.operators.density import compute_histogram_density
from tillscope.operators.distributions import box_stats, compute_histogram
from tillscope.operators.profiling import correlations, describe_numeric, preview
from tillscope.operators.quantiles import exact_quantiles
from tillscope.operators.rfm import compute_rfm_scores
from tillscope.operators.summaries import (
    profile_clusters,
    summarise_clusters,
    summarise_segments,
)
from tillscope.operators.value import with_churn_risk, with_lifetime_value
from tillscope.parallel import run_concurrently
from tillscope.schema import CHARTED_MEASURES, CLUSTERS_SCHEMA, require_columns
from tillscope.sources.csv_files import write_csv, write_report
from tillscope.sources.inputs import Location, read_customers
from tillscope.workspace import cached, materialize_statistics, materialize

log = logging.getLogger(__name__)

CLUSTER_SUMMARY_CSV = "cluster_summary"
SEGMENT_SUMMARY_CSV = "segment_summary"


def load_segments(spark: SparkSession, source: Location) -> DataFrame:
    """Read the segments, adding rule-based churn labels if absent. Raise if the input is missing."""
    return with_churn_risk(
        require_columns(read_customers(spark, source), CLUSTERS_SCHEMA)
    )


def export_summaries(spark: SparkSession, source: Location, output: str) -> None:
    """Write ``cluster_summary`` and ``segment_summary`` under ``output``."""
    segments = load_segments(spark, source)
    by_cluster = summarise_clusters(segments)
    by_segment = summarise_segments(segments)
    run_concurrently(
        lambda: write_csv(
            by_cluster, f"{output}/{CLUSTER_SUMMARY_CSV}", sort_by="cluster_no"
        ),
        lambda: write_csv(
            by_segment, f"{output}/{SEGMENT_SUMMARY_CSV}", sort_by="segment"
        ),
    )
    log.info("wrote the summaries to %s", output)


def export_rfm_segments(lines: DataFrame, output: str) -> DataFrame:
    """Write ``rfm_segments`` and their ``segment_summary`` under ``output``; return the scores."""
    scores = compute_rfm_scores(lines)
    scores_with_clv = with_lifetime_value(scores)
    run_concurrently(
        lambda: write_csv(
            scores_with_clv, f"{output}/rfm_segments", sort_by="customer_id"
        ),
        lambda: write_csv(
            summarise_segments(scores_with_clv),
            f"{output}/{SEGMENT_SUMMARY_CSV}",
            "segment",
        ),
    )
    log.info("wrote the scored customers and their summary to %s", output)
    return scores


def refresh_dashboard(spark: SparkSession, source: Location, output: str) -> DataFrame:
    """Write the dashboard datasets for every filter selection and return the KPIs.

    ``points`` is partitioned by cluster, so a front end reads only the selected partition.
    """
    with cached(load_segments(spark, source)) as segments:
        kpis = materialize(dashboard.compute_kpis(segments))
        _publish(
            output,
            {
                "headlines": lambda: kpis.orderBy("menu_position"),
                "axis_ranges": lambda: dashboard.axis_ranges(segments),
                "spend_histogram": lambda: dashboard.spend_histogram(segments),
                "churn_breakdown": lambda: dashboard.churn_counts(segments),
            },
        )
        write_report(
            dashboard.scatter_points(segments),
            f"{output}/points",
            folders_by=["cluster_no"],
        )
    return kpis


def analyse_clusters(
    spark: SparkSession,
    features_source: Location,
    clusters_source: Location,
    output: str,
) -> DataFrame:
    """Write the clusters table's distributions and correlations; return the cluster profile.

    Also writes row counts and previews for both input tables.
    """
    features = read_customers(spark, features_source)
    with cached(
        require_columns(read_customers(spark, clusters_source), CLUSTERS_SCHEMA)
    ) as clusters:
        quartiles = materialize_statistics(
            exact_quantiles(clusters, CHARTED_MEASURES, ["cluster_no"])
        )
        profile = materialize_statistics(profile_clusters(clusters, quartiles))
        _publish(
            output,
            {
                "row_counts": lambda: _count_rows(features=features, clusters=clusters),
                "features_preview": lambda: preview(features, ["customer_id"]),
                "clusters_preview": lambda: preview(clusters, ["customer_id"]),
                "description": lambda: describe_numeric(clusters),
                "histograms": lambda: compute_histogram(clusters, CHARTED_MEASURES),
                "density_curves": lambda: compute_histogram_density(
                    clusters, CHARTED_MEASURES
                ),
                "box_stats": lambda: box_stats(
                    clusters, CHARTED_MEASURES, ["cluster_no"], quartiles
                ),
                "cluster_profile": lambda: profile.orderBy("cluster_no"),
                "correlations": lambda: correlations(clusters),
            },
        )
    return profile


def _count_rows(**tables: DataFrame) -> DataFrame:
    counts = (
        table.agg(F.lit(name).alias("table_name"), F.count("*").alias("num_rows"))
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def _publish(output: str, reports: Mapping[str, Callable[[], DataFrame]]) -> None:
    """Compute the reports concurrently and write each to ``<output>/<name>``."""
    run_concurrently(
        *(
            lambda name=name: write_report(reports[name](), f"{output}/{name}")
            for name in reports
        )
    )
    log.info("wrote %s to %s", ", ".join(reports), output)
