"""Data quality checks for revenue coverage, duplicates, reconciliation and drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.numbers import (
    mean,
    population_deviation,
    safe_divide,
    sum_or_zero,
)
from tillscope.functions.times import truncate_to_month
from tillscope.operators.conversion import nullify_non_finite
from tillscope.operators.features import with_line_amount
from tillscope.operators.reshape import (
    cast_to_finite_doubles,
    drop_null_group_keys,
    aggregate_per_column,
)
from tillscope.schema import FEATURES_SCHEMA, MEASURES
from tillscope.workspace import materialize


def revenue_coverage(lines: DataFrame) -> DataFrame:
    """Return monthly line counts and revenue included in and excluded from customer features."""
    is_guest = F.col("customer_id").isNull()
    amount = F.col("total_amount")
    return (
        with_line_amount(lines)
        .groupBy(truncate_to_month("invoice_date").alias("month"))
        .agg(
            F.count("*").alias("num_lines"),
            F.count_if(is_guest).alias("guest_lines"),
            F.count_if(~is_guest & amount.isNull()).alias("unpriced_lines"),
            sum_or_zero(F.when(is_guest, amount)).cast("double").alias("guest_amount"),
            sum_or_zero(F.when(~is_guest, amount))
            .cast("double")
            .alias("identified_amount"),
        )
        .withColumn(
            "month", F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("undated"))
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return non-empty files whose content duplicates an earlier file, given as ``first_file_id``.

    Ingestion loads duplicates too, so their spend is double-counted until they are withdrawn.
    """
    digests = materialize(
        files.filter(F.length("file_bytes") > 0).select(
            "file_id", "file_name", F.sha2("file_bytes", 256).alias("digest")
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.count("*").alias("num_deliveries"),
        )
        .filter(F.col("num_deliveries") > 1)
    )
    return (
        digests.join(materialize(originals), "digest")
        .filter(F.col("file_id") > F.col("first_file_id"))
        .drop("digest")
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return distinct rows with their count in ``copies``, treating NaN and infinities as null."""
    return nullify_non_finite(df).groupBy(*df.columns).agg(F.count("*").alias("copies"))


def reconcile(features: DataFrame, clusters: DataFrame) -> DataFrame:
    """Count each customer's rows and versions in ``features`` and compare them with ``clusters``.

    ``status`` is 'features_only', 'clusters_only', 'match' if any version has the same measures,
    or 'differs'. The tables are unioned and grouped rather than joined, so heavily duplicated
    customers are partially aggregated before the shuffle.
    """
    loaded_df = features.select(*FEATURES_SCHEMA, F.lit(False).alias("clustered"))
    combined_df = loaded_df.unionByName(
        clusters.select(*FEATURES_SCHEMA, F.lit(True).alias("clustered"))
    )
    versions = (
        drop_null_group_keys(nullify_non_finite(combined_df), ["customer_id"])
        .groupBy(*FEATURES_SCHEMA)
        .agg(
            F.count_if(~F.col("clustered")).alias("rows"),
            F.bool_or("clustered").alias("clustered"),
        )
    )
    in_features = F.col("rows") > 0
    status = (
        F.when(~F.bool_or("clustered"), "features_only")
        .when(~F.bool_or(in_features), "clusters_only")
        .when(F.bool_or(in_features & F.col("clustered")), "match")
        .otherwise("differs")
    )
    return versions.groupBy("customer_id").agg(
        F.sum("rows").alias("feature_rows"),
        F.count_if(in_features).alias("feature_versions"),
        status.alias("status"),
    )


def measure_drift(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Compare each measure's count, mean and standard deviation between two feature sets.

    ``mean_shift`` is the change in the mean, in prior standard deviations. A large shift means
    that the scaler and the clusters should be refitted.
    """

    def compute_stats(features: DataFrame, prefix: str) -> DataFrame:
        def build_aggregates(name: str) -> dict[str, Column]:
            return {
                f"{prefix}_count": F.count(name),
                f"{prefix}_mean": mean(name),
                f"{prefix}_stddev": population_deviation(name),
            }

        return aggregate_per_column(
            cast_to_finite_doubles(features, MEASURES),
            MEASURES,
            "measure",
            build_aggregates,
        )

    stats_df = compute_stats(prior, "prior").join(
        compute_stats(current, "current"), "measure"
    )
    shift = safe_divide(F.col("current_mean") - F.col("prior_mean"), "prior_stddev")
    return stats_df.withColumn("mean_shift", shift)
