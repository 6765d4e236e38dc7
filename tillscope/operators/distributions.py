"""Data for histograms, box plots and scatter plots, independent of the front end."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.numbers import bin_number, is_finite
from tillscope.operators.quantiles import QUARTILES, exact_quantiles
from tillscope.operators.ranking import top_per_group
from tillscope.operators.reshape import drop_null_group_keys, unpivot_measures
from tillscope.workspace import build_lookup_table

HISTOGRAM_BINS = 50
DASHBOARD_BINS = 40
WHISKER_IQR_MULTIPLIER = 1.5


def compute_histogram(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Count values in equal-width bins per group and measure, with 0 for empty bins.

    Each measure's bin edges span the whole table, so that groups are comparable.
    """
    values = unpivot_measures(df, measures, keep=by)
    bounds = values.groupBy("measure").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin")
    group_keys = [*by, "measure", "low", "high"]
    counts = (
        drop_null_group_keys(values, by)
        .join(F.broadcast(bounds), "measure")  # Safe to broadcast: one row per measure.
        .groupBy(*group_keys, bin_number("value", low, high, bins).alias("bin"))
        .count()
        .groupBy(*group_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )
    return counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        *by,
        "measure",
        "bin",
        (low + (bin_no - 1) * (high - low) / bins).alias("bin_low"),
        (low + bin_no * (high - low) / bins).alias("bin_high"),
        F.coalesce(F.col("counts")[bin_no], F.lit(0)).alias("num_customers"),
    )


def box_stats(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str],
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per group and measure.

    Whiskers end at the outermost values within 1.5 interquartile ranges of the box. Pass
    precomputed ``quartiles`` to avoid recomputing them.
    """
    inlier_value = F.when(~_is_outlier(), F.col("value"))
    return (
        _get_values_with_fences(df, measures, by, quartiles)
        .groupBy(*by, "measure", "num_values", *QUARTILES)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.count_if(_is_outlier()).alias("num_outliers"),
        )
    )


def find_outliers(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str],
    id_col: str = "customer_id",
) -> DataFrame:
    """Return values outside their group's IQR fences, with the side and the fence exceeded."""
    is_low = F.col("value") < F.col("low_fence")
    return (
        _get_values_with_fences(df, measures, by, keep=[id_col])
        .filter(_is_outlier())
        .select(
            id_col,
            "measure",
            *by,
            F.col("value").alias("measure_value"),
            F.when(is_low, "low").otherwise("high").alias("side"),
            F.when(is_low, F.col("low_fence"))
            .otherwise(F.col("high_fence"))
            .alias("fence"),
        )
    )


def filter_plottable(segments: DataFrame) -> DataFrame:
    """Keep rows with finite spend and non-null recency, as the scatter plot requires."""
    return segments.filter(is_finite("total_spend") & F.col("recency_days").isNotNull())


def build_scatter_grid(segments: DataFrame, bins: int = DASHBOARD_BINS) -> DataFrame:
    """Bin spend and recency into a 2D grid, with counts and means per cluster and cell."""
    points = drop_null_group_keys(filter_plottable(segments), ["cluster_no"])

    def assign_bin(measure: str) -> Column:
        low, high = (
            points.select(agg_fn(measure).cast("double")).scalar()
            for agg_fn in (F.min, F.max)
        )
        return bin_number(measure, low, high, bins)

    return (
        points.withColumns(
            {
                "spend_bin": assign_bin("total_spend"),
                "recency_bin": assign_bin("recency_days"),
            }
        )
        .groupBy("cluster_no", "spend_bin", "recency_bin")
        .agg(
            F.count("*").alias("num_customers"),
            F.avg("total_spend").alias("mean_spend"),
            F.avg("recency_days").alias("mean_recency"),
        )
    )


def sample_per_cluster(
    segments: DataFrame, sample_size: int = 500, seed: int = 42
) -> DataFrame:
    """Sample up to ``sample_size`` plottable customers from each cluster.

    ``weight`` is the number of customers each sampled row represents. Customers are selected by a
    hash of their id, so the sample is uniform and deterministic.
    """
    points = drop_null_group_keys(filter_plottable(segments), ["cluster_no"]).select(
        "customer_id", "cluster_no", "total_spend", "recency_days"
    )
    hash_order = [F.xxhash64("customer_id", F.lit(seed)), "customer_id"]
    sampled = top_per_group(
        points, ["cluster_no"], hash_order, sample_size, rank="draw"
    )
    weight = F.col("count") / F.least("count", F.lit(sample_size))
    return sampled.join(points.groupBy("cluster_no").count(), "cluster_no").select(
        *points.columns, weight.alias("weight")
    )


def _get_values_with_fences(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str],
    quartiles: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the measures and join each value to its group's quartiles and IQR fences."""
    fence_offset = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fences = (
        exact_quantiles(df, measures, by) if quartiles is None else quartiles
    ).withColumns(
        {
            "low_fence": F.col("q1") - fence_offset,
            "high_fence": F.col("q3") + fence_offset,
        }
    )
    return unpivot_measures(df, measures, by, keep).join(
        build_lookup_table(fences), [*by, "measure"]
    )


def _is_outlier() -> Column:
    return ~F.col("value").between(F.col("low_fence"), F.col("high_fence"))
