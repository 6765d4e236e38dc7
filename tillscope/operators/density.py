"""Gaussian kernel density estimation (KDE) with Scott's bandwidth: sample stddev * n^(-1/5)."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.distributions import HISTOGRAM_BINS
from tillscope.operators.reshape import unpivot_measures
from tillscope.workspace import build_lookup_table, materialize_statistics

CURVE_POINTS = 200
MIN_DENSITY = 1e-9

# Kernel cutoffs in bandwidths. A kernel is below 1e-42 of its peak at 14, and below 1e-17 at 9.
_EXACT_KERNEL_RADIUS = 14
_KERNEL_CUTOFF_BANDWIDTHS = 9
_BINS_PER_BANDWIDTH = 32


def compute_histogram_density(
    df: DataFrame,
    measures: Sequence[str],
    bins: int = HISTOGRAM_BINS,
    num_points: int = CURVE_POINTS,
) -> DataFrame:
    """Compute the exact KDE of each measure, with ``height`` scaled to overlay its histogram."""
    curves = _compute_kernel_sums(
        df, measures, (), num_points, F.col("value"), _EXACT_KERNEL_RADIUS
    )
    height = F.col("kernel_sum") * (F.col("high") - F.col("low")) / bins
    return curves.select(
        "measure",
        "point",
        "x",
        "bandwidth",
        F.when(height < MIN_DENSITY, 0.0).otherwise(height).alias("height"),
    )


def estimate_binned_density(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    num_points: int = CURVE_POINTS,
) -> DataFrame:
    """Estimate each group's ``density`` to within 1% of its peak.

    Values are grouped into bins much narrower than the bandwidth, with one kernel at each bin's
    mean, so the number of kernels depends on the spread of the values rather than the row count.
    """
    bin_key = F.floor(
        (F.col("value") - F.col("low")) / F.col("bandwidth") * _BINS_PER_BANDWIDTH
    )
    return _compute_kernel_sums(
        df, measures, by, num_points, bin_key, _KERNEL_CUTOFF_BANDWIDTHS
    ).select(
        *by,
        "measure",
        "point",
        "x",
        (F.col("kernel_sum") / F.col("num_values")).alias("density")
    )


def _compute_kernel_sums(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str],
    num_points: int,
    bin_key: Column,
    cutoff: int,
) -> DataFrame:
    """Compute ``kernel_sum`` at evenly spaced points, for groups with at least two distinct values.

    Values with the same ``bin_key`` share one weighted kernel, truncated at ``cutoff`` bandwidths.
    """
    group_keys = [*by, "measure"]
    values = unpivot_measures(df, measures, by)
    group_stats = materialize_statistics(
        values.groupBy(*group_keys)
        .agg(
            F.count("*").alias("num_values"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (F.stddev_samp("value") * F.pow(F.count("*"), -1 / 5)).alias("bandwidth"),
        )
        .filter(F.col("low") < F.col("high"))
    )
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bandwidth = F.col("bandwidth")
    last_index = num_points - 1
    x = low + F.col("point") * span / last_index

    kernels = (
        values.join(build_lookup_table(group_stats), group_keys)
        .groupBy(*group_stats.columns, bin_key.alias("pool"))
        .agg(F.avg("value").alias("centre"), F.count("*").alias("weight"))
    )
    start = (F.col("centre") - cutoff * bandwidth - low) / span * last_index
    end = (F.col("centre") + cutoff * bandwidth - low) / span * last_index
    point_indices = F.sequence(
        F.greatest(F.floor(start), F.lit(0)), F.least(F.ceil(end), F.lit(last_index))
    )
    distance = (x - F.col("centre")) / bandwidth
    kernel_value = (
        F.col("weight")
        * F.exp(-distance * distance / 2)
        / (bandwidth * math.sqrt(math.tau))
    )
    contributions = kernels.withColumn("point", F.explode(point_indices)).withColumn(
        "mass", kernel_value
    )
    grid = group_stats.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(last_index)))
    )
    return (
        contributions.select(*grid.columns, "mass")
        .unionByName(grid.withColumn("mass", F.lit(0.0)))
        .groupBy(*group_stats.columns, F.col("point").cast("int").alias("point"))
        .agg(F.sum("mass").alias("kernel_sum"))
        .withColumn("x", x)
    )
