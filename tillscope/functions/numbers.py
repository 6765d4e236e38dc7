"""Numeric expressions that safely handle nulls, NaN, infinities and constant columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillscope.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check whether the value is finite: false for NaN and infinities, null for null."""
    return F.abs(as_column(value).cast("double")) < math.inf


def null_if_non_finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null, preserving the data type."""
    return F.when(is_finite(value), as_column(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum of a group's non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def is_constant(value: ColumnOrName) -> Column:
    """Check whether all values in a group are equal.

    Testing for a zero standard deviation is unreliable: merging partial aggregates introduces
    floating-point error that leaves it slightly above 0.
    """
    return F.min(value) == F.max(value)


def mean(value: ColumnOrName) -> Column:
    """Return a group's mean, with no rounding error when all values are equal."""
    return F.when(is_constant(value), F.min(value).cast("double")).otherwise(
        F.avg(value)
    )


def population_deviation(value: ColumnOrName) -> Column:
    """Return a group's population standard deviation, exactly 0 when all values are equal."""
    return F.when(is_constant(value), 0.0).otherwise(F.stddev_pop(value))


def z_score(value: ColumnOrName, centre: Column, stddev: Column) -> Column:
    """Return the z-score of the value relative to ``centre``, or 0 if ``stddev`` is 0."""
    return F.when(stddev == 0, 0.0).otherwise(
        safe_divide(as_column(value) - centre, stddev)
    )


def bin_number(value: ColumnOrName, low: Column, high: Column, num_bins: int) -> Column:
    """Return the 1-based index of the value's equal-width bin. The last bin includes ``high``."""
    bin_index = F.floor(
        safe_divide(num_bins * (as_column(value).cast("double") - low), high - low)
    )
    return F.least(F.coalesce(bin_index, F.lit(0)) + 1, F.lit(num_bins)).cast("int")
