"""Feature standardization using population z-scores, with no log transform or outlier trimming."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import ColumnOrName, as_column
from tillscope.functions.geometry import double_array
from tillscope.functions.numbers import is_finite, mean, population_deviation, z_score
from tillscope.schema import MEASURES, require_columns


def is_complete(measures: Sequence[str] = MEASURES) -> Column:
    """Check that all measures are finite and non-null. Only such rows are scaled and clustered."""
    return F.coalesce(reduce(operator.and_, map(is_finite, measures)), F.lit(False))


def complete_rows(features: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Return the rows that satisfy :func:`is_complete`."""
    return require_columns(features, measures).filter(is_complete(measures))


def z_score_names(measures: Sequence[str] = MEASURES) -> list[str]:
    """Return the z-score column name for each measure."""
    return [f"z_{name}" for name in measures]


def scaling_aggregates(measures: Sequence[str]) -> list[Column]:
    """Build aggregates for the ``means`` and ``deviations`` arrays, in ``measures`` order."""
    return [
        F.array(*map(mean, measures)).alias("means"),
        F.array(*map(population_deviation, measures)).alias("deviations"),
    ]


def z_scores(
    measures: Sequence[str], means: ColumnOrName, stddevs: ColumnOrName
) -> list[Column]:
    """Build aliased z-score columns from arrays of means and standard deviations."""
    means, stddevs = as_column(means), as_column(stddevs)
    return [
        z_score(name, means[index], stddevs[index]).alias(z_name)
        for index, (name, z_name) in enumerate(zip(measures, z_score_names(measures)))
    ]


@dataclass(frozen=True)
class Scaling:
    """Means and population standard deviations for z-scoring. A constant measure scales to 0."""

    measures: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, features: DataFrame, measures: Sequence[str] = MEASURES) -> "Scaling":
        """Fit the scaling parameters on the complete rows of ``features``."""
        stats = (
            complete_rows(features, measures).agg(*scaling_aggregates(measures)).first()
        )
        means, stddevs = ([value or 0.0 for value in values] for values in stats)
        return cls(list(measures), means, stddevs)

    def transform(self, features: DataFrame) -> DataFrame:
        """Add a ``z_`` column for each measure."""
        means = double_array(self.means)
        stddevs = double_array(self.deviations)
        return features.select("*", *z_scores(self.measures, means, stddevs))


def standardize(features: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Fit the scaling on the complete rows and return them with z-score columns added."""
    return Scaling.fit(features, measures).transform(complete_rows(features, measures))
