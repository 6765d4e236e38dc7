"""A reusable customer segmentation model consisting of scaling parameters and cluster centroids."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.geometry import double_array, array_argmin, squared_distances
from tillscope.operators.reshape import with_computed_once
from tillscope.operators.scaling import Scaling, is_complete, z_score_names
from tillscope.workspace import create_inline_table

Centres = Mapping[int, Sequence[float]]


@dataclass(frozen=True)
class SegmentModel:
    """Centroids keyed by cluster number, in the z-score space defined by ``scaling``."""

    scaling: Scaling
    centres: Centres

    @property
    def numbers(self) -> list[int]:
        """The cluster numbers in ascending order."""
        return sorted(self.centres)

    def with_distances(self, features: DataFrame, output_col: str) -> DataFrame:
        """Add an array of squared centroid distances in cluster order; null for incomplete rows."""
        z_cols = z_score_names(self.scaling.measures)
        distances = squared_distances(z_cols, "_centres", len(self.centres))
        scaled_df = self.scaling.transform(features).withColumn(
            "_centres", self.coordinates()
        )
        valid_distances = F.when(is_complete(self.scaling.measures), distances)
        return with_computed_once(scaled_df, output_col, valid_distances).drop(
            "_centres", *z_cols
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the ``cluster_no`` of the nearest centroid and the ``squared_distance`` to it.

        Ties go to the lower cluster number. Both columns are null for incomplete rows, and the
        measures stay unscaled. The transform is stateless, so it supports streaming DataFrames.
        """
        cluster_numbers = double_array(self.numbers).cast("array<int>")
        return (
            self.with_distances(features, "_distances")
            .withColumns(
                {
                    "cluster_no": F.get(cluster_numbers, array_argmin("_distances")),
                    "squared_distance": F.array_min("_distances"),
                }
            )
            .drop("_distances")
        )

    def moved(self, centres: Centres) -> "SegmentModel":
        """Return a copy of the model with the given centroids updated by cluster number."""
        return replace(self, centres={**self.centres, **centres})

    def coordinates(self) -> Column:
        """Return all centroid coordinates as one flat array, ordered by cluster number."""
        return double_array(
            value for cluster_no in self.numbers for value in self.centres[cluster_no]
        )

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per centroid with its ``cluster_no`` and ``z_`` columns."""
        schema = {
            "cluster_no": "int",
            **dict.fromkeys(z_score_names(self.scaling.measures), "double"),
        }
        rows = [(cluster_no, *self.centres[cluster_no]) for cluster_no in self.numbers]
        return create_inline_table(spark, schema, rows)
