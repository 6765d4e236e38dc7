"""Cluster centres derived from stored labels, held in a DataFrame to scale to any cluster count."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.geometry import array_argmin, squared_distances
from tillscope.operators.reshape import drop_null_group_keys, with_computed_once
from tillscope.operators.scaling import (
    Scaling,
    complete_rows,
    is_complete,
    scaling_aggregates,
    z_score_names,
)
from tillscope.schema import MEASURES
from tillscope.workspace import materialize_statistics, materialize

CENTRES_PER_BLOCK = 1000

# Salt buckets per block, so that the join stays parallel even with only a few blocks.
_PARTS = 64


def filter_cluster_members(clusters: DataFrame) -> DataFrame:
    """Return the rows that have a ``cluster_no`` and no missing measures."""
    return drop_null_group_keys(complete_rows(clusters), ["cluster_no"])


@dataclass(frozen=True)
class StoredCentres:
    """Scaling parameters and a ``table`` of centres: ``cluster_no``, z-scores and any extras."""

    scaling: Scaling
    table: DataFrame

    @classmethod
    def from_labels(cls, clusters: DataFrame) -> "StoredCentres":
        """Compute each cluster's centre, ``num_customers`` and ``variance``.

        Measures are standardised across the members of all clusters. The variance is the mean
        squared distance of the members from their centre.
        """
        cluster_stats = materialize_statistics(
            filter_cluster_members(clusters)
            .rollup("cluster_no")
            .agg(F.count("*").alias("num_customers"), *scaling_aggregates(MEASURES))
        )
        global_stats = (
            cluster_stats.filter("cluster_no IS NULL")
            .select("means", "deviations")
            .first()
        )
        scaling = Scaling(
            list(MEASURES), *(global_stats or [[0.0] * len(MEASURES)] * 2)
        )
        scaled_variances = (
            F.pow(F.col("deviations")[i] / stddev, 2)
            for i, stddev in enumerate(scaling.deviations)
            if stddev
        )
        means = drop_null_group_keys(cluster_stats, ["cluster_no"]).select(
            "cluster_no",
            "num_customers",
            sum(scaled_variances, F.lit(0.0)).alias("variance"),
            *(F.col("means")[i].alias(name) for i, name in enumerate(MEASURES)),
        )
        return cls(scaling, scaling.transform(means).drop(*MEASURES))

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the ``cluster_no`` of the nearest centre and the ``squared_distance`` to it.

        Ties go to the lower cluster number. Both are null for incomplete rows or if no centre exists.
        """
        min_distance = F.array_min("distances")
        cluster_no = F.get("centres.cluster_no", array_argmin("distances"))
        nearest = F.struct(
            min_distance.alias("squared_distance"), cluster_no.alias("cluster_no")
        )
        output_cols = {
            name: F.col("_nearest")[name] for name in ("cluster_no", "squared_distance")
        }
        return (
            self.with_least(features, _nearest=nearest)
            .withColumns(output_cols)
            .drop("_nearest")
        )

    def with_least(self, features: DataFrame, **exprs: Column) -> DataFrame:
        """Add the minimum of each expression in ``exprs`` across all blocks of centres.

        Expressions can reference the row's ``cluster_no`` (if present), ``centres`` (the block's
        table rows as an array) and the squared ``distances`` to them (null for incomplete rows).
        """
        num_centres = self.table.count()
        num_blocks = max(1, -(-num_centres // CENTRES_PER_BLOCK))
        z_cols = z_score_names(self.scaling.measures)
        centres = F.sort_array(
            F.collect_list(F.struct("cluster_no", *self.table.columns[1:]))
        )
        points = F.transform(
            centres, lambda centre: F.array(*(centre[name] for name in z_cols))
        )
        block = F.struct(
            centres.alias("centres"), F.flatten(points).alias("coordinates")
        )

        def with_distances(df: DataFrame, max_centres: int) -> DataFrame:
            distances = squared_distances(z_cols, "_block.coordinates", max_centres)
            valid_distances = F.when(is_complete(self.scaling.measures), distances)
            distances_df = with_computed_once(
                self.scaling.transform(df), "distances", valid_distances
            )
            return distances_df.withColumn("centres", F.col("_block.centres"))

        if num_blocks == 1:
            paired = features.withColumn("_block", self.table.select(block).scalar())
            temp_cols = ("_block", "centres", "distances", *z_cols)
            return (
                with_distances(paired, num_centres).withColumns(exprs).drop(*temp_cols)
            )

        blocks = materialize(
            self.table.groupBy(
                F.pmod(F.hash("cluster_no"), num_blocks).alias("_block_no")
            ).agg(block.alias("_block"))
        )
        (max_block_size,) = blocks.select(F.max(F.size("_block.centres"))).first()
        indexed = materialize(
            features.withColumn("_row", F.monotonically_increasing_id())
        )
        paired = indexed.withColumns(
            {
                "_part": F.pmod(F.hash("_row"), _PARTS),
                "_block_no": _explode_indices(num_blocks),
            }
        ).join(
            blocks.withColumn("_part", _explode_indices(_PARTS)), ["_part", "_block_no"]
        )
        min_exprs = (F.min(expr).alias(name) for name, expr in exprs.items())
        row_minimums = (
            with_distances(paired, max_block_size).groupBy("_row").agg(*min_exprs)
        )
        return indexed.join(row_minimums, "_row").drop("_row")


def _explode_indices(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
