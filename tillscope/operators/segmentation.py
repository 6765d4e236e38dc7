"""K-means customer segmentation. Clusters are numbered by ascending mean spend."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.geometry import array_argmin, squared_distances
from tillscope.functions.numbers import sum_or_zero
from tillscope.operators.kmeans import MAX_ITERATIONS, fit_kmeans, total_inertia
from tillscope.operators.reshape import with_computed_once
from tillscope.operators.scaling import (
    Scaling,
    complete_rows,
    is_complete,
    z_score_names,
    z_scores,
)
from tillscope.operators.segment_model import Centres, SegmentModel
from tillscope.schema import MEASURES
from tillscope.workspace import build_lookup_table, cached

CLUSTER_COUNT = 4
SEED = 42
MAX_K = 10
ELBOW_COUNTS = range(2, MAX_K)

# Centroids of typical customer profiles, as z-scores of spend, orders, order value and recency.
# In cluster order: lapsed, small baskets, large baskets, frequent.
STANDARD_CENTRES = {
    0: (-1.0, -1.0, 0.0, 2.0),
    1: (-0.5, -0.5, -1.0, 0.0),
    2: (0.0, -0.5, 1.0, 0.0),
    3: (1.0, 1.0, 0.0, -0.5),
}


class TooFewPointsError(ValueError):
    """Raised when there are fewer distinct, complete feature vectors than clusters."""


class KMeansSweep:
    """A k-means parameter sweep over cluster counts and seeds for one set of customers.

    All fits share the same scans of ``features``, which should be stored or materialized.
    """

    def __init__(
        self,
        features: DataFrame,
        k_values: Sequence[int] = ELBOW_COUNTS,
        seeds: Sequence[int] = (SEED,),
        measures: Sequence[str] = MEASURES,
    ):
        self._measures = list(measures)
        self._first_seed = seeds[0]
        self._fits = fit_kmeans(
            features, sorted(set(k_values)), seeds, measures=measures
        )

    def model(self, k: int | None = None, seed: int | None = None) -> SegmentModel:
        """Return the model for ``k`` and ``seed``, defaulting to the elbow point and first seed."""
        k = self.best_count() if k is None else k
        fit = self._of_seed(seed).filter(F.col("k") == k).first()
        if fit is None:
            raise TooFewPointsError(
                f"{k} clusters need at least {k} distinct customers with all measures present"
            )
        centres = {
            cluster_no: cluster["centre"]
            for cluster_no, cluster in enumerate(fit["clusters"])
        }
        return SegmentModel(
            Scaling(self._measures, fit["means"], fit["deviations"]), centres
        )

    def elbow(self) -> DataFrame:
        """Return the elbow curve: ``inertia`` (within-cluster sum of squares) for each ``k``."""
        return self._with_inertia().select("k", "inertia")

    def centres(self) -> DataFrame:
        """Return one row per ``k`` and cluster with its centroid, size and the fit's total inertia."""
        indexed_z_cols = enumerate(z_score_names(self._measures))
        return (
            self._with_inertia()
            .select(
                "k", "inertia", F.posexplode("clusters").alias("cluster_no", "cluster")
            )
            .select(
                "k",
                "cluster_no",
                *(
                    F.col("cluster.centre")[index].alias(name)
                    for index, name in indexed_z_cols
                ),
                F.col("cluster.size").alias("num_customers"),
                "inertia",
            )
        )

    def best_count(self) -> int:
        """Return the elbow ``k``, where the curve is farthest below the line joining its endpoints."""
        inertia_by_k = dict(self.elbow().collect())
        if not inertia_by_k:
            raise TooFewPointsError(
                "too few distinct customers for any of the cluster counts"
            )
        min_k = min(inertia_by_k)
        max_k = max(inertia_by_k)
        slope = (inertia_by_k[max_k] - inertia_by_k[min_k]) / max(max_k - min_k, 1)
        return min(
            sorted(inertia_by_k)[:-1] or [min_k],
            key=lambda k: inertia_by_k[k] - slope * k,
        )

    def _of_seed(self, seed: int | None = None) -> DataFrame:
        return self._fits.filter(
            F.col("seed") == (self._first_seed if seed is None else seed)
        )

    def _with_inertia(self) -> DataFrame:
        return self._of_seed().withColumn("inertia", total_inertia())


@dataclass(frozen=True)
class Clustering:
    """Clustering settings for a job. If ``k`` is ``None``, it is chosen by the elbow method.

    The elbow curve covers 2 to ``max_k - 1`` clusters. Clusters are numbered by the first measure.
    """

    k: int | None = CLUSTER_COUNT
    seed: int = SEED
    max_k: int = MAX_K
    measures: Sequence[str] = MEASURES

    def sweep(self, features: DataFrame) -> KMeansSweep:
        """Fit k-means for each cluster count on the elbow curve and for the configured ``k``."""
        if self.max_k < 3:
            raise ValueError(
                "the elbow runs from 2 up to max_k - 1, so max_k must be at least 3"
            )
        k_values = [*range(2, self.max_k), self.k or 2]
        return KMeansSweep(features, k_values, [self.seed], self.measures)


def fit_segments(
    features: DataFrame, k: int | None = CLUSTER_COUNT, seed: int = SEED
) -> SegmentModel:
    """Fit ``k`` clusters on the complete rows, using the elbow method if ``k`` is ``None``."""
    return KMeansSweep(features, ELBOW_COUNTS if k is None else [k], [seed]).model(k)


def with_clusters(features: DataFrame, model: SegmentModel) -> DataFrame:
    """Add ``cluster_no``, which is null for customers with a missing measure."""
    return model.assign(features).drop("squared_distance")


def build_model_from_centres(
    features: DataFrame, centres: Centres = STANDARD_CENTRES
) -> SegmentModel:
    """Build a model from the given centroids, with scaling fitted on ``features``."""
    return SegmentModel(Scaling.fit(features), centres)


def refine_model(
    model: SegmentModel,
    features: DataFrame,
    tolerance: float = 1e-4,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[SegmentModel, int]:
    """Warm-start k-means from the model's centroids so that cluster numbers keep their meaning.

    Converges once the sum of squared centroid shifts is at most ``tolerance``. Returns the updated
    model and the number of iterations, each of which runs one aggregation over ``features``.
    """
    z_cols = z_score_names(model.scaling.measures)
    scaled_df = model.scaling.transform(complete_rows(features, model.scaling.measures))
    distances = squared_distances(z_cols, "centres", len(model.centres)).alias(
        "distances"
    )
    nearest_index = array_argmin("distances")
    means = [F.avg(name) for name in z_cols]
    iterations, centre_shift = 0, math.inf
    with cached(scaled_df.select(*z_cols)) as points:
        while centre_shift > tolerance and iterations < max_iterations:
            # Pass centroids as data, not constants, so the generated code is the same each iteration.
            points_with_centres = with_computed_once(
                points, "centres", model.coordinates()
            )
            cluster_means = (
                points_with_centres.select("*", distances)
                .groupBy(nearest_index)
                .agg(*means)
                .collect()
            )
            centres = {model.numbers[index]: centre for index, *centre in cluster_means}
            centre_shift = sum(
                math.dist(model.centres[n], centres[n]) ** 2 for n in centres
            )
            model, iterations = model.moved(centres), iterations + 1
    return model, iterations


def describe_centres(model: SegmentModel, features: DataFrame) -> DataFrame:
    """Return each centroid with its customer count and within-cluster sum of squares."""
    cluster_stats = (
        model.assign(features)
        .groupBy("cluster_no")
        .agg(
            F.count("*").alias("num_customers"),
            sum_or_zero("squared_distance").alias("inertia"),
        )
    )
    centres = model.centre_table(features.sparkSession)
    return centres.join(cluster_stats, "cluster_no", "left").fillna(
        0, ["num_customers", "inertia"]
    )


def compare_seeds(
    features: DataFrame, seeds: Sequence[int], k: int = CLUSTER_COUNT
) -> DataFrame:
    """Return each complete row's cluster per seed, flagged as ``stable`` if all seeds agree."""
    sweep = KMeansSweep(features, [k], seeds)
    labelled_df = complete_rows(features).drop("cluster_no")
    cluster_cols = [f"cluster_{seed}" for seed in seeds]
    for seed, name in zip(seeds, cluster_cols):
        labelled_df = with_clusters(labelled_df, sweep.model(k, seed))
        labelled_df = labelled_df.withColumnRenamed("cluster_no", name)
    is_stable = F.size(F.array_distinct(F.array(*cluster_cols))) == 1
    return labelled_df.select("customer_id", *cluster_cols, is_stable.alias("stable"))


def with_market_clusters(
    features: DataFrame, by: Sequence[str], k: int = CLUSTER_COUNT, seed: int = SEED
) -> DataFrame:
    """Add ``cluster_no``, scaling and clustering each market independently.

    It is null for incomplete rows and in markets with fewer than ``k`` distinct points. All markets
    are fitted together, and even the largest is distributed across all tasks to avoid skew.
    """
    market_fits = build_lookup_table(fit_kmeans(features, [k], [seed], by))
    scaled_df = features.join(market_fits, list(by), "left").select(
        "*",
        *z_scores(MEASURES, "means", "deviations"),
        F.flatten("clusters.centre").alias("centres"),
    )
    distances = F.when(is_complete(), squared_distances(z_score_names(), "centres", k))
    return with_computed_once(scaled_df, "distances", distances).select(
        *features.columns, array_argmin("distances").alias("cluster_no")
    )
