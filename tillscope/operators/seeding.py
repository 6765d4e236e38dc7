"""Centroid initialization for a single k-means fit from a fixed number of weighted candidates.

Uses k-means++ (Arthur and Vassilvitskii, 2007) with restarts.
"""

import sys

import numpy as np
from pyspark import cloudpickle

NUM_RESTARTS = 8
DECIMALS = 10
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-7

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def init_centres(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Cluster distinct weighted points and return the centroids of the lowest-inertia restart.

    If there are at most ``k`` points, return them all. The result does not depend on input order
    or floating-point noise.
    """
    points = points.round(DECIMALS)
    sort_indices = np.lexsort(points.T)
    points, weights = points[sort_indices], weights[sort_indices].astype(float)
    if len(points) <= k:
        return points
    rng = np.random.default_rng(seed)
    initializations = (
        _init_kmeans_plus_plus(points, weights, k, rng) for _ in range(NUM_RESTARTS)
    )
    trials = (_run_lloyd(points, weights, centres) for centres in initializations)
    return min(trials, key=lambda trial: trial[0])[1]


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample points in proportion to weight times squared distance to the nearest chosen one."""
    centres = []
    sampling_weights = weights
    min_sq_distances = np.inf
    while len(centres) < k and sampling_weights.any():
        centres.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - centres[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances
    return np.array(centres)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm to convergence or the iteration limit. Return inertia and centroids."""
    weighted_coords = points.T * weights
    for _ in range(_MAX_ITERATIONS):
        labels = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        cluster_weights = np.bincount(labels, weights, len(centres))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centres)) for coords in weighted_coords]
        )
        prev_centres, centres = centres, np.divide(
            sums, cluster_weights, out=centres.copy(), where=cluster_weights > 0
        )
        if ((centres - prev_centres) ** 2).sum() <= _CONVERGENCE_TOLERANCE:
            break
    return float(weights @ ((points - centres[labels]) ** 2).sum(axis=1)), centres
