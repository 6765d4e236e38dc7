"""Batched Euclidean k-means over multiple cluster counts, seeds and markets.

An elbow sweep needs eight models, and a per-country run needs one for each country. MLlib fits one
model at a time with dozens of scans each, and its result depends on the partitioning. Here all fits
share a few scans:

1. One aggregation computes each market's scaling statistics.
2. Another samples weighted candidate centres for each market and seed, by a hash of grid cell and
   seed. Distant cells are favoured, so a few very large customers can still form a cluster. As in
   k-means||, each fit reduces its candidates to initial centres.
3. Lloyd iterations over all customers run until the fits converge. A few are usually enough.

No step depends on row order, partitioning, data size or other markets, and means are rounded to
remove floating-point noise from summation order. The same customers therefore get the same model.
"""

import logging
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillscope.functions.geometry import array_argmin, squared_distances
from tillscope.operators.ranking import top_per_group
from tillscope.operators.reshape import with_computed_once
from tillscope.operators.scaling import (
    complete_rows,
    scaling_aggregates,
    z_score_names,
    z_scores,
)
from tillscope.operators.seeding import DECIMALS, init_centres
from tillscope.schema import MEASURES
from tillscope.workspace import build_lookup_table, materialize_statistics

log = logging.getLogger(__name__)

MAX_ITERATIONS = 300
CANDIDATES = 1000

# Convergence tolerances: a fit has converged once moving its centres to the cluster means would
# reassign at most this fraction of customers, and reduce inertia by at most this fraction.
SETTLED_CUSTOMERS = 0.005
SETTLED_ERROR = 0.005

# Grid cells per standard deviation near the mean. Cells widen with distance from the mean.
_GRID_STEPS = 8.0

# Squared distance below which two points differ only by rounding error.
_SAME_POINT = 10.0 ** (1 - 2 * DECIMALS)

_CLUSTER = (
    "struct<mean: array<double>, centre: array<double>, size: bigint, inertia: double>"
)


def fit_kmeans(
    features: DataFrame,
    k_values: Sequence[int],
    seeds: Sequence[int],
    by: Sequence[str] = (),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Fit k-means for every ``k`` and seed on the z-scores of each market's complete rows.

    Returns one row per ``by`` value, ``k`` and ``seed``, skipping any ``k`` above a market's number
    of distinct points. ``means`` and ``deviations`` are the scaling statistics. ``clusters`` lists
    each cluster's ``centre``, ``size`` and ``inertia``, in ascending order of the first measure.
    ``features`` is scanned several times, so it should be stored or materialized.
    """
    if min(k_values) < 1 or min(seeds) < 0:
        raise ValueError(
            "the number of clusters must be positive, and the seed not negative"
        )
    valid_rows = complete_rows(features, measures).select(*by, *measures)
    # The theta sketch avoids shuffling points, and is exact for the small counts that matter here.
    num_points = F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64(*measures)))
    market_stats = materialize_statistics(
        valid_rows.groupBy(*by)
        .agg(*scaling_aggregates(measures), num_points.alias("num_points"))
        .withColumns(
            {name: _round_scaling_stats(name) for name in ("means", "deviations")}
        )
    )
    dataset = _KMeansDataset(
        _join_market_values(valid_rows, market_stats, by).select(
            *by, *z_scores(measures, "means", "deviations")
        ),
        by,
        z_score_names(measures),
        max(k_values),
    )
    param_grid = materialize_statistics(
        market_stats.withColumn("k", F.explode(F.lit(list(k_values))))
        .withColumn("seed", F.explode(F.lit(list(seeds))))
        .where("k <= num_points")
    )
    fits = materialize_statistics(dataset.start(param_grid, seeds))
    for _ in range(MAX_ITERATIONS):
        unconverged = fits.where("NOT settled")
        if unconverged.isEmpty():
            break
        fits = materialize_statistics(
            fits.where("settled").unionByName(dataset.iterate(unconverged))
        )
    else:
        log.warning("k-means stopped after %d iterations", MAX_ITERATIONS)
    return fits.select(*by, "k", "seed", "means", "deviations", "clusters")


def total_inertia() -> Column:
    """Return a fit's inertia, summed over its ``clusters``."""
    return F.expr("aggregate(clusters.inertia, 0D, (total, part) -> total + part)")


class _KMeansDataset:
    """Scaled customer features for all markets, with methods to initialise and update the fits."""

    def __init__(
        self, df: DataFrame, by: Sequence[str], feature_cols: Sequence[str], max_k: int
    ):
        self._rows = df
        self._by = by
        self._axes = feature_cols
        self._max_k = max_k
        self._fit = [*by, "k", "seed"]

    def start(self, param_grid: DataFrame, seeds: Sequence[int]) -> DataFrame:
        """Initialise each fit in ``param_grid`` with ``proposal`` centres and empty ``clusters``."""
        feature_cols = self._axes

        def init_fit(key: tuple, candidates: pd.DataFrame) -> pd.DataFrame:
            *_, k, seed = key
            centres = init_centres(
                candidates[feature_cols].to_numpy(),
                candidates["weight"].to_numpy(),
                k,
                seed,
            )
            return pd.DataFrame([(*key, centres.tolist())])

        fits = param_grid.select(*self._fit)
        output_schema = fits.withColumn(
            "proposal", F.expr("CAST(NULL AS array<array<double>>)")
        ).schema
        initial_centres = (
            _join_market_values(self._candidates(seeds), fits, self._by)
            .where("seed = drawn_for")
            .repartition(
                param_grid.sparkSession.sparkContext.defaultParallelism, *self._fit
            )
            .groupBy(*self._fit)
            .applyInPandas(init_fit, output_schema)
        )
        return initial_centres.join(param_grid, self._fit).selectExpr(
            "*", f"CAST(array() AS array<{_CLUSTER}>) AS clusters", "false AS settled"
        )

    def iterate(self, fits: DataFrame) -> DataFrame:
        """Run one Lloyd iteration using each fit's ``proposal`` centres.

        If the change is within tolerance, the fit keeps its ``clusters`` and is marked ``settled``.
        Otherwise the new clusters replace them, and their means become the next ``proposal``.
        """
        fits = self._with_enough_centres(fits)
        centres = fits.selectExpr(
            *self._fit,
            "flatten(proposal) AS proposed",
            "flatten(clusters.centre) AS held",
        )
        points = _join_market_values(self._rows, centres, self._by)
        for name in ("proposed", "held"):
            points = with_computed_once(points, f"to_{name}", self._distances(name))
        iteration_stats = (
            points.withColumn("slot", array_argmin("to_proposed"))
            .withColumn("was", array_argmin("to_held"))
            .groupBy(*self._fit, "slot")
            .agg(
                F.array(
                    *(F.round(F.avg(feature), DECIMALS) for feature in self._axes)
                ).alias("mean"),
                F.expr("count(*) AS size"),
                F.expr("sum(to_proposed[slot]) AS inertia"),
                F.expr("count_if(slot IS DISTINCT FROM was) AS movers"),
            )
            .groupBy(*self._fit)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(mean, slot, size, inertia))) AS found"
                ),
                F.expr("sum(movers) / sum(size) AS moved_share"),
                F.expr("sum(inertia) AS new_inertia"),
            )
        )
        has_converged = (
            (F.col("moved_share") <= SETTLED_CUSTOMERS)
            & (F.col("new_inertia") >= (1 - SETTLED_ERROR) * total_inertia())
            & F.expr(
                "size(clusters) = k AND sort_array(clusters.centre) = clusters.centre"
            )
        )
        to_cluster_sql = (
            "c -> struct(c.mean, proposal[c.slot] AS centre, c.size, c.inertia)"
        )
        clusters = F.expr(f"if(settled, clusters, transform(found, {to_cluster_sql}))")
        return (
            iteration_stats.join(fits, self._fit)
            .withColumn("settled", has_converged)
            .withColumn("clusters", clusters)
            .withColumn("proposal", F.col("clusters.mean"))
            .select(*fits.columns)
        )

    def _candidates(self, seeds: Sequence[int]) -> DataFrame:
        """Sample weighted candidate centres for each market and seed (``drawn_for``).

        Customers are binned on a fixed grid. A cell's importance grows with its customer count and
        its distance from the mean (Bachem, Lucic and Krause, 2018). Priority sampling (Duffield,
        Lund and Thorup, 2007) then keeps all high-importance cells, and reweights a sample of the
        others to represent the rest.
        """
        cell_coords = [
            f"int(rint(asinh(`{feature}`) * {_GRID_STEPS}D))" for feature in self._axes
        ]
        squared_norm = " + ".join(
            f"pow(sinh({coord} / {_GRID_STEPS}D), 2)" for coord in cell_coords
        )
        cells = self._rows.groupBy(*self._by, *map(F.expr, cell_coords)).agg(
            *(F.avg(feature).alias(feature) for feature in self._axes),
            F.expr("count(*) AS size"),
            F.expr(
                f"count(*) * (1 + ({squared_norm}) / {len(cell_coords)}) AS importance"
            ),
            F.expr(f"xxhash64({', '.join(cell_coords)}) AS place"),
        )
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64("place", "drawn_for"), 11) + 1
        ) / 2.0**53
        cell_priorities = cells.withColumn(
            "drawn_for", F.explode(F.lit(list(seeds)))
        ).withColumn("priority", F.col("importance") / uniform_draw)
        group_keys = [*self._by, "drawn_for"]
        sampled = top_per_group(
            cell_priorities,
            group_keys,
            [F.desc("priority"), "place"],
            CANDIDATES,
            "rank",
        )
        threshold = F.when(F.col("rank") == CANDIDATES, F.col("priority"))
        weight_factor = F.max(threshold).over(Window.partitionBy(*group_keys)) / F.col(
            "importance"
        )
        weight = F.col("size") * F.greatest(weight_factor, F.lit(1.0))
        return sampled.select(*group_keys, *self._axes, weight.alias("weight"))

    def _with_enough_centres(self, fits: DataFrame) -> DataFrame:
        """Add the farthest point to each ``proposal`` with fewer than ``k`` centres.

        This can happen when a cluster becomes empty. If the farthest point coincides with an
        existing centre, the fit has too few distinct points and is dropped.
        """
        incomplete_fits = fits.where("size(proposal) < k").selectExpr(
            *self._fit, "flatten(proposal) AS few"
        )
        if incomplete_fits.isEmpty():
            return fits
        min_distance = F.array_min(self._distances("few"))
        candidate = F.struct(
            min_distance.alias("gap"), F.array(*self._axes).alias("point")
        )
        farthest = (
            _join_market_values(self._rows, incomplete_fits, self._by)
            .groupBy(*self._fit)
            .agg(F.max(candidate).alias("farthest"))
        )
        return materialize_statistics(
            fits.join(build_lookup_table(farthest), self._fit, "left")
            .where(f"farthest IS NULL OR farthest.gap > {_SAME_POINT}")
            .withColumn(
                "proposal",
                F.expr("array_compact(array_append(proposal, farthest.point))"),
            )
            .select(*fits.columns)
        )

    def _distances(self, centres: str) -> Column:
        return squared_distances(self._axes, centres, self._max_k)


def _round_scaling_stats(stats_col: str) -> Column:
    """Round means or deviations to ``DECIMALS`` places, relative to each deviation's magnitude."""
    unit = f"pow(10, floor(log10(deviation)) - {DECIMALS})"
    rounded = f"coalesce(rint(value / {unit}) * {unit}, value)"
    return F.expr(f"zip_with({stats_col}, deviations, (value, deviation) -> {rounded})")


def _join_market_values(
    df: DataFrame, per_market: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its market's rows in ``per_market``.

    If ``by`` is empty, the single market's rows (one per fit) are inlined as a literal instead.
    """
    if by:
        return df.join(build_lookup_table(per_market), list(by))
    rows_json = ", ".join(
        row for (row,) in per_market.selectExpr("to_json(struct(*))").collect()
    )
    literal_rows = F.from_json(F.lit(f"[{rows_json}]"), ArrayType(per_market.schema))
    return df.select("*", F.inline(literal_rows))
