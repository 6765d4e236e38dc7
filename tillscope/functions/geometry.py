"""Distances between a row's z-scores and cluster centres.

Centres are stored as one flat array in row-major order, with each centre's coordinates contiguous.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this many coordinates, distance expressions are unrolled for Spark codegen. Above it, the
# generated method would be too large for the JVM to optimise, and an interpreted loop is faster.
_MAX_TERMS = 48


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal from finite numbers, preserving full double precision."""
    literals = ", ".join(f"{float(value)!r}D" for value in values)
    return F.expr(f"CAST(array({literals}) AS array<double>)")


def squared_distances(
    feature_cols: Sequence[str], centres_col: str, max_centres: int
) -> Column:
    """Compute the squared Euclidean distance from ``feature_cols`` to each centre.

    The result is padded with nulls if ``centres_col`` has fewer than ``max_centres`` centres.
    """

    def build_distance_sql(centre_index: int | str) -> str:
        return " + ".join(
            f"pow(`{name}` - get({centres_col}, {centre_index} * {len(feature_cols)} + {axis}), 2)"
            for axis, name in enumerate(feature_cols)
        )

    if max_centres * len(feature_cols) > _MAX_TERMS:
        return F.expr(
            f"transform(sequence(0, {max_centres - 1}), slot -> {build_distance_sql('slot')})"
        )
    return F.expr(
        f"CAST(array({', '.join(map(build_distance_sql, range(max_centres)))}) AS array<double>)"
    )


def array_argmin(array_col: str) -> Column:
    """Return the zero-based index of an array column's minimum, taking the first on ties."""
    return F.expr(
        f"CAST(array_position({array_col}, array_min({array_col})) - 1 AS int)"
    )
