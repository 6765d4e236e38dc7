"""Incremental connected components, using only joins and aggregations.

A components DataFrame maps each non-root ``node`` to its ``root``, the smallest node in its
component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.workspace import materialize_as_parquet


def replace_with_roots(
    df: DataFrame, components: DataFrame | None, *columns: str
) -> DataFrame:
    """Replace each node in ``columns`` with the root of its component."""
    for col_name in columns if components is not None else ():
        roots = components.select(
            F.col("node").alias(col_name), F.col("root").alias("new_root")
        )
        df = (
            df.join(roots, col_name, "left")
            .withColumn(col_name, F.coalesce("new_root", col_name))
            .select(*df.columns)
        )
    return df


def merge_components(
    components: DataFrame | None, edges: DataFrame
) -> DataFrame | None:
    """Merge the components connected by each (``first``, ``second``) edge.

    Returns ``None`` if ``components`` is ``None`` and no edge connects two distinct nodes.

    Each iteration attaches roots to their smallest neighbour, applies path compression, and remaps
    the edges to the new roots. The number of connected roots halves every two iterations.
    High-degree nodes appear only as aggregation keys or as skewed join keys that Spark can split.
    """
    root_mapping = components
    while True:
        root_edges = replace_with_roots(edges, root_mapping, "first", "second").filter(
            "first != second"
        )
        ordered = root_edges.select(
            F.least("first", "second"), F.greatest("first", "second")
        )
        edges = materialize_as_parquet(ordered.toDF("first", "second"))
        if edges.isEmpty():
            return components
        root_mapping = _compress_paths(
            edges.groupBy("second").agg(F.min("first")).toDF("node", "root")
        )
        if components is None:
            components = root_mapping
        else:
            components = materialize_as_parquet(
                replace_with_roots(components, root_mapping, "root").union(root_mapping)
            )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Map each node in a forest to its root by pointer jumping, halving the depth per join."""
    parents = materialize_as_parquet(parents)
    while not parents.join(
        parents.select(F.col("node").alias("root")), "root", "semi"
    ).isEmpty():
        parents = materialize_as_parquet(replace_with_roots(parents, parents, "root"))
    return parents
