"""Shared helpers for casting, filtering and reshaping DataFrames."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillscope.functions.columns import as_column
from tillscope.functions.numbers import null_if_non_finite


def numeric_columns(table: DataFrame) -> list[str]:
    """Return the names of all numeric columns."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]


def cast_to_finite_doubles(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to double, replacing NaN and infinite values with null."""
    return table.withColumns(
        {name: null_if_non_finite(name).cast("double") for name in columns}
    )


def unpivot_measures(
    table: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot finite values into ``measure`` and ``value``, retaining ``by`` and ``keep`` columns.

    Rows with a null in any ``by`` column belong to no group and are dropped.
    """
    return (
        drop_null_group_keys(cast_to_finite_doubles(table, measures), by)
        .unpivot(
            [*by, *keep], [as_column(name) for name in measures], "measure", "value"
        )
        .filter(F.col("value").isNotNull())
    )


def drop_null_group_keys(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any ``by`` column."""
    for name in by:
        table = table.filter(F.col(name).isNotNull())
    return table


def with_computed_once(table: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, in its own codegen method.

    Spark would inline a regular column's expression into every downstream filter. Wrapping it in a
    generator prevents this.
    """
    return table.select("*", F.explode(F.array(value)).alias(name))


def aggregate_per_column(
    table: DataFrame,
    columns: Sequence[str],
    name_col: str,
    build_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row of ``build_aggregates(name)`` results per column, even for an empty table."""
    column_structs = [
        F.struct(
            F.lit(name).alias(name_col),
            *(expr.alias(alias) for alias, expr in build_aggregates(name).items()),
        )
        for name in columns
    ]
    return table.agg(F.array(*column_structs).alias("rows")).select(F.inline("rows"))
