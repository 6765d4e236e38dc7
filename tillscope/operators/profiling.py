"""Data profiling: previews, row counts, column types, summary statistics and correlations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import as_column
from tillscope.functions.numbers import is_constant, mean, safe_divide
from tillscope.functions.text import is_number, null_if_missing
from tillscope.operators.quantiles import QUARTILES, exact_quantiles
from tillscope.operators.reshape import (
    cast_to_finite_doubles,
    numeric_columns,
    aggregate_per_column,
)
from tillscope.workspace import create_inline_table

PREVIEW_ROWS = 5


def preview(
    table: DataFrame, sort_keys: Sequence[str], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows by ``sort_keys``, nulls last. Other columns break ties for determinism."""
    sort_cols = [*sort_keys, *(name for name in table.columns if name not in sort_keys)]
    return table.orderBy(
        *(as_column(name).asc_nulls_last() for name in sort_cols)
    ).limit(num_rows)


def profile_columns(table: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and count of non-null, non-NaN values."""
    dtypes = dict(table.dtypes)

    def build_aggregates(name: str) -> dict[str, Column]:
        value = as_column(name)
        if dtypes[name] in ("float", "double"):
            value = F.when(~F.isnan(value), value)
        return {
            "column_position": F.lit(table.columns.index(name) + 1),
            "data_type": F.lit(dtypes[name]),
            "num_rows": F.count("*"),
            "num_filled": F.count(value),
        }

    return aggregate_per_column(table, table.columns, "column_name", build_aggregates)


def describe_numeric(table: DataFrame) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles per numeric column."""
    numeric_cols = numeric_columns(table)

    def build_aggregates(name: str) -> dict[str, Column]:
        value = as_column(name)
        stddev = F.when(is_constant(value), 0.0).otherwise(F.stddev_samp(value))
        return {
            "num_values": F.count(value),
            "mean": mean(value),
            "stddev": F.when(F.count(value) > 1, stddev),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    stats = aggregate_per_column(
        cast_to_finite_doubles(table, numeric_cols),
        numeric_cols,
        "column_name",
        build_aggregates,
    )
    quartiles = exact_quantiles(table, numeric_cols).drop("num_values")
    return stats.join(
        quartiles, F.col("measure") == F.col("column_name"), "left"
    ).select(
        "column_name",
        "num_values",
        "mean",
        "stddev",
        "min_value",
        *QUARTILES,
        "max_value"
    )


def correlations(table: DataFrame) -> DataFrame:
    """Compute Pearson's ``r`` for each ordered pair of numeric columns over pairwise-complete rows.

    ``r`` is null if either column is constant. The matrix is symmetric, so only the upper triangle
    is computed.
    """
    numeric_cols = numeric_columns(table)
    pairs = list(combinations_with_replacement(numeric_cols, 2))
    pair_structs = (
        F.struct(as_column(x).alias("x"), as_column(y).alias("y")) for x, y in pairs
    )
    r = safe_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    clamped_r = F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
    upper_triangle = (
        cast_to_finite_doubles(table, numeric_cols)
        .select(F.posexplode(F.array(*pair_structs)).alias("pair", "values"))
        .select("pair", "values.*")
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("pair")
        .agg(
            F.count("*").alias("num_pairs"),
            F.when(~is_constant("x") & ~is_constant("y"), clamped_r).alias("r"),
        )
    )
    matrix = create_inline_table(
        table.sparkSession,
        {"pair": "int", "left_column": "string", "right_column": "string"},
        sorted(
            {
                (index, *cell)
                for index, pair in enumerate(pairs)
                for cell in (pair, pair[::-1])
            }
        ),
    )
    on_diagonal = (F.col("left_column") == F.col("right_column")) & F.col(
        "r"
    ).isNotNull()
    return matrix.join(upper_triangle, "pair", "left").select(
        "left_column",
        "right_column",
        F.coalesce("num_pairs", F.lit(0)).alias("num_pairs"),
        F.when(on_diagonal, 1.0).otherwise(F.col("r")).alias("r"),
    )


def preview_raw_records(records: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first records of the raw exports, ordered by file and record number."""
    return (
        records.filter(F.col("record_no") <= num_rows)
        .orderBy("file_id", "record_no")
        .limit(num_rows)
    )


def profile_raw_columns(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Return file, record and non-missing value counts and an inferred type for each raw column.

    No file or record is rejected. A column is 'text' if any value is non-numeric, otherwise 'float'
    if any value is missing or has a decimal point, otherwise 'integer'. ``num_leading`` counts the
    records in which the column comes first, so it sums to the total record count.
    """
    value = null_if_missing(F.get("fields", F.col("place"))).alias("value")
    cells = records.select(
        "fields", F.posexplode("names").alias("place", "column_name")
    )
    header_names = headers.select(
        F.explode(F.array_distinct("names")).alias("column_name")
    )
    counts = (
        cells.select("column_name", "place", value)
        .unionByName(header_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.count_if(F.col("place").isNull()).alias("num_files"),
            F.count("place").alias("num_records"),
            F.count("value").alias("num_filled"),
            F.count_if(is_number(F.col("value"))).alias("num_numeric"),
            F.count_if(F.col("value").contains(".")).alias("num_pointed"),
            F.count_if(F.col("place") == 0).alias("num_leading"),
        )
    )
    inferred_type = (
        F.when(F.col("num_numeric") < F.col("num_filled"), "text")
        .when(
            (F.col("num_filled") < F.col("num_records")) | (F.col("num_pointed") > 0),
            "float",
        )
        .otherwise("integer")
    )
    return counts.withColumn("inferred_type", inferred_type).drop("num_pointed")
