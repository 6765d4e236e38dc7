"""Type casting helpers for conforming DataFrames to a table schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import as_column
from tillscope.functions.numbers import null_if_non_finite
from tillscope.functions.text import parse_integer
from tillscope.operators.reshape import numeric_columns
from tillscope.schema import require_columns

_INTEGER_TYPES = ("int", "bigint")
_FLOAT_TYPES = ("float", "double")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return df.withColumns(
        {
            name: null_if_non_finite(name)
            for name, dtype in df.dtypes
            if dtype in _FLOAT_TYPES
        }
    )


def safe_cast(df: DataFrame, name: str, data_type: str) -> Column:
    """Cast column ``name`` to ``data_type``, returning null on failure or integer truncation."""
    value = as_column(name)
    source_type = dict(df.dtypes)[name]
    if source_type == data_type:
        return value
    if data_type not in _INTEGER_TYPES:
        return value.try_cast(data_type)
    if source_type == "string":
        return parse_integer(value, data_type)
    return F.when(value.try_cast(data_type) == value, value.try_cast(data_type))


def is_lossy_cast(df: DataFrame, name: str, data_type: str) -> Column:
    """Flag non-null values in column ``name`` that :func:`safe_cast` would turn into null."""
    return as_column(name).isNotNull() & safe_cast(df, name, data_type).isNull()


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns listed in ``types``, failing the job if a value cannot be cast."""

    def cast_or_raise(name: str) -> Column:
        error_message = F.concat(
            F.lit(f"{name} is no {types[name]}: "), as_column(name).cast("string")
        )
        return F.when(
            is_lossy_cast(df, name, types[name]), F.raise_error(error_message)
        ).otherwise(safe_cast(df, name, types[name]))

    return df.withColumns(
        {
            name: cast_or_raise(name)
            for name, dtype in df.dtypes
            if types.get(name, dtype) != dtype
        }
    )


def cast_to_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast any non-numeric ``columns`` to bigint if all their values are integers, else to double.

    Raises ``ValueError`` with an example if a column contains a non-numeric value.
    """
    non_numeric = [
        name
        for name in columns
        if name not in numeric_columns(require_columns(df, columns))
    ]
    if not non_numeric:
        return df
    df = df.withColumns({name: as_column(name).cast("string") for name in non_numeric})

    def find_invalid(name: str, data_type: str) -> Column:
        return F.min(F.when(is_lossy_cast(df, name, data_type), as_column(name)))

    invalid_df = df.select(
        *(
            F.struct(find_invalid(n, "double"), find_invalid(n, "bigint"))
            for n in non_numeric
        )
    )
    types = {}
    for name, (invalid_number, invalid_integer) in zip(non_numeric, invalid_df.first()):
        if invalid_number is not None:
            raise ValueError(f"{name} must be numeric, but holds {invalid_number!r}")
        types[name] = "bigint" if invalid_integer is None else "double"
    return cast_columns(df, types)


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in ``schema``, in order, cast to their declared types."""
    return cast_columns(require_columns(df, schema), schema).select(
        *map(as_column, schema)
    )
