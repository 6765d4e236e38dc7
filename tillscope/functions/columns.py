"""Helpers for column references."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return the value as a Column, quoting names so dots and spaces are treated literally."""
    if isinstance(value, str):
        return F.col("`" + value.replace("`", "``") + "`")
    return value
