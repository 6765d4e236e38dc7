"""Arithmetic on timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillscope.functions.columns import ColumnOrName, as_column


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``; e.g. 23:00 to 01:00 is 0."""
    return F.extract(F.lit("DAY"), as_column(end) - as_column(start)).cast("bigint")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(as_column(timestamp).cast("date"), "month")
