"""Parse CSV strings into typed values. Input is not trimmed, and malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in CSV files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

_NUMBER_PATTERN = r"\A-?\d+(?:\.\d+)?\z"
_INTEGER_PATTERN = r"\A-?\d+(?:\.0+)?\z"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_US_TIMESTAMP_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)\z"


def null_if_missing(text: Column) -> Column:
    """Replace any value in ``NULL_TOKENS`` with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def is_number(text: Column) -> Column:
    """Check whether the text is digits with an optional minus sign and fractional part."""
    return text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column, data_type: str) -> Column:
    """Parse the text as a number of type ``data_type``."""
    return F.when(is_number(text), text.try_cast(data_type))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse the text as an integer. ``17.0`` is accepted; ``17.5`` becomes null."""
    return F.when(
        text.rlike(_INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast(data_type),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm`` as a timezone-naive timestamp."""
    normalized = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(_US_TIMESTAMP_PATTERN),
        F.regexp_replace(text, _US_TIMESTAMP_PATTERN, "$3-$1-$2 $4"),
    )
    return normalized.try_cast("timestamp_ntz")
