"""Parse Latin-1 CSV text into records and fields.

Spark's CSV reader applies one header to all files, provides no record numbers, and cannot tell an
empty extra field from an absent one. Raw exports need all three capabilities, so they are parsed
with these expressions instead. A quote opens a quoted field only at the start of the field;
elsewhere it is a literal character. An unterminated quoted field extends to the end of the text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All repetition is possessive, so matching neither backtracks nor recurses on long text.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}(?:"|\z)'
_RECORD_PATTERN = rf'(?:\r?\n)*+((?:[^"\r\n]++|{_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++)'
_FIELD_PATTERN = rf',"?((?<="){_QUOTED_CONTENT_PATTERN}(?="(?:,|\z))|(?<=,)[^,]*+)"?'

# Safe as a delimiter because this character cannot occur in Latin-1 text.
_SEPARATOR = "␟"


def first_record(text: Column) -> Column:
    """Return the first record in the text, or null if there is none."""
    return F.nullif(F.regexp_extract(text, rf"\A{_RECORD_PATTERN}", 1), F.lit(""))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(
        rf'\A(?:[^"]++|(?<![^,])"{_QUOTED_CONTENT_PATTERN}"|(?<=[^,])")*+"'
    )


def split_records(text: Column) -> Column:
    """Split the text into records without line terminators, skipping blank lines."""
    return F.regexp_extract_all(text, F.lit(rf"\G{_RECORD_PATTERN}"), 1)


def split_blocks(text: Column, records_per_block: int) -> Column:
    """Split the text into blocks of ``records_per_block`` records; the last may have fewer."""
    return F.regexp_extract_all(
        text, F.lit(rf"\G(?:{_RECORD_PATTERN}){{1,{records_per_block}}}+"), 0
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, preserving whitespace."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1
    )
    unescaped = F.replace(F.array_join(fields, _SEPARATOR), F.lit('""'), F.lit('"'))
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(~record.contains('""'), fields)
        .otherwise(F.split(unescaped, _SEPARATOR))
    )
