"""Parse raw exports into typed invoice lines, tracking all bad records and rejected files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.numbers import sum_or_zero
from tillscope.functions.text import (
    null_if_missing,
    parse_number,
    parse_timestamp,
    parse_integer,
)
from tillscope.operators.features import with_line_amount
from tillscope.operators.reshape import with_computed_once
from tillscope.schema import CSV_NAMES, INVOICE_LINES_SCHEMA
from tillscope.sources.raw_exports import RawExports

REQUIRED_HEADERS = tuple(CSV_NAMES[name] for name in INVOICE_LINES_SCHEMA)

# Non-string columns in validation order. The first failure becomes the bad record's reason.
_VALIDATED_COLUMNS = ("customer_id", "quantity", "unit_price", "invoice_date")


@dataclass(frozen=True)
class InvoiceFiles:
    """Input files, split into valid invoice lines, bad records and rejected files.

    A file is accepted if its header has all eight required names. Columns are resolved by name.
    ``records`` holds the parsed records of accepted files; bad records have a ``reason``.
    """

    headers: DataFrame
    records: DataFrame

    @classmethod
    def parse(cls, exports: RawExports) -> "InvoiceFiles":
        """Validate and parse raw exports. Evaluation is lazy."""
        return cls(
            exports.headers,
            _parse_records(exports.records.filter(_has_required_headers())),
        )

    def lines(self) -> DataFrame:
        """Return valid lines with their ``file_id``, including guest purchases and duplicates."""
        return self.records.filter(F.col("reason").isNull()).select(
            "file_id", *INVOICE_LINES_SCHEMA
        )

    def bad_records(self) -> DataFrame:
        """Return records that failed parsing, with their location, reason and raw fields.

        The reason is 'extra_fields' or the first invalid column, whose raw text is ``bad_value``.
        """
        return self.records.filter(F.col("reason").isNotNull()).select(
            "file_id", "file_name", "record_no", "reason", "bad_value", "fields"
        )

    def header_check(self) -> DataFrame:
        """Report each file's missing required columns and whether it is ``accepted``."""
        extra_columns = F.filter("names", lambda name: ~name.isin(*REQUIRED_HEADERS))
        return self.headers.select(
            "file_id",
            "file_name",
            F.size("names").alias("num_columns"),
            F.size(extra_columns).alias("num_extra"),
            F.array_join(_missing_headers(), ",").alias("missing_columns"),
            _has_required_headers().alias("accepted"),
        )

    def rejected_files(self) -> DataFrame:
        """Return the rejected files with their reason: 'empty_file' or 'missing_columns'."""
        reason = F.when(F.col("num_columns") == 0, "empty_file").otherwise(
            "missing_columns"
        )
        return (
            self.header_check()
            .filter(~F.col("accepted"))
            .select("file_id", "file_name", reason.alias("reason"), "missing_columns")
        )

    def ledger(self) -> DataFrame:
        """Return each file's acceptance status, valid and bad record counts, and loaded amount."""
        is_valid = F.col("reason").isNull()
        amount = sum_or_zero(F.when(is_valid, F.col("total_amount")))
        totals = (
            with_line_amount(self.records)
            .groupBy("file_id")
            .agg(
                F.count_if(is_valid).alias("loaded_lines"),
                F.count("reason").alias("bad_records"),
                amount.cast("double").alias("loaded_amount"),
            )
        )
        return (
            self.header_check()
            .select("file_id", "file_name", "accepted")
            .join(totals, "file_id", "left")
            .fillna(0, ["loaded_lines", "bad_records", "loaded_amount"])
        )


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse fields into typed columns and flag bad records with a ``reason``.

    Missing values are allowed, as are unparseable dates on guest purchases, which no metric uses.
    """
    location_columns = ["file_id", "file_name", "record_no"]
    raw = {name: F.col(f"{name}_text") for name in INVOICE_LINES_SCHEMA}
    fields_df = records.select(
        *location_columns,
        "fields",
        (F.size("fields") > F.size("names")).alias("overlong"),
        *(
            _get_field(CSV_NAMES[name]).alias(f"{name}_text")
            for name in INVOICE_LINES_SCHEMA
        ),
    )
    cleaned = {name: null_if_missing(value) for name, value in raw.items()}
    parsed_values = cleaned | {
        "quantity": parse_integer(raw["quantity"]),
        "invoice_date": parse_timestamp(raw["invoice_date"]),
        "unit_price": parse_number(
            raw["unit_price"], INVOICE_LINES_SCHEMA["unit_price"]
        ),
        "customer_id": parse_integer(raw["customer_id"]),
    }
    line = F.struct(*(value.alias(name) for name, value in parsed_values.items()))
    parsed_df = with_computed_once(fields_df, "line", line).select(
        *fields_df.columns, "line.*"
    )

    is_invalid = {
        name: F.col(name).isNull() & cleaned[name].isNotNull()
        for name in _VALIDATED_COLUMNS
    }
    is_invalid["invoice_date"] &= F.col("customer_id").isNotNull()
    reason = F.when(F.col("overlong"), "extra_fields")
    bad_value = F.when(F.col("overlong"), None)
    for name in _VALIDATED_COLUMNS:
        reason = reason.when(is_invalid[name], name)
        bad_value = bad_value.when(is_invalid[name], raw[name])
    return parsed_df.select(
        *location_columns,
        *INVOICE_LINES_SCHEMA,
        reason.alias("reason"),
        bad_value.alias("bad_value"),
        F.when(reason.isNotNull(), F.col("fields")).alias("fields"),
    )


def _missing_headers() -> Column:
    return F.array_except(F.lit(list(REQUIRED_HEADERS)), "names")


def _has_required_headers() -> Column:
    return F.size(_missing_headers()) == 0


def _get_field(header: str) -> Column:
    return F.get("fields", F.array_position("names", header).cast("int") - 1)
