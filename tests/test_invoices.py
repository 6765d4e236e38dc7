"""Tests for parsing raw records into typed rows. Inline CSV data and its errors are synthetic."""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import HEADER, create_files_df, collect_sorted_rows
from tillscope.functions.text import NULL_TOKENS
from tillscope.operators.profiling import profile_raw_columns
from tillscope.queries import ingest, streams
from tillscope.sources.invoices import InvoiceFiles
from tillscope.sources.raw_exports import exports_from_table

NUMBER_PATTERN = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def parse_files(spark, *contents):
    return InvoiceFiles.parse(exports_from_table(create_files_df(spark, *contents)))


def parse_single_file(spark, *records):
    return parse_files(spark, "\n".join([HEADER, *records]))


def test_columns_are_resolved_by_name_per_file(spark):
    reordered_header = ",".join(["Till", *reversed(HEADER.split(","))])
    files = parse_files(
        spark,
        f'{HEADER}\n7,A1," café, 7""",2,3/10/2024 2:30,0.001,17,Arden',
        f'{reordered_header}\r\n4,Arden,17.0,0.001,2024-03-10 02:30:00,2.00," café, 7""",A1,7\r\n',
    )
    timestamp = datetime(2024, 3, 10, 2, 30)
    price = Decimal("0.001")
    values = ("7", "A1", ' café, 7"', 2, timestamp, price, 17, "Arden")
    assert collect_sorted_rows(files.lines()) == [(0, *values), (1, *values)]


def test_missing_values_parse_as_null_and_are_not_quarantined(spark):
    lines_df = parse_single_file(spark, 'NA,N/A,"NULL",null,NaN,nan,"",', '""').lines()
    assert collect_sorted_rows(lines_df) == [(0, *[None] * 8)] * 2


def test_bad_record_reports_first_failed_validation(spark):
    files = parse_single_file(
        spark,
        "1,A,d,six,never,free,guest,Arden,",
        "1,A,d,six,never,free,17.5,Arden",
        "1,A,d, 6,never,free,17,Arden",
        "",
        '1,A,d,6,never,"1\n",17,Arden',
        "1,A,d,6,never,1e3,17,Arden",
        "1,A,d,6,never,1,17,Arden",
        "1,A,d,6,never,1,,Arden",
    )
    assert collect_sorted_rows(
        files.bad_records(), "record_no", "reason", "bad_value"
    ) == [
        (1, "extra_fields", None),
        (2, "customer_id", "17.5"),
        (3, "quantity", " 6"),
        (4, "unit_price", "1\n"),
        (5, "unit_price", "1e3"),
        (6, "invoice_date", "never"),
    ]
    assert collect_sorted_rows(files.lines(), "customer_id", "invoice_date") == [
        (None, None)
    ]
    last_bad_record = files.bad_records().filter("record_no = 6").first()
    assert last_bad_record.fields == "1,A,d,6,never,1,17,Arden".split(",")


def test_invalid_timestamps_and_unsupported_formats_are_rejected(spark):
    timestamps = [
        "2/30/2024 1:00",
        "13/1/2024 1:00",
        "1/1/2024 24:00",
        "1/1/24 1:00",
        "1/1/2024 1:5",
        "1/1/0000 1:00",
        "2024-01-01",
        "2024-1-1 01:00:00",
        "2024-01-01T01:00:00",
        "2024-01-01 01:00:60",
    ]
    files = parse_single_file(spark, *(f"1,A,d,1,{ts},1,17,Arden" for ts in timestamps))
    assert collect_sorted_rows(files.bad_records(), "bad_value") == [
        (ts,) for ts in sorted(timestamps)
    ]


def test_files_missing_required_columns_are_rejected(spark):
    invalid_header = HEADER.replace("InvoiceNo", "invoiceno").replace(
        ",Country", ", Country"
    )
    files = parse_files(spark, f"{HEADER},Till", f"{invalid_header}\n1,A", "")
    assert collect_sorted_rows(files.header_check().drop("file_name")) == [
        (0, 9, 1, "", True),
        (1, 8, 2, "InvoiceNo,Country", False),
        (2, 0, 0, HEADER, False),
    ]
    assert collect_sorted_rows(files.rejected_files(), "file_id", "reason") == [
        (1, "missing_columns"),
        (2, "empty_file"),
    ]
    assert files.records.isEmpty()


def test_raw_column_profile_includes_invalid_files_and_records(spark):
    raw = exports_from_table(
        create_files_df(spark, "a,b,c,d\n1,1.0,1,x,extra\n-2,2", "a,e", "")
    )
    assert collect_sorted_rows(
        profile_raw_columns(raw.headers, raw.records).drop("num_leading")
    ) == [
        ("a", 2, 2, 2, 2, "integer"),
        ("b", 1, 2, 2, 2, "float"),
        ("c", 1, 2, 1, 1, "float"),
        ("d", 1, 2, 1, 0, "text"),
        ("e", 1, 0, 0, 0, "integer"),
    ]


class ReferenceParser:
    """Parse the invoice files record by record with the standard library to get expected results."""

    def __init__(self, data_dir):
        self.accepted = {}
        self.lines = []
        self.bad = []
        self.values = defaultdict(list)
        for file in pq.read_table(f"{data_dir}/invoice_files.parquet").to_pylist():
            buffer = io.StringIO(file["file_bytes"].decode("latin-1"), newline="")
            header, *records = [record for record in csv.reader(buffer) if record] or [
                []
            ]
            self.accepted[file["file_id"]] = set(HEADER.split(",")) <= set(header)
            for record_no, fields in enumerate(records, 1):
                record = {
                    n: value
                    for n, value in zip(header, fields)
                    if value not in NULL_TOKENS
                }
                for name in header:
                    self.values[name].append(record.get(name))
                if self.accepted[file["file_id"]]:
                    self._add(
                        file["file_id"], record_no, record, len(fields) > len(header)
                    )

    def _add(self, file_id, record_no, record, has_extra_fields):
        if has_extra_fields:
            return self.bad.append((file_id, record_no, "extra_fields", None))
        for name, reason, parse in [
            ("CustomerID", "customer_id", self._whole),
            ("Quantity", "quantity", self._whole),
            ("UnitPrice", "unit_price", self._number),
            ("InvoiceDate", "invoice_date", self._time),
        ]:
            raw_value = record.get(name)
            record[name] = raw_value and parse(raw_value)
            skip_validation = name == "InvoiceDate" and record["CustomerID"] is None
            if raw_value and record[name] is None and not skip_validation:
                return self.bad.append((file_id, record_no, reason, raw_value))
        return self.lines.append((file_id, *map(record.get, HEADER.split(","))))

    @staticmethod
    def _number(text):
        return Decimal(text) if NUMBER_PATTERN.fullmatch(text) else None

    def _whole(self, text):
        number = self._number(text)
        return int(number) if number is not None and number % 1 == 0 else None

    @staticmethod
    def _time(text):
        try:
            return datetime.strptime(
                text, "%m/%d/%Y %H:%M" if "/" in text else "%Y-%m-%d %H:%M:%S"
            )
        except ValueError:
            return None


@pytest.fixture(scope="module")
def plain(medium_data):
    return ReferenceParser(medium_data)


def test_parsed_lines_match_reference(spark, medium_data, plain):
    assert Counter(
        collect_sorted_rows(ingest.read_invoice_files(spark, medium_data))
    ) == Counter(plain.lines)


def test_quarantine_matches_reference(spark, medium_data, plain):
    assert collect_sorted_rows(
        ingest.invoice_record_quarantine(spark, medium_data)
    ) == sorted(plain.bad)


def test_header_check_matches_reference(spark, medium_data, plain):
    header_check_df = ingest.invoice_header_check(spark, medium_data)
    assert (
        dict(collect_sorted_rows(header_check_df, "file_id", "accepted"))
        == plain.accepted
    )


def test_column_profile_matches_reference(spark, medium_data, plain):
    profile_df = ingest.raw_export_inspection(spark, medium_data).filter(
        "num_records > 0"
    )
    non_null_values = {
        name: list(filter(None, values)) for name, values in plain.values.items()
    }
    assert collect_sorted_rows(
        profile_df, "column_name", "num_records", "num_filled", "num_numeric"
    ) == [
        (
            name,
            len(plain.values[name]),
            len(values),
            len(list(filter(NUMBER_PATTERN.fullmatch, values))),
        )
        for name, values in sorted(non_null_values.items())
    ]


def test_streaming_ingest_ledger_matches_reference(spark, medium_data, plain):
    amounts = Counter()
    for file_id, *_, quantity, _, price, _, _ in plain.lines:
        amounts[file_id] += (quantity or 0) * (price or 0)
    loaded_counts, bad_counts = (
        Counter(row[0] for row in rows) for rows in (plain.lines, plain.bad)
    )
    assert collect_sorted_rows(
        streams.stream_invoice_file_ingest(spark, medium_data)
    ) == [
        (
            file_id,
            accepted,
            loaded_counts[file_id],
            bad_counts[file_id],
            float(amounts[file_id]),
        )
        for file_id, accepted in sorted(plain.accepted.items())
    ]


def test_features_job_matches_reference(spark, medium_data, plain):
    spend, orders = Counter(), defaultdict(set)
    for _, invoice_no, _, _, quantity, _, price, customer_id, _ in plain.lines:
        spend[customer_id] += (quantity or 0) * (price or 0)
        orders[customer_id].add(invoice_no)
    features_df = ingest.customer_features_job(spark, medium_data)
    assert collect_sorted_rows(
        features_df, "customer_id", "total_spend", "num_orders"
    ) == [
        (customer_id, float(spend[customer_id]), len(orders[customer_id] - {None}))
        for customer_id in sorted(orders.keys() - {None})
    ]
