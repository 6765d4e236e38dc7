"""Ingestion jobs for raw CSV exports."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillscope.operators.features import customer_features
from tillscope.operators.profiling import preview_raw_records, profile_raw_columns
from tillscope.parallel import run_concurrently
from tillscope.sources.csv_files import write_csv
from tillscope.sources.inputs import read_exports, read_invoices
from tillscope.sources.tables import publish
from tillscope.workspace import (
    materialize_statistics,
    materialize,
    materialize_as_parquet,
)

log = logging.getLogger(__name__)

FEATURES_CSV = "customer_features"


@dataclass(frozen=True)
class ExportInspection:
    """Profile of raw exports: column statistics, record and column counts, and a preview."""

    columns: DataFrame
    num_records: int
    num_columns: int
    first_records: list[Row]


@dataclass(frozen=True)
class FeaturesRunResult:
    """The features written by a run, with its input, rejection and output counts."""

    features: DataFrame
    lines_read: int
    bad_records: int
    rejected_files: int
    customers_written: int


def inspect_exports(spark: SparkSession, exports_path: str) -> ExportInspection:
    """Profile raw exports before any cleaning, without assuming a schema."""
    raw = read_exports(spark, exports_path)
    profile, first_records = run_concurrently(
        lambda: materialize_statistics(profile_raw_columns(raw.headers, raw.records)),
        lambda: preview_raw_records(raw.records).collect(),
    )
    num_records, num_columns = profile.select(
        F.sum("num_leading"), F.count("*")
    ).first()
    result = ExportInspection(
        profile.drop("num_leading"), num_records or 0, num_columns, first_records
    )
    log.info(
        "%s holds %d records in %d columns",
        exports_path,
        result.num_records,
        result.num_columns,
    )
    return result


def build_features(
    spark: SparkSession, exports_path: str, output: str
) -> FeaturesRunResult:
    """Build the features CSV from raw exports, sorted by customer.

    Writes ``customer_features`` and the ``rejected_files`` and ``quarantine`` tables under
    ``output``. Records are parsed only once.
    """
    files = read_invoices(spark, exports_path)
    # Null out the product and country columns: they are most of the bytes and no feature uses them.
    unused_cols = dict.fromkeys(
        ("stock_code", "description", "country"), F.lit(None).cast("string")
    )
    records, num_rejected_files = run_concurrently(
        lambda: materialize_as_parquet(files.records.withColumns(unused_cols)),
        lambda: publish(files.rejected_files(), f"{output}/rejected_files").count(),
    )
    parsed = replace(files, records=records)
    features, num_lines, num_bad_records = run_concurrently(
        lambda: materialize(customer_features(parsed.lines())),
        lambda: parsed.lines().count(),
        lambda: publish(parsed.bad_records(), f"{output}/quarantine").count(),
    )
    num_customers, _ = run_concurrently(
        features.count,
        lambda: write_csv(features, f"{output}/{FEATURES_CSV}", "customer_id"),
    )

    log.info("read %d lines and wrote %d customers", num_lines, num_customers)
    if num_rejected_files or num_bad_records:
        log.warning(
            "left out %d files and %d records; see %s",
            num_rejected_files,
            num_bad_records,
            output,
        )
    return FeaturesRunResult(
        features, num_lines, num_bad_records, num_rejected_files, num_customers
    )
