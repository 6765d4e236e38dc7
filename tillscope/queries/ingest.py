"""Queries on the raw CSV exports in ``invoice_files``."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans.ingest import FEATURES_CSV, build_features, inspect_exports
from tillscope.sources.catalog import table_path
from tillscope.sources.csv_files import read_csv
from tillscope.sources.inputs import read_invoices
from tillscope.sources.tables import publish
from tillscope.workspace import new_run_folder


def _exports(data_dir: str) -> str:
    return table_path(data_dir, "invoice_files")


def read_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed invoice lines from all accepted files."""
    return read_invoices(spark, _exports(data_dir)).lines()


def invoice_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns missing from each file's header."""
    return read_invoices(spark, _exports(data_dir)).header_check().drop("file_name")


def invoice_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail to parse and return their location, reason and invalid value."""
    bad_records = read_invoices(spark, _exports(data_dir)).bad_records()
    quarantine = publish(bad_records, new_run_folder(spark))
    return quarantine.select("file_id", "record_no", "reason", "bad_value")


def raw_export_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column before cleaning: row count, filled count and inferred type."""
    return inspect_exports(spark, _exports(data_dir)).columns


def customer_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the features job and read back its CSV output."""
    output = new_run_folder(spark)
    build_features(spark, _exports(data_dir), output)
    return read_csv(spark, f"{output}/{FEATURES_CSV}")
