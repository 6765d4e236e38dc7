"""Shared test data builders and assertion helpers."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from tillscope.schema import FEATURES_SCHEMA, INVOICE_LINES_SCHEMA, MEASURES
from tillscope.workspace import create_inline_table

DELIVERED_LINES_SCHEMA = {**INVOICE_LINES_SCHEMA, "delivered_on": "date"}
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
FILES_SCHEMA = {"file_id": "bigint", "file_name": "string", "file_bytes": "binary"}


def line(
    customer_id,
    invoice_no,
    timestamp,
    price="1",
    quantity=1,
    country="Arden",
    delivered="2030-01-01",
):
    """Build an invoice line row matching ``DELIVERED_LINES_SCHEMA``."""
    return (
        invoice_no,
        "A1",
        "mug",
        quantity,
        timestamp and datetime.fromisoformat(timestamp),
        price and Decimal(price),
        customer_id,
        country,
        date.fromisoformat(delivered),
    )


def create_lines_df(spark, *rows):
    return create_inline_table(spark, DELIVERED_LINES_SCHEMA, rows)


def create_files_df(spark, *texts, first_id=0):
    rows = [
        (n, f"{n}.csv", text.encode("latin-1"))
        for n, text in enumerate(texts, first_id)
    ]
    return create_inline_table(spark, FILES_SCHEMA, rows)


def generate_clustered_customers(num_clusters=4, cluster_size=25, seed=1):
    """Generate feature rows in compact, well-separated clusters ordered by ID and spend."""
    rng = np.random.default_rng(seed)
    centroids = [
        (100, 2, 50, 300),
        (2e3, 40, 50, 20),
        (4e3, 3, 900, 30),
        (9e3, 20, 400, 200),
    ]
    return [
        (
            cluster_no * cluster_size + i,
            spend + rng.normal(0, 20),
            num_orders + int(rng.integers(2)),
            order_value + rng.normal(0, 5),
            recency + int(rng.integers(5)),
        )
        for cluster_no, (spend, num_orders, order_value, recency) in enumerate(
            centroids[:num_clusters]
        )
        for i in range(cluster_size)
    ]


def features_table(spark, rows):
    return create_inline_table(spark, FEATURES_SCHEMA, rows)


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def read_csv_lines(output_dir):
    """Return the header of a CSV output followed by its data rows in part-file order."""
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(output_dir).glob("part-*"))
    ]
    return [parts[0][0], *(row for part in parts for row in part[1:])]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert equal column names, types and rows, ignoring row order. Doubles use a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    sort_cols = [
        name for name in actual.column_names if name not in double_cols
    ] + double_cols

    def to_sorted_pandas(table):
        pdf = table.to_pandas(integer_object_nulls=True)
        sort_keys = pdf.round(dict.fromkeys(double_cols, 6))
        return pdf.loc[sort_keys.sort_values(sort_cols).index].reset_index(drop=True)

    pd.testing.assert_frame_equal(
        to_sorted_pandas(actual), to_sorted_pandas(expected), rtol=1e-7, atol=1e-9
    )


def z_score_matrix(customers: pd.DataFrame) -> np.ndarray:
    values = customers[list(MEASURES)].to_numpy(float)
    has_variance = np.ptp(values, axis=0) > 0
    return (values - values.mean(axis=0)) / np.where(
        has_variance, values.std(axis=0), np.inf
    )


def squared_distance_matrix(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def filter_complete_rows(customers: pd.DataFrame) -> pd.DataFrame:
    return customers[np.isfinite(customers[list(MEASURES)].to_numpy(float)).all(axis=1)]


def assert_valid_kmeans_clusters(customers: pd.DataFrame, label_col="cluster_no", k=4):
    """Assert that complete rows form converged k-means clusters, numbered by mean spend."""
    complete_rows = filter_complete_rows(customers)
    assert customers[label_col].notna().sum() == len(complete_rows)
    labels = complete_rows[label_col].to_numpy(int)
    points = z_score_matrix(complete_rows)
    assert set(labels) == set(range(k))
    centroids = np.array(
        [points[labels == cluster_no].mean(axis=0) for cluster_no in range(k)]
    )
    distances = squared_distance_matrix(points, centroids)
    assert (np.diff(centroids[:, 0]) >= -1e-12).all()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[np.arange(len(labels)), labels].sum() <= 0.7 * (points**2).sum()
