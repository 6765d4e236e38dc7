"""Table schemas and the mapping between column names and CSV headers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

INVOICE_LINES_SCHEMA = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "unit_price": "decimal(18,4)",
    "customer_id": "bigint",
    "country": "string",
}
FEATURES_SCHEMA = {
    "customer_id": "bigint",
    "total_spend": "double",
    "num_orders": "bigint",
    "avg_order_value": "double",
    "recency_days": "bigint",
}
CLUSTERS_SCHEMA = {**FEATURES_SCHEMA, "cluster_no": "int"}
SEGMENTS_SCHEMA = {
    **CLUSTERS_SCHEMA,
    "churn_risk": "string",
    "clv_estimate": "double",
    "segment": "string",
}

MEASURES = ("total_spend", "num_orders", "avg_order_value", "recency_days")
CHARTED_MEASURES = ("total_spend", "recency_days")

# Header names in CSV files: invoice exports, then features and segments, then summaries.
CSV_NAMES = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
    "total_spend": "TotalSpend",
    "num_orders": "NumOrders",
    "avg_order_value": "AvgOrderValue",
    "recency_days": "RecencyDays",
    "cluster_no": "Cluster",
    "churn_risk": "Churn_Risk",
    "clv_estimate": "CLV_Estimate",
    "segment": "Segment",
    "num_customers": "Num_Customers",
    "avg_total_spend": "Avg_TotalSpend",
    "avg_num_orders": "Avg_NumOrders",
    "avg_recency": "Avg_Recency",
    "avg_clv": "Avg_CLV",
    "num_high_churn_risk": "Num_High_ChurnRisk",
}
_STANDARD_NAMES = {header.lower(): name for name, header in CSV_NAMES.items()}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` if it has all ``columns`` (case-sensitive). Extra columns are allowed."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"missing required columns: {', '.join(missing)} (found: {', '.join(df.columns)})"
        )
    return df


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def standard_name(name: str) -> str:
    """Normalise a column name such as ``TotalSpend``, ``totalspend`` or ``TOTAL_SPEND``."""
    return _STANDARD_NAMES.get(name.lower(), name.lower())


def with_standard_names(df: DataFrame) -> DataFrame:
    """Lower-case all column names and map known CSV headers to their standard names."""
    return df.toDF(*map(standard_name, df.columns))


def with_csv_names(df: DataFrame) -> DataFrame:
    """Rename columns to their CSV headers. Unmapped columns keep their names."""
    return df.toDF(*(CSV_NAMES.get(name, name) for name in df.columns))
