"""Customer features, segments and churn risk from invoice lines, on Apache Spark."""

__version__ = "0.1.0"
