"""Deduplication, key validation and change tracking for table upserts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.labels import cluster_label
from tillscope.functions.numbers import safe_divide


def get_latest_per_key(updates: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` per key, preserving its null values.

    Supports streaming input. This is a hash aggregation, so hot keys are reduced before the shuffle.
    """
    value_cols = [name for name in updates.columns if name not in (key, version_col)]
    return updates.groupBy(key).agg(
        *(F.max_by(name, version_col).alias(name) for name in value_cols),
        F.max(version_col).alias(version_col),
    )


def enforce_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows with a lazy assertion that ``key`` is unique and not null."""
    error_message = F.format_string(
        f"{key} must be unique and not null, but got %s", key
    )
    return (
        df.groupBy(key)
        .agg(
            F.count("*").alias("_copies"),
            *(F.first(name).alias(name) for name in df.columns if name != key),
        )
        .filter(
            F.assert_true(
                F.col(key).isNotNull() & (F.col("_copies") == 1), error_message
            ).isNull()
        )
        .select(*df.columns)
    )


def with_key_exists_flag(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the key exists in ``lookup``, which must be unique by ``key``."""
    return df.join(lookup.select(key, F.lit(True).alias(flag_col)), key, "left").fillna(
        False, [flag_col]
    )


def with_upsert_action(
    merged: DataFrame, existing: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Add each row's upsert ``action``: 'inserted', 'updated' or 'kept'."""
    flagged = with_key_exists_flag(merged, existing, key, "_stored")
    flagged = with_key_exists_flag(
        flagged, updates.select(key).distinct(), key, "_sent"
    )
    action = (
        F.when(~F.col("_stored"), "inserted")
        .when(F.col("_sent"), "updated")
        .otherwise("kept")
    )
    return flagged.select(*merged.columns, action.alias("action"))


def count_cluster_transitions(clusters: DataFrame, updates: DataFrame) -> DataFrame:
    """Count customers by their cluster before and after the pending updates.

    New customers have 'absent' as their ``from_cluster``. ``share`` is relative to ``from_cluster``.
    """
    latest_updates = get_latest_per_key(updates, "customer_id", "update_id")
    origins = clusters.select("customer_id", cluster_label().alias("origin"))
    targets = latest_updates.select("customer_id", cluster_label().alias("target"))
    origin_total = F.sum("num_customers").over(Window.partitionBy("from_cluster"))
    return (
        origins.join(targets, "customer_id", "full")
        .groupBy(
            F.coalesce("origin", F.lit("absent")).alias("from_cluster"),
            F.coalesce("target", "origin").alias("to_cluster"),
        )
        .agg(F.count("*").alias("num_customers"))
        .withColumn("share", safe_divide("num_customers", origin_total))
    )
