"""Reconstruct the cluster membership history (SCD Type 2) that upserts overwrite."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.workspace import materialize

UPDATE_IDS_PER_BLOCK = 2**20

_BLOCK = ["customer_id", "block"]
_BEFORE_ALL_UPDATES = -(2**63)


def build_membership_periods(clusters: DataFrame, updates: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive versions with the same ``cluster_no`` into periods.

    A customer's versions are the stored row followed by the updates in ``update_id`` order, and the
    comparison is null-safe. ``period_no`` starts at 1. ``valid_from`` is the date the period's first
    version was written (null for the stored row), ``valid_to`` is the start of the next period, and
    ``is_current`` flags the last one.

    Changes are detected within blocks of update ids, which are then linked using one summary row
    per block. This avoids sorting all of a heavily updated customer's versions in a single task.
    """
    update_id = F.col("update_id")
    block = (update_id - F.pmod(update_id, UPDATE_IDS_PER_BLOCK) + 1).alias("block")
    stored = clusters.select(
        "customer_id", F.lit(_BEFORE_ALL_UPDATES).alias("block"), "cluster_no"
    )
    versions = updates.select(
        "customer_id", block, "cluster_no", update_id, "written_on"
    ).unionByName(stored, allowMissingColumns=True)
    block_window = Window.partitionBy(*_BLOCK).orderBy(update_id)
    changes = materialize(
        versions.withColumn("cluster", F.struct("cluster_no"))
        .withColumn(
            "is_same", F.lag("cluster").over(block_window).eqNullSafe(F.col("cluster"))
        )
        .filter("NOT is_same")
        .withColumn("place", F.row_number().over(block_window))
        .withColumn("next_change", F.lead("written_on").over(block_window))
    )
    period_no = (F.col("periods_before") + F.col("place") - F.col("continued")).cast(
        "int"
    )
    return (
        changes.join(_link_adjacent_blocks(changes), _BLOCK)
        .filter(F.col("place") > F.col("continued"))
        .select(
            "customer_id",
            period_no.alias("period_no"),
            "cluster_no",
            F.col("written_on").alias("valid_from"),
            F.coalesce("next_change", "later_start").alias("valid_to"),
            (period_no == F.col("periods")).alias("is_current"),
        )
    )


def _link_adjacent_blocks(changes: DataFrame) -> DataFrame:
    """Return one summary row per block, used to merge periods across block boundaries.

    ``continued`` is 1 if the block's first run extends the previous block's last period. The other
    columns hold the customer's preceding and total period counts, and the next period's start date.
    """
    customer_window = Window.partitionBy("customer_id")
    ordered_window = customer_window.orderBy("block")
    later_blocks_window = customer_window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = (
        F.lag("last_cluster").over(ordered_window).eqNullSafe(F.col("first.cluster"))
    )
    num_new_periods = F.col("runs") - F.col("continued")
    first_period_start = F.expr(
        "if(continued = 1, first.next_change, first.written_on)"
    )
    return (
        changes.groupBy(*_BLOCK)
        .agg(
            F.count("*").alias("runs"),
            F.min_by(F.struct("cluster", "written_on", "next_change"), "place").alias(
                "first"
            ),
            F.max_by("cluster", "place").alias("last_cluster"),
        )
        .withColumn("continued", is_continuation.cast("int"))
        .select(
            *_BLOCK,
            "continued",
            (F.sum(num_new_periods).over(ordered_window) - num_new_periods).alias(
                "periods_before"
            ),
            F.sum(num_new_periods).over(customer_window).alias("periods"),
            F.last(first_period_start, ignorenulls=True)
            .over(later_blocks_window)
            .alias("later_start"),
        )
    )
