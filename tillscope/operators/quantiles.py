"""Quantiles that scale to groups of any size.

Spark's exact ``percentile`` buffers a group's values in a single task, and one skewed segment can
hold most customers. This module splits the values into roughly equal-frequency buckets instead.
Bucket counts identify which buckets contain the target ranks; only those are shuffled and sorted.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.numbers import null_if_non_finite
from tillscope.operators.reshape import drop_null_group_keys, unpivot_measures
from tillscope.workspace import build_lookup_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_MIN_BUCKETS = 128


def exact_quantiles(
    table: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return ``num_values`` and exact quantiles for each group and ``measure`` with finite values.

    Quantile p is linearly interpolated at position p * (n - 1) of the sorted values.
    """
    group_keys = [*by, "measure"]
    bucketed_df = _bucketed_values(drop_null_group_keys(table, by), measures, by)
    positions = {name: p * (F.col("num_values") - 1) for name, p in quantiles.items()}
    target_ranks = F.array(
        *(round_fn(pos) for pos in positions.values() for round_fn in (F.floor, F.ceil))
    )

    group_window = Window.partitionBy(*group_keys)
    offset, count = F.col("below"), F.col("count")
    target_buckets = (
        bucketed_df.groupBy(*group_keys, "bucket")
        .count()
        .withColumns(
            {
                "num_values": F.sum(count).over(group_window),
                "below": F.sum(count).over(group_window.orderBy("bucket")) - count,
            }
        )
        .filter(
            F.exists(
                target_ranks, lambda rank: (offset <= rank) & (rank < offset + count)
            )
        )
        .drop("count")
    )
    bucket_window = Window.partitionBy(*group_keys, "bucket").orderBy("value")
    ranked_df = (
        bucketed_df.join(build_lookup_table(target_buckets), [*group_keys, "bucket"])
        .groupBy(*target_buckets.columns, "value")
        .count()
        .withColumn("through", offset + F.sum(count).over(bucket_window))
    )
    return ranked_df.groupBy(*group_keys, "num_values").agg(
        *(
            _interpolate_at_position(position).alias(name)
            for name, position in positions.items()
        )
    )


def approx_quartiles(
    table: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max in a single scan.

    Each quartile's relative rank error is at most ``1 / accuracy``.
    """
    estimates = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    return (
        unpivot_measures(table, measures, by)
        .groupBy(*by, "measure")
        .agg(
            F.count("*").alias("num_values"),
            F.min("value").alias("min_value"),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("value").alias("max_value"),
        )
    )


def _bucketed_values(
    table: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Unpivot the finite values and assign each a ``bucket`` index that increases with the value.

    Bucket boundaries are approximate. They affect load balancing but never the result.
    """
    input_cols = [f"_value{index}" for index in range(len(measures))]
    output_cols = [f"_bucket{index}" for index in range(len(measures))]
    values_df = table.select(
        *by,
        *(
            null_if_non_finite(name).cast("double").alias(alias)
            for name, alias in zip(measures, input_cols)
        ),
    )
    num_buckets = max(
        _MIN_BUCKETS, int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    probabilities = F.expr(
        f"array({', '.join(f'{step / num_buckets!r}D' for step in range(1, num_buckets))})"
    )
    splits_df = values_df.select(
        *(
            F.percentile_approx(name, probabilities, 4 * num_buckets)
            for name in input_cols
        )
    )
    bucketizer = Bucketizer(
        splitsArray=[
            [-math.inf, *sorted(set(splits or [0.0])), math.inf]
            for splits in splits_df.first()
        ],
        inputCols=input_cols,
        outputCols=output_cols,
    )
    measure_structs = (
        F.struct(
            F.lit(name).alias("measure"),
            F.col(value_col).alias("value"),
            F.col(bucket_col).cast("int").alias("bucket"),
        )
        for name, value_col, bucket_col in zip(measures, input_cols, output_cols)
    )
    return (
        bucketizer.transform(values_df)
        .select(*by, F.inline(F.array(*measure_structs)))
        .filter(F.col("value").isNotNull())
    )


def _interpolate_at_position(position: Column) -> Column:
    """Build an aggregate that interpolates at ``position`` using the cumulative count ``through``."""
    lower, upper = (
        F.min(F.when(F.col("through") > round_fn(position), F.col("value")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))
