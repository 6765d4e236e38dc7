"""Backfill job for month-end feature snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.history import build_monthly_snapshots
from tillscope.sources.files import require_safe_overwrite
from tillscope.workspace import materialize_as_parquet


def backfill_snapshots(
    lines: DataFrame, output: str, months: Sequence[date] = ()
) -> DataFrame:
    """Write month-end features to ``<output>/snapshots`` and return the month-partitioned table.

    A full backfill overwrites the whole table, dropping partitions that no longer have source
    lines. If ``months`` is given (any date within each month), only those partitions are
    overwritten, even when the result is empty, and lines after the last month are not read.
    Refuses to overwrite a path that contains anything other than snapshots.
    """
    spark = lines.sparkSession
    path = f"{output}/snapshots"
    require_safe_overwrite(spark, path, "month=*")
    if months:
        months = sorted({day.replace(day=1) for day in months})
        end_exclusive = F.add_months(F.lit(months[-1]), 1).cast("timestamp_ntz")
        snapshots = build_monthly_snapshots(
            lines.filter(F.col("invoice_date") < end_exclusive)
        )
        snapshots = materialize_as_parquet(
            snapshots.filter(F.col("month").isin(*months))
        )
        for month in months:
            partition = snapshots.filter(F.col("month") == month).drop("month")
            partition.write.parquet(f"{path}/month={month}", mode="overwrite")
    else:
        snapshots = build_monthly_snapshots(lines)
        writer = snapshots.write.option("partitionOverwriteMode", "static")
        writer.parquet(path, mode="overwrite", partitionBy="month")
    return spark.read.schema(snapshots.schema).parquet(path).select(*snapshots.columns)
