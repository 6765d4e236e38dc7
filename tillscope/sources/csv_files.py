"""Read and write the UTF-8 CSV files that pass features, segments and summaries between jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.columns import as_column
from tillscope.functions.csv_text import ends_inside_quotes
from tillscope.functions.text import null_if_missing
from tillscope.operators.conversion import cast_columns, nullify_non_finite
from tillscope.schema import SEGMENTS_SCHEMA, with_csv_names, with_standard_names
from tillscope.sources.files import Folder, require_input, require_safe_overwrite

_KNOWN_TYPES = {
    **SEGMENTS_SCHEMA,
    "num_customers": "bigint",
    "avg_total_spend": "double",
    "avg_num_orders": "double",
    "avg_recency": "double",
    "avg_clv": "double",
    "num_high_churn_risk": "bigint",
    "k": "int",
    "inertia": "double",
}


def write_csv(df: DataFrame, path: str, sort_by: str | None = None) -> None:
    """Overwrite an intermediate CSV output, using header names such as ``CustomerID``.

    With ``sort_by``, rows are globally sorted when the part files are read in name order.
    """
    output_df = df.orderBy(sort_by) if sort_by else df
    write_report(with_csv_names(output_df), path)


def write_report(df: DataFrame, path: str, folders_by: Sequence[str] = ()) -> None:
    """Overwrite the CSV output at ``path`` with a folder of part files, each with a header row.

    Only a previous CSV output is overwritten. A path containing anything else is rejected, so an
    incorrect argument cannot destroy data. NaN and infinities are written as nulls.
    """
    partition_patterns = (f"{name}=*" for name in folders_by)
    require_safe_overwrite(df.sparkSession, path, "part-*.csv", *partition_patterns)
    nullify_non_finite(df).write.partitionBy(*folders_by).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a ``_SUCCESS`` marker."""
    return Folder(spark, path).exists("_SUCCESS")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or part files with the same header, as string columns with standard names."""
    require_input(spark, path)
    options = {"header": True, "escape": '"', "enforceSchema": False}
    df = spark.read.csv(path, multiLine=True, **options)
    names = with_standard_names(df).columns
    all_numeric = all(_KNOWN_TYPES.get(name, "string") != "string" for name in names)
    if (
        all_numeric
        or spark.read.text(path).filter(ends_inside_quotes(F.col("value"))).isEmpty()
    ):
        # There are no multiline fields, so even a single large file can be split across tasks.
        df = spark.read.csv(path, schema=df.schema, **options)
    return df.toDF(*names).withColumns(
        {name: null_if_missing(as_column(name)) for name in names}
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a features, segments or summary CSV and cast known columns. Others remain strings.

    All columns are optional, and IDs may be written as ``17.0``. NaN and infinities become null.
    """
    return nullify_non_finite(cast_columns(read_csv_text(spark, path), _KNOWN_TYPES))
