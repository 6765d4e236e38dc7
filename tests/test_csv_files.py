import math

import pytest

from tests.support import features_table, collect_sorted_rows
from tillscope.schema import FEATURES_SCHEMA, SEGMENTS_SCHEMA, MissingColumnsError
from tillscope.sources.csv_files import read_csv, write_csv
from tillscope.sources.inputs import read_customers
from tillscope.sources.tables import ParquetTable
from tillscope.workspace import create_inline_table

FEATURES_HEADER = "CustomerID,TotalSpend,NumOrders,AvgOrderValue,RecencyDays"


def test_round_trip_preserves_strings_and_numbers(spark, folder):
    texts = [
        " a ",
        "a,b",
        '"',
        '"a"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "#",
        "é",
        "é",
        "常",
        "na",
    ]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, 1e22]
    rows = [
        (2**63 - 1 - n, numbers[n % 4], n, -0.5, None, -n, text, 1 / 3, text * 3000)
        for n, text in enumerate(texts)
    ] + [(None,) * 9] * 2
    df = create_inline_table(spark, SEGMENTS_SCHEMA, rows)
    write_csv(df, folder)
    assert read_csv(spark, folder).dtypes == df.dtypes
    assert collect_sorted_rows(read_csv(spark, folder)) == collect_sorted_rows(df)


def test_write_overwrites_output_and_sorts_across_part_files(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    path = tmp_path / "new" / "features"
    write_csv(features_table(spark, [(99, 1.0, 1, 1.0, 1)]), str(path))
    rows = [(customer_id, 1.5, 0, math.inf, None) for customer_id in range(20, 0, -1)]
    write_csv(features_table(spark, rows), str(path), sort_by="customer_id")

    parts = [part.read_text().splitlines() for part in sorted(path.glob("part-*"))]
    assert len(parts) > 1
    assert {part[0] for part in parts} == {FEATURES_HEADER}
    assert [row for part in parts for row in part[1:]] == [
        f"{n},1.5,0,," for n in range(1, 21)
    ]


def test_large_labelled_file_is_split_into_partitions(spark, tmp_path, setting):
    path = tmp_path / "segments.csv"
    path.write_text("CustomerID,Churn_Risk,Segment\n" + '1,High,"a ""b"", c"\n' * 1000)
    setting("spark.sql.files.maxPartitionBytes", 4000)
    result_df = read_csv(spark, str(path))
    assert result_df.rdd.getNumPartitions() > 3
    assert collect_sorted_rows(result_df) == [(1, "High", 'a "b", c')] * 1000


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_csv(features_table(spark, []), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_empty_dataframe_is_written_with_header(spark, folder):
    write_csv(features_table(spark, []), folder, sort_by="customer_id")
    assert read_csv(spark, folder).dtypes == list(FEATURES_SCHEMA.items())


def test_read_resolves_columns_by_name_and_accepts_float_ids(spark, tmp_path):
    path = tmp_path / "features.csv"
    header = "RecencyDays,customerid,AvgOrderValue,NumOrders,TotalSpend"
    path.write_text(f"{header}\r\n3.0,17.0,inf,0,NA\r\n")
    assert collect_sorted_rows(read_customers(spark, str(path)), *FEATURES_SCHEMA) == [
        (17, None, 0, None, 3)
    ]


def test_read_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CustomerID,NumOrders\n1,2\n")
    (tmp_path / "b.csv").write_text("NumOrders,CustomerID\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_invalid_input_raises_descriptive_error(spark, tmp_path):
    path = tmp_path / "features.csv"
    with pytest.raises(FileNotFoundError, match="input not found"):
        read_customers(spark, str(path))
    path.write_text("CustomerID\n1\n")
    with pytest.raises(MissingColumnsError, match="total_spend"):
        read_customers(spark, str(path))
    path.write_text(f"{FEATURES_HEADER}\n1,much,1,1,1\n")
    with pytest.raises(Exception, match="total_spend is no double: much"):
        read_customers(spark, str(path)).collect()


def test_read_rejects_partially_written_output(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "part-0.csv").write_text(f"{FEATURES_HEADER}\n1,1,1,1,1\n")
    with pytest.raises(FileNotFoundError, match="half written"):
        read_customers(spark, str(tmp_path))


def test_read_supports_csv_parquet_and_table_sources(spark, folder):
    features_df = features_table(spark, [(1, 2.0, 1, 2.0, 5)])
    table = ParquetTable(spark, f"{folder}/table")
    table.replace(features_df)
    write_csv(features_df, f"{folder}/text")
    features_df.write.parquet(f"{folder}/columns", partitionBy="num_orders")
    for source in (table, table.path, f"{folder}/text", f"{folder}/columns"):
        assert collect_sorted_rows(
            read_customers(spark, source), *FEATURES_SCHEMA
        ) == collect_sorted_rows(features_df)
