"""File-backed and database-backed tables behave consistently."""

import math

import pandas as pd
import pytest

from tests.support import collect_sorted_rows
from tillscope.sources import tables
from tillscope.sources.files import ConcurrentWriteError, CommitLog
from tillscope.sources.tables import ParquetTable
from tillscope.workspace import create_inline_table

COLUMN_TYPES = {"customer_id": "bigint", "total_spend": "double"}
LARGE_INT = 2**62 + 1


@pytest.fixture
def rows(spark):
    return lambda *values: create_inline_table(spark, COLUMN_TYPES, values)


def test_reads_are_snapshot_isolated(spark, folder, rows):
    table = ParquetTable(spark, folder)
    table.replace(rows((1, 1.0)), {"batch": 1, "source": "a"})
    snapshot_df = table.read()
    old_folders = table.data_folders()
    table.replace(rows((2, 2.0)), {"batch": 2})
    assert collect_sorted_rows(snapshot_df) == [(1, 1.0)]
    assert table.notes() == {"batch": 2, "source": "a"}
    assert table.unused_folders() == old_folders


def test_replace_keys_overwrites_all_rows_with_matching_keys(spark, folder, rows):
    table = ParquetTable(spark, folder)
    table.replace(rows((1, 1.0), (1, 1.5), (2, 2.0)))
    table.replace_keys(rows((1, 3.0), (3, 3.0)), "customer_id")
    table.replace_keys(rows((3, 4.0), (3, 5.0)), "customer_id")
    assert collect_sorted_rows(table.read()) == [(1, 3.0), (2, 2.0), (3, 4.0), (3, 5.0)]

    table.replace_keys(rows((2, 7.0)), "customer_id")
    table.append(rows((2, 8.0), (3, 8.0)))
    table.replace_keys(rows((3, 6.0)), "customer_id")
    table.replace_keys(rows(), "customer_id")
    assert collect_sorted_rows(table.read()) == [(1, 3.0), (2, 7.0), (2, 8.0), (3, 6.0)]
    assert collect_sorted_rows(
        table.read_keys(rows((2, 0.0), (9, 0.0)), "customer_id")
    ) == [(2, 7.0), (2, 8.0)]
    with pytest.raises(ValueError, match="keyed by customer_id"):
        table.replace_keys(rows((2, 7.0)), "total_spend")


def test_single_customer_upsert_rewrites_one_partition(spark, folder, rows):
    table = ParquetTable(spark, folder)
    table.upsert(rows(*((n, 1.0) for n in range(200))), "customer_id")
    old_folders = set(table.data_folders())
    table.upsert(rows((7, 2.0)), "customer_id")
    assert len(old_folders) == tables.MIN_PARTITIONS
    (replaced_folder,) = old_folders - set(table.data_folders())
    assert old_folders & set(table.unused_folders()) == {replaced_folder}
    assert collect_sorted_rows(table.read()) == [
        (n, 1.0 + (n == 7)) for n in range(200)
    ]


def test_partition_count_grows_with_table_size(spark, folder, rows, monkeypatch):
    table = ParquetTable(spark, folder)
    table.upsert(rows(*((n, 1.0) for n in range(200))), "customer_id")
    monkeypatch.setattr(tables, "PARTITION_BYTES", 300)
    for _ in range(2):
        table.upsert(rows((7, 2.0)), "customer_id")
        monkeypatch.undo()
    assert len(table.data_folders()) > tables.MIN_PARTITIONS
    assert collect_sorted_rows(table.read()) == [
        (n, 1.0 + (n == 7)) for n in range(200)
    ]


def test_external_readers_never_see_mixed_versions(spark, folder, rows):
    table = ParquetTable(spark, folder)
    table.replace(rows((1, 1.0), (2, 1.0)))
    table.upsert(rows((1, 2.0)), "customer_id")
    assert pd.read_parquet(folder).empty
    assert (
        spark.read.schema("customer_id long")
        .parquet(folder, recursiveFileLookup=True)
        .isEmpty()
    )
    current_pdf = pd.concat(map(pd.read_parquet, table.data_folders()))
    assert sorted(current_pdf[list(COLUMN_TYPES)].itertuples(index=False)) == [
        (1, 2.0),
        (2, 1.0),
    ]


def test_publish_overwrites_schema(spark, folder, rows):
    tables.publish(rows((1, 1.0)), folder)
    assert collect_sorted_rows(tables.publish(spark.range(1), folder), "id") == [(0,)]


def test_reading_missing_table_raises_clear_error(spark, folder):
    with pytest.raises(FileNotFoundError, match="no table has been published"):
        ParquetTable(spark, folder).read()


def test_commit_log_returns_latest_entry_and_rejects_stale_writer(spark, folder):
    commit_log = CommitLog(spark, folder)
    assert commit_log.latest() == (0, None)
    for version in range(1, 19):
        commit_log.add({"number": version})
        assert commit_log.latest() == (version, {"number": version})
    with pytest.raises(ConcurrentWriteError):
        commit_log.add({"number": -1}, after=17)
    assert commit_log.latest() == (18, {"number": 18})
