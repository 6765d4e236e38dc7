import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillscope.llm import frames, queries
from tillscope.llm.sharding import fisher_yates, write_shards


def assert_balanced_and_contiguous(sharded_df, num_shards):
    positions = collect_sorted_rows(sharded_df, "shard", "slot")
    sizes = [sum(shard == i for shard, _ in positions) for i in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert positions == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_fisher_yates_matches_sequential_swaps(spark):
    size = F.expr("int(if(id = 0, 3000, id))")
    key = F.col("id")
    swap_indices_col = F.transform(
        F.sequence(F.lit(0), size - 1), lambda i: F.pmod(F.xxhash64(key, i), i + 1)
    )
    for actual, swap_indices in (
        spark.range(70).select(fisher_yates(size, key), swap_indices_col).collect()
    ):
        expected = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            expected[i], expected[j] = expected[j], expected[i]
        assert actual == expected


def test_permutations_are_uniformly_distributed(spark):
    permutation_counts_df = (
        spark.range(12_000).groupBy(fisher_yates(F.lit(4), F.col("id"))).count()
    )
    counts = [count for _, count in permutation_counts_df.collect()]
    assert len(counts) == 24 and 410 < min(counts) <= max(counts) < 590


def test_shards_are_shuffled_deterministically_by_seed(spark, folder, monkeypatch):
    monkeypatch.setattr(frames, "_ROWS_PER_BLOCK", 4)
    df = documents(
        spark, *((n, "copy" if n % 3 == 0 else f"text {n}") for n in range(1003))
    )

    def shard_and_collect_ids(name, input_df, seed):
        sharded_df = write_shards(
            input_df, f"{folder}/{name}", 4, seed, bucket_bytes=25_000
        )
        assert_balanced_and_contiguous(sharded_df, 4)
        return [
            doc_id
            for *_, doc_id in collect_sorted_rows(sharded_df, "shard", "slot", "doc_id")
        ]

    shuffled_ids = shard_and_collect_ids("first", df, 1)
    assert sorted(shuffled_ids) == list(range(1003))
    assert abs(np.corrcoef(shuffled_ids, range(1003))[0, 1]) < 0.1
    assert 0.45 < (np.diff(shuffled_ids) > 0).mean() < 0.55
    assert (
        shard_and_collect_ids("again", df.repartition(5), 1)
        == shuffled_ids
        != shard_and_collect_ids("other", df, 2)
    )

    files = sorted(Path(folder, "first").glob("shard=*/part-*"))
    ids_per_file = [pq.ParquetFile(path).read()["doc_id"].to_pylist() for path in files]
    assert sum(ids_per_file, []) == shuffled_ids and max(map(len, ids_per_file)) < 130


def test_duplicate_rows_do_not_skew_buckets(spark, folder):
    rows = [(None, "again") if n % 3 == 0 else (n, f"text {n}") for n in range(1200)]
    df = with_conflicting_columns(documents(spark, *rows))
    sharded_df = write_shards(df, f"{folder}/shards", 1, bucket_bytes=25_000)
    assert_balanced_and_contiguous(sharded_df, 1)
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        df.drop("shard", "slot")
    )
    files = Path(folder, "shards").glob("shard=*/part-*")
    assert max(pq.read_metadata(path).num_rows for path in files) < 140


def test_preserves_all_columns_of_edge_case_documents(spark, folder):
    input_df = with_conflicting_columns(documents(spark, *make_edge_case_rows()))
    input_df = input_df.withColumn("tags", F.create_map(F.lit("k"), "lang"))
    sharded_df = write_shards(input_df, f"{folder}/shards", 16, bucket_bytes=50_000)
    assert_balanced_and_contiguous(sharded_df, 16)
    expected, actual = (
        df.drop("shard", "slot").collect() for df in (input_df, sharded_df)
    )
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))


def test_empty_input_produces_no_shards(spark, folder):
    assert write_shards(documents(spark), f"{folder}/shards", 4).isEmpty()


def test_write_uses_one_shuffle_and_no_python_udfs(spark, folder, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    write_shards(
        documents(spark, *make_edge_case_rows()),
        f"{folder}/shards",
        2,
        bucket_bytes=50_000,
    )
    assert plans[-1].count("- Exchange") == 1
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("shards", [0, -1])
def test_rejects_non_positive_shard_count(spark, folder, shards):
    with pytest.raises(ValueError):
        write_shards(documents(spark), folder, shards)


def test_query_shards_sample_corpus(spark, small_data):
    result_df = queries.shuffled_shards(spark, small_data)
    assert_balanced_and_contiguous(result_df, 16)
    assert collect_sorted_rows(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in collect_sorted_rows(
            queries.read_documents(spark, small_data), "doc_id", "text"
        )
    ]
