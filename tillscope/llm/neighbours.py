"""Cosine nearest-neighbour search using vantage-point trees over bounded-size shards.

Vectors are hash-partitioned by id, so duplicates and dense regions spread evenly across shards.
Each (query block, shard) pair is searched in one task, and the per-shard results are merged.

Input DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if
its id is null, or its vector is null, empty, all zeros or has a null or non-finite component. Rows
are deduplicated by id, keeping the lexicographically smallest vector. Only vectors of the same
dimension are compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillscope.llm import vantage_tree
from tillscope.llm.arrays import get_run_offsets
from tillscope.llm.frames import compute_num_groups
from tillscope.llm.tasks import prepare_executors
from tillscope.operators.ranking import top_per_group

SHARD_SIZE = 16_384
QUERIES_PER_BLOCK = 16_384
RELAXATION = 3.0

_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class VectorIndex:
    """A sharded vantage-point tree index stored at ``path``, with one Parquet row per vector."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        prepare_executors(spark)

    def write(self, vectors: DataFrame, shard_size: int = SHARD_SIZE) -> None:
        """Index all valid vectors. The path must not already exist; empty input is allowed."""
        num_shards = compute_num_groups(vectors.count(), shard_size)
        sharded_vectors = _filter_valid_vectors(vectors).withColumn(
            "shard", _hash_partition_id(num_shards)
        )
        schema = StructType(
            [
                *sharded_vectors.schema,
                *StructType.fromDDL("place bigint, radius double"),
            ]
        )
        (
            sharded_vectors.repartition(num_shards, "dimensions", "shard")
            .groupBy("dimensions", "shard")
            .applyInArrow(_build_shard_tree, schema.toNullable())
            .write.parquet(self._path)
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        relaxation: float = RELAXATION,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours, excluding the vector with its own id.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the cosine similarity in
        double precision. Ties are broken by ascending id. A query with fewer than ``k`` candidates
        returns them all. The search is exact when ``relaxation`` is 1. Higher values prune more,
        and the k-th angular distance returned is at most ``relaxation`` times the true one.
        """
        if k < 1 or relaxation < 1:
            raise ValueError("k and the relaxation must both be at least 1")
        trees = self._spark.read.parquet(self._path)
        num_shards = (trees.agg(F.max("shard")).first()[0] or 0) + 1
        num_blocks = compute_num_groups(queries.count(), queries_per_block)

        def search_shard(tree: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(tree) or not len(query_block):
                return _SEARCH_RESULT_SCHEMA.empty_table()
            tree = tree.sort_by("place")
            query_block = _deduplicate_by_id(query_block)
            ids = tree["vec_id"].to_numpy()
            query_ids = query_block["vec_id"].to_numpy()
            radii = tree["radius"].to_numpy()
            knn = vantage_tree.KnnSearch(
                ids,
                _to_embedding_matrix(tree),
                radii,
                query_ids,
                _to_embedding_matrix(query_block),
                k,
                relaxation,
            )
            has_result = np.isfinite(knn.scores)
            result_query_ids = np.repeat(query_ids, has_result.sum(axis=1))
            return pa.table(
                [result_query_ids, knn.found[has_result], knn.scores[has_result]],
                schema=_SEARCH_RESULT_SCHEMA,
            )

        def group_by_shard_and_block(df: DataFrame):
            group_keys = ("dimensions", "shard", "block")
            return df.repartition(num_shards * num_blocks, *group_keys).groupBy(
                *group_keys
            )

        replicated_queries = _filter_valid_vectors(queries).withColumns(
            {
                "shard": _explode_partition_ids(num_shards),
                "block": _hash_partition_id(num_blocks),
            }
        )
        candidates = (
            group_by_shard_and_block(
                trees.withColumn("block", _explode_partition_ids(num_blocks))
            )
            .cogroup(group_by_shard_and_block(replicated_queries))
            .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
        )
        top_k = top_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def recall(
        self, queries: DataFrame, k: int, relaxation: float = RELAXATION
    ) -> float:
        """Return recall@k for ``relaxation``, or 1.0 if exact search finds no neighbours."""
        approximate = self.search(queries, k, relaxation).select(
            "query_id", "vec_id", "score"
        )
        exact = self.search(queries, k, relaxation=1).select("query_id", "vec_id")
        hits = F.col("score").isNotNull().cast("int")
        recall_at_k = (
            exact.join(approximate, ["query_id", "vec_id"], "left")
            .agg(F.avg(hits))
            .first()[0]
        )
        return 1.0 if recall_at_k is None else recall_at_k


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_partitions).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _deduplicate_by_id(table: pa.Table) -> pa.Table:
    ids = table["vec_id"].to_numpy()
    has_duplicates = len(np.unique(ids)) < len(ids)
    order = (
        np.lexsort((*_to_embedding_matrix(table).T[::-1], ids))
        if has_duplicates
        else np.argsort(ids)
    )
    return table.take(order[get_run_offsets(ids[order])[:-1]])


def _build_shard_tree(shard: pa.Table) -> pa.Table:
    shard = _deduplicate_by_id(shard)
    order, radii = vantage_tree.build_tree(_to_embedding_matrix(shard))
    positions = np.arange(len(order))
    return (
        shard.take(order)
        .append_column("place", [positions])
        .append_column("radius", [radii])
    )
