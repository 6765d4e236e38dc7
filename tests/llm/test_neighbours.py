import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows
from tillscope.llm import queries, vantage_tree
from tillscope.llm.neighbours import RELAXATION, VectorIndex
from tillscope.workspace import create_inline_table


def create_vectors_df(spark, rows):
    schema = {"vec_id": "bigint", "embedding": "array<double>"}
    return with_conflicting_columns(create_inline_table(spark, schema, rows))


def build_index(spark, folder, vectors_df, **options):
    index = VectorIndex(spark, f"{folder}/index")
    index.write(vectors_df, **options)
    return index


def brute_force_knn(vectors, query_ids, k):
    """Return (query id, rank, neighbour id, cosine similarity) rows, using array indices as ids."""
    norms = np.linalg.norm(vectors, axis=1)
    rows = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        ranked_ids = [
            n
            for n in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if n != query_id
        ]
        rows += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(ranked_ids[:k], 1)
        ]
    return rows


def run_tree_search(vectors, query_ids, relaxation):
    order, radii = vantage_tree.build_tree(vectors)
    return vantage_tree.KnnSearch(
        order, vectors[order], radii, query_ids, vectors[query_ids], 5, relaxation
    )


def recall(retrieved_pairs, expected):
    return len(
        set(retrieved_pairs) & {(query_id, n) for query_id, _, n, _ in expected}
    ) / len(expected)


def test_tree_search_prunes_and_relaxation_prunes_more_within_error_bound():
    vectors = np.random.default_rng(0).normal(size=(20_000, 4))
    query_ids = np.arange(100)
    expected = brute_force_knn(vectors, query_ids, 5)
    exact = run_tree_search(vectors, query_ids, 1)
    relaxed = run_tree_search(vectors, query_ids, 4)
    assert exact.found.ravel().tolist() == [row[2] for row in expected]
    assert (
        relaxed.comparisons < exact.comparisons < 0.05 * len(vectors) * len(query_ids)
    )
    assert (
        np.arccos(relaxed.scores[:, -1]) <= 4 * np.arccos(exact.scores[:, -1])
    ).all()


@pytest.mark.parametrize("dimensions", [4, 16, 64])
def test_default_relaxation_achieves_90_percent_recall(dimensions):
    vectors = np.random.default_rng(1).normal(size=(16_000, dimensions))
    query_ids = np.arange(200)
    neighbour_ids = run_tree_search(vectors, query_ids, RELAXATION).found
    pairs = [(query_id, n) for query_id in query_ids for n in neighbour_ids[query_id]]
    assert recall(pairs, brute_force_knn(vectors, query_ids, 5)) >= 0.9


def test_unrelaxed_search_is_exact_across_shards_and_blocks_with_duplicates(
    spark, folder
):
    vectors = np.random.default_rng(2).normal(size=(1500, 6))
    vectors[::3] = vectors[0]
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    index = build_index(spark, folder, vectors_df, shard_size=500)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result = index.search(queries_df, 5, relaxation=1, queries_per_block=40)
    expected = brute_force_knn(vectors, range(0, 1500, 20), 5)
    assert collect_sorted_rows(result) == [
        pytest.approx(row, abs=1e-14) for row in expected
    ]
    assert 0.5 < index.recall(queries_df, 5, relaxation=1000) < 1


def test_search_skips_invalid_vectors_and_mismatched_dimensions(spark, folder):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1e300, 0.0]),
        (2, [-1e-300, 0.0]),
        (3, [0.0, 2.0]),
        (3, [0.0, 2.0]),
        (3, [5.0, 0.0]),
    ]
    rows += [(4, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 5)]
    vectors_df = create_vectors_df(spark, rows)
    assert collect_sorted_rows(
        build_index(spark, folder, vectors_df, shard_size=4).search(vectors_df, 5)
    ) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, -1.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -1.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]


def test_empty_index_returns_no_results(spark, folder):
    index = build_index(spark, folder, create_vectors_df(spark, []))
    assert index.search(create_vectors_df(spark, [(1, [1.0])]), 5).isEmpty()
    assert index.recall(create_vectors_df(spark, []), 5) == 1
    with pytest.raises(ValueError):
        index.search(create_vectors_df(spark, []), 5, relaxation=0.5)


def test_query_finds_neighbours_of_sample_embeddings(spark, small_data):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{small_data}/embeddings.parquet"), "vec_id", "embedding"
    )
    expected = brute_force_knn(
        np.array([row[1] for row in rows]), range(0, len(rows), 50), 5
    )
    result = collect_sorted_rows(
        queries.nearest_neighbours(spark, small_data), "query_id", "vec_id"
    )
    assert len(result) == len(expected) and recall(result, expected) >= 0.9
