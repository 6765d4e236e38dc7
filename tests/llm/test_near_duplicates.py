import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    extract_words,
)
from tests.support import collect_sorted_rows
from tillscope.llm import (
    alignment,
    near_duplicates,
    order_minhash,
    prefix_filter,
    queries,
    variant_tiles,
)
from tillscope.llm.components import merge_components
from tillscope.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillscope.llm.words import Words
from tillscope.workspace import create_inline_table


def edit_distance(first, second):
    """Compute the Levenshtein distance row by row, using unbanded dynamic programming."""
    offsets = np.arange(len(second) + 1)
    row, second = offsets, np.array(second)
    for i, symbol in enumerate(first, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (second != symbol)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def apply_random_edits(symbols, num_edits, rng, make_symbol):
    symbols = list(symbols)
    for _ in range(num_edits):
        position = rng.randrange(len(symbols) + 1)
        symbols[position : position + rng.randrange(2)] = [
            make_symbol()
        ] * rng.randrange(2)
    return symbols


def make_near_duplicate(text, num_edits, rng):
    return " ".join(
        apply_random_edits(
            text.split(), num_edits, rng, lambda: f"w{rng.randrange(10**9)}"
        )
    )


def brute_force_clusters(rows):
    """Compare all pairs and return each id with the lowest id in its connected component."""
    shingles = {
        doc_id: [hash(tuple(words[n : n + 5])) for n in range(max(1, len(words) - 4))]
        for doc_id, text in rows
        for words in [extract_words(text)]
    }
    counts = {doc_id: Counter(sequence) for doc_id, sequence in shingles.items()}
    clusters = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        max_len = max(len(shingles[a]), len(shingles[b]))
        if (
            clusters[a] == clusters[b]
            or max_len - (counts[a] & counts[b]).total() > max_len // 5
        ):
            continue
        if edit_distance(shingles[a], shingles[b]) <= max_len // 5:
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if root == high else root
                for doc_id, root in clusters.items()
            }
    return sorted(clusters.items())


def sketch_texts(*texts, num_tables=300):
    shingles, bounds = Words.of(pa.array(texts)).shingles(5)
    occurrence_hashes = order_minhash.hash_occurrences(shingles, bounds)
    return order_minhash.compute_sketches(
        occurrence_hashes, bounds, num_tables, samples=3
    )


def test_banded_alignment_matches_full_edit_distance(monkeypatch):
    monkeypatch.setattr(alignment, "_FIRST_BAND", 1)
    monkeypatch.setattr(alignment, "_STRIPE", 3)
    rng = random.Random(1)
    for _ in range(400):
        first = rng.choices(range(rng.choice([2, 30])), k=rng.randrange(60))
        second = apply_random_edits(
            first, rng.randrange(25), rng, lambda: rng.randrange(3)
        )
        rotation = rng.choice([0, 0, 7])
        second = second[rotation:] + second[:rotation]
        distance = edit_distance(first, second)
        pair = (np.array(first), np.array(second))
        assert alignment.within_distance(*pair, distance)
        assert distance == 0 or not alignment.within_distance(*pair, distance - 1)


def test_sketches_depend_on_order_and_repetition_but_not_on_batch(monkeypatch):
    parts = [generate_text(seed, 200) for seed in range(6)]
    text = " ".join(parts)
    variants = [
        make_near_duplicate(text, 10, random.Random(1)),
        " ".join(reversed(parts)),
        f"{text} {text}",
    ]
    original, *other_sketches = sketch_texts(text, *variants, "", "two words")
    edited, reordered, doubled = (
        (keys == original).mean() for keys in other_sketches[:3]
    )
    assert edited > 0.75 and reordered < 0.1 and 0.05 < doubled < 0.2
    monkeypatch.setattr(order_minhash, "_OVERSAMPLING", 1)
    assert np.array_equal(sketch_texts("a", text)[1], original)


def test_merge_components_handles_long_chains_and_existing_components(spark):
    def create_edges_df(*pairs):
        return create_inline_table(
            spark, {"first": "bigint", "second": "bigint"}, pairs
        ).coalesce(2)

    chain = random.Random(2).sample(range(40), 40)
    assert merge_components(None, create_edges_df((1, 1))) is None
    components = merge_components(
        None, create_edges_df(*zip(chain, chain[1:]), (50, 51), (61, 60))
    )
    components = merge_components(components, create_edges_df((51, 39), (5, 6)))
    assert collect_sorted_rows(components) == [
        (node, 0) for node in [*range(1, 40), 50, 51]
    ] + [(61, 60)]


def test_prefix_filter_keeps_all_similar_pairs_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_filter, "ELEMENTS_PER_CHUNK", 300)
    rng = random.Random(6)
    sets = [rng.sample(range(-8, 8), 10) for _ in range(60)]
    sets += [[*range(7), *range(100 * n, 100 * n + 3)] for n in range(1, 41)]
    schema = {"node": "bigint", "elements": "array<bigint>", "min_overlap": "bigint"}
    sets_df = create_inline_table(
        spark, schema, [(node, elements, 8) for node, elements in enumerate(sets)]
    )
    result = collect_sorted_rows(prefix_filter.prefix_buckets(sets_df))
    buckets = [
        {bucket for row_node, bucket in result if row_node == node}
        for node in range(100)
    ]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(100), 2)
        if len({*sets[a]} & {*sets[b]}) >= 8
    ]
    assert similar_pairs and all(buckets[a] & buckets[b] for a, b in similar_pairs)
    assert max(map(len, buckets)) <= 3 and not any(buckets[60:])
    assert prefix_filter.prefix_buckets(sets_df.limit(1)).isEmpty()


@pytest.mark.parametrize("block", [1500, 250_000], ids=["many tiles", "few tiles"])
def test_tile_edges_produce_same_clusters_as_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(variant_tiles, "SHINGLES_PER_BLOCK", block)
    rng = random.Random(8)
    halves = (generate_text(1, 60), generate_text(2, 60))
    texts = [
        make_near_duplicate(" ".join(halves), rng.randrange(3, 9), rng)
        for _ in range(150)
    ]
    texts += [
        " ".join(reversed(halves)),
        "two words",
        "Two words!",
        "la " * 50,
        "la " * 55,
    ]
    expected = dict(brute_force_clusters(list(enumerate(texts))))
    largest_cluster = Counter(expected.values()).most_common(1)[0][0]
    roots = {
        n: largest_cluster if root == largest_cluster and n % 2 else n
        for n, root in expected.items()
    }
    shingle_counts = [max(1, len(extract_words(text)) - 4) for text in texts]

    members_df = create_inline_table(
        spark,
        dict.fromkeys(("bucket", "node", "root", "main"), "bigint"),
        [(7, node, root, largest_cluster) for node, root in roots.items()],
    )
    nodes_df = create_inline_table(
        spark,
        {"node": "bigint", "size": "bigint", "limit": "bigint", "text": "string"},
        [
            (node, size, size // 5, texts[node])
            for node, size in enumerate(shingle_counts)
        ],
    )
    edges = collect_sorted_rows(
        variant_tiles.find_edges_in_tiles(members_df, nodes_df, shingle_words=5)
    )
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    assert 10 < len(set(expected.values())) < 100
    assert roots == expected and len(edges) < 5 * len(texts)


@pytest.mark.parametrize("max_outsiders", [0, 1000], ids=["rarest shingles", "direct"])
def test_clusters_match_brute_force(spark, max_outsiders):
    rng = random.Random(3)
    shared_passage = generate_text(0, 80)
    texts = [
        make_near_duplicate(generate_text(1 + n % 3, 120), rng.randrange(9), rng)
        for n in range(60)
    ]
    texts += [
        f"{shared_passage} {generate_text(100 + n, rng.randrange(10, 60))}"
        for n in range(25)
    ]
    texts += [generate_text(7, 100)]
    for _ in range(10):
        texts.append(make_near_duplicate(texts[-1], 3, rng))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force_clusters(rows)
    assert 20 < len({root for _, root in expected}) < 70
    result = cluster_near_duplicates(
        documents(spark, *rows), MatchConfig(max_outsiders=max_outsiders)
    )
    assert collect_sorted_rows(result, "doc_id", "class_id") == expected


def test_candidate_pairs_are_bounded_for_large_clusters_and_shared_passages(
    spark, monkeypatch
):
    rng = random.Random(4)
    shared_passage = generate_text(0, 70)
    original = generate_text(1, 150)
    texts = [make_near_duplicate(original, 2, rng) for _ in range(500)] + [
        generate_text(2, 50)
    ] * 500
    texts += [f"{generate_text(100 + n, 40)} {shared_passage}" for n in range(500)]
    pair_counts = []
    original_links = near_duplicates._PairMatcher._links

    def links_spy(matcher, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_links(matcher, pairs)

    monkeypatch.setattr(near_duplicates._PairMatcher, "_links", links_spy)
    result = cluster_near_duplicates(documents(spark, *enumerate(texts)))
    expected = [(n, n // 500 * 500 if n < 1000 else n) for n in range(1500)]
    assert collect_sorted_rows(result, "doc_id", "class_id") == expected
    assert sum(pair_counts) < 10 * len(texts)


def test_corpus_is_scanned_exactly_twice(spark):
    rng = random.Random(7)
    original = generate_text(1, 120)
    rows = [
        (n, make_near_duplicate(original, rng.randrange(3, 9), rng)) for n in range(30)
    ]
    docs = documents(spark, *rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_docs = docs.mapInArrow(count_rows, docs.schema)
    result = cluster_near_duplicates(instrumented_docs, MatchConfig(max_outsiders=0))
    assert collect_sorted_rows(result, "doc_id", "class_id") == brute_force_clusters(
        rows
    )
    assert rows_read.value == 2 * len(rows)


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    long_duplicate = make_near_duplicate(
        generate_text(9, 30_000), 300, random.Random(5)
    )
    same_prefix_text = f"{generate_text(9, 20_000)} {generate_text(10, 10_000)}"
    extra_rows = [
        (20, long_duplicate),
        (21, same_prefix_text),
        (22, generate_text(8, 20).upper().replace("É", "é")),
    ]
    docs = with_conflicting_columns(
        documents(spark, *make_edge_case_rows(), *extra_rows)
    )
    clusters = cluster_near_duplicates(docs)
    duplicate_clusters = clusters.filter("class_size > 1")
    assert collect_sorted_rows(duplicate_clusters, "class_id", "doc_id", "keep") == [
        *[(-9, -9, True), (-9, 20, False), (1, 1, True), (1, 2, False)],
        *[
            (5, 5, False),
            (5, 5, True),
            (5, 6, False),
            (22, 22, True),
            (22, None, False),
        ],
    ]
    expected = docs.filter("doc_id NOT IN (20, 2, 6)").distinct()
    assert collect_sorted_rows(
        drop_near_duplicates(docs, clusters)
    ) == collect_sorted_rows(expected)


def test_empty_input_produces_no_clusters(spark):
    clusters = cluster_near_duplicates(documents(spark))
    assert (
        clusters.isEmpty()
        and drop_near_duplicates(documents(spark), clusters).isEmpty()
    )


def test_query_matches_brute_force_on_sample_corpus(spark, small_data):
    rows = collect_sorted_rows(
        queries.read_documents(spark, small_data), "doc_id", "text"
    )
    result = queries.near_duplicate_classes(spark, small_data)
    assert collect_sorted_rows(result, "doc_id", "class_id") == brute_force_clusters(
        rows
    )
