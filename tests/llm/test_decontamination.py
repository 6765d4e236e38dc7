import hashlib
import random

import pytest

from tests.llm.support import (
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    extract_words,
)
from tests.support import collect_sorted_rows
from tillscope.llm import queries
from tillscope.llm.decontamination import compute_contamination, drop_contaminated
from tillscope.llm.phrase_index import PhraseIndex
from tillscope.workspace import create_inline_table


def create_items_df(spark, rows):
    return with_conflicting_columns(
        create_inline_table(spark, {"item_id": "bigint", "text": "string"}, rows)
    )


def build_index(spark, folder, docs, **options):
    index = PhraseIndex(spark, f"{folder}/index")
    index.write(docs, **options)
    return index


def build_ngram_index(items, ngram_size):
    """Map each word n-gram to the ids of the benchmark items that contain it."""
    ngram_index = {}
    for item_id, text in items:
        words = extract_words(text) if item_id is not None else []
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                str(item_id)
            )
    return ngram_index


def brute_force_contamination(rows, items, ngram_size):
    ngram_index = build_ngram_index(items, ngram_size)
    report = []
    lengths = set(map(len, ngram_index))
    for doc_id, text, *_ in rows:
        words = extract_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        report.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                sorted(matched_ids),
                bool(hit_positions),
            )
        )
    return in_order(report)


def contains_subsequence(span, phrase):
    remaining = iter(span)
    return all(word in remaining for word in phrase)


def generate_short_text(rng, word_limit):
    return " ".join(
        rng.choices(["a", "B,", "é", "É", "7"], k=rng.randrange(word_limit))
    )


def test_exact_matches_equal_brute_force_over_segments_and_blocks(spark, folder):
    rng = random.Random(5)
    rows = [(doc_id, generate_short_text(rng, 30)) for doc_id in range(300)]
    items = [(item_id, generate_short_text(rng, 5) + " a 7") for item_id in range(25)]
    index = build_index(spark, folder, documents(spark, *rows), segment_bytes=2000)
    result = compute_contamination(index, create_items_df(spark, items), window=4)
    assert collect_sorted_rows(
        result.drop("n_near_items")
    ) == brute_force_contamination(rows, items, 4)
    multi_block_result = index.search(create_items_df(spark, items), 4, block_bytes=120)
    assert collect_sorted_rows(multi_block_result) == collect_sorted_rows(
        index.search(create_items_df(spark, items), 4)
    )


def test_proximity_matches_cover_minimal_ordered_spans(spark, folder):
    rng = random.Random(6)
    rows = [(doc_id, generate_short_text(rng, 25)) for doc_id in range(80)]
    items = [(item_id, generate_short_text(rng, 4) + " a b") for item_id in range(8)]
    expected = {
        (doc_id, item_id, position, length == len(phrase))
        for doc_id, text in rows
        for words in [extract_words(text)]
        for phrase, ids in build_ngram_index(items, 4).items()
        for length in range(len(phrase), len(phrase) + 3)
        for start in range(len(words) - length + 1)
        if contains_subsequence(span := words[start : start + length], phrase)
        and not contains_subsequence(span[1:], phrase)
        and not contains_subsequence(span[:-1], phrase)
        for item_id in ids
        for position in range(start, start + length)
    }
    index = build_index(spark, folder, documents(spark, *rows), segment_bytes=500)
    matches = index.search(create_items_df(spark, items), 4, slop=2).collect()
    assert expected == {
        (match.doc_id, match.item_id, position, match.exact)
        for match in matches
        for position in range(match.start, match.end)
    }


def test_quote_with_inserted_words_is_near_match_but_not_contaminated(spark, folder):
    words = extract_words(generate_text(1, 10))
    texts = [
        words,
        [*words[:5], "um", "er", *words[5:]],
        [*words[:5], *"xyz", *words[5:]],
    ]
    docs = documents(
        spark, *enumerate(map(" ".join, [*texts, words[:6], words[6:]])), partitions=1
    )
    result = compute_contamination(
        build_index(spark, folder, docs),
        create_items_df(spark, [(1, generate_text(1, 10))]),
    )
    assert collect_sorted_rows(result, "doc_id", "n_hit", "n_near_items") == [
        (0, 10, 0),
        (1, 0, 1),
        *((doc_id, 0, 0) for doc_id in (2, 3, 4)),
    ]


def test_edge_case_documents_and_items(spark, folder):
    long_text_suffix = " ".join(generate_text(9, 30_000).split()[-15:])
    items = [
        (10, long_text_suffix),
        (9, long_text_suffix),
        (3, generate_text(5, 12)),
        (3, generate_text(5, 12)),
    ]
    items += [
        (4, None),
        (5, "..."),
        (None, generate_text(4, 30)),
        (6, generate_text(8, 3)),
        (7, "中文"),
    ]
    docs = with_conflicting_columns(documents(spark, *make_edge_case_rows()))
    index = build_index(spark, folder, docs, segment_bytes=100)
    result = compute_contamination(index, create_items_df(spark, items))
    assert collect_sorted_rows(
        result.drop("n_near_items")
    ) == brute_force_contamination(make_edge_case_rows(), items, 10)
    clean_docs = drop_contaminated(docs, index, create_items_df(spark, items))
    assert collect_sorted_rows(clean_docs) == collect_sorted_rows(
        docs.filter("doc_id IN (1, 2, 3, 4, 7)")
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [])]
)
def test_empty_tables(spark, folder, rows, items):
    result = compute_contamination(
        build_index(spark, folder, documents(spark, *rows)),
        create_items_df(spark, items),
    )
    assert collect_sorted_rows(
        result.drop("n_near_items")
    ) == brute_force_contamination(rows, items, 10)


def test_query_matches_brute_force_on_sample_corpus(spark, medium_data):
    rows = collect_sorted_rows(
        queries.read_documents(spark, medium_data), "doc_id", "text"
    )
    expected = brute_force_contamination(
        rows,
        collect_sorted_rows(spark.read.parquet(f"{medium_data}/benchmark.parquet")),
        10,
    )
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, medium_data).drop("n_near_items")
    ) == [
        (*counts, hashlib.sha256(",".join(ids).encode()).hexdigest(), contaminated)
        for *counts, ids, contaminated in expected
    ]
