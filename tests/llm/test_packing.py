import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    in_order,
    get_reference_token_ids,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillscope.llm import packing, queries
from tillscope.llm.queries import WORD_TOKENIZER
from tillscope.llm.tokenizer import Tokenizer
from tillscope.workspace import create_inline_table


def expected_pieces(rows, capacity):
    token_ids = get_reference_token_ids(WORD_TOKENIZER, [row[1] for row in rows])
    return [
        (row[0], start // capacity, start, len(chunk), np.array(chunk, "<u4").tobytes())
        for row, ids in zip(rows, token_ids)
        for start in range(0, len(ids) + 1, capacity)
        for chunk in [[*ids, 1][start : start + capacity]]
    ]


def get_validated_sequence_lengths(packed_df, capacity):
    """Assert that chunks are contiguous and within capacity; return their lengths per sequence."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id]) <= capacity - length
        sequences[sequence_id].append(length)
    return sorted(sequences.values())


def create_pieces_df(spark, lengths):
    schema = {"doc_id": "bigint", "piece": "int", "length": "bigint"}
    return create_inline_table(
        spark, schema, [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    )


def test_large_chunks_are_paired_and_small_chunks_use_best_fit(spark):
    packed_df = packing.pack_chunks(
        create_pieces_df(spark, [9, 7, 6, 5, 5, 4, 3, 3, 1, 12]), capacity=12
    )
    assert get_validated_sequence_lengths(packed_df, 12) == [
        [4, 3],
        [6, 5, 1],
        [7, 5],
        [9, 3],
        [12],
    ]


def test_packing_is_near_optimal_and_independent_of_row_order(spark):
    rng = random.Random(1)
    lengths = [min(512, int(rng.lognormvariate(4.5, 1)) + 1) for _ in range(4000)]
    chunks = create_pieces_df(spark, lengths)
    packed_df = packing.pack_chunks(chunks, 512, pieces_per_group=1000)
    assert (
        len(get_validated_sequence_lengths(packed_df, 512))
        <= sum(lengths) / 512 * 1.005 + 4
    )
    repacked_df = packing.pack_chunks(
        packed_df.repartition(5), 512, pieces_per_group=1000
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(packed_df)


def test_chunks_with_skewed_or_null_ids_are_balanced_across_groups(spark):
    skewed_ids = F.expr(
        "CASE doc_id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE doc_id END"
    )
    chunks = create_pieces_df(spark, [3, 5, 7, 9] * 300).withColumn(
        "doc_id", skewed_ids
    )
    packed_df = packing.pack_chunks(chunks, capacity=12, pieces_per_group=200)
    assert collect_sorted_rows(packed_df, *chunks.columns) == collect_sorted_rows(
        chunks
    )
    assert len(get_validated_sequence_lengths(packed_df, 12)) < 650
    group_sizes = Counter(
        sequence_id % 6
        for (sequence_id,) in collect_sorted_rows(packed_df, "sequence_id")
    )
    assert max(group_sizes.values()) < 260


def test_edge_case_documents_round_trip_through_packing(spark):
    docs = with_conflicting_columns(documents(spark, *make_edge_case_rows()))
    chunks = packing.tokenize_and_chunk(
        docs, Tokenizer.from_file(WORD_TOKENIZER), 1, capacity=1000
    )
    packed_df = packing.pack_chunks(chunks, capacity=1000, pieces_per_group=30)
    expected = in_order(expected_pieces(make_edge_case_rows(), 1000))
    assert collect_sorted_rows(packed_df, *chunks.columns) == expected
    assert len(get_validated_sequence_lengths(packed_df, 1000)) > 50

    unpacked = [
        (
            chunk.doc_id,
            chunk.piece,
            sequence.ids[4 * chunk.offset :][: 4 * chunk.length],
        )
        for sequence in packing.assemble_sequences(packed_df).collect()
        for chunk in sequence.pieces
    ]
    assert in_order(unpacked) == in_order((*row[:2], row[4]) for row in expected)


def test_document_at_exact_capacity_is_not_split(spark):
    docs = documents(spark, (1, "a b c"), (2, "a b c d"))
    chunks = packing.tokenize_and_chunk(
        docs, Tokenizer.from_file(WORD_TOKENIZER), 1, capacity=4
    )
    assert collect_sorted_rows(chunks, "doc_id", "start", "length") == [
        (1, 0, 4),
        (2, 0, 4),
        (2, 4, 1),
    ]


def test_empty_input_produces_no_sequences(spark):
    chunks = packing.tokenize_and_chunk(
        documents(spark), Tokenizer.from_file(WORD_TOKENIZER), 1
    )
    assert packing.assemble_sequences(packing.pack_chunks(chunks)).isEmpty()


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="13 tokens"):
        packing.pack_chunks(create_pieces_df(spark, [13]), capacity=12)


def test_query_packs_sample_corpus_near_optimally(spark, small_data):
    rows = collect_sorted_rows(
        queries.read_documents(spark, small_data), "doc_id", "text"
    )
    expected = [(*row[:4], zlib.crc32(row[4])) for row in expected_pieces(rows, 4096)]
    packed_df = queries.packed_pieces(spark, small_data)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        len(get_validated_sequence_lengths(packed_df, 4096))
        <= -(-sum(row[3] for row in expected) // 4096) + 1
    )
