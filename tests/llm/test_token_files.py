import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillscope.llm import queries
from tillscope.llm.queries import BYTE_TOKENIZER
from tillscope.llm.token_files import FileLayout, TokenFiles
from tillscope.llm.tokenizer import Tokenizer


def written(spark, path, table, **layout):
    token_files = TokenFiles(spark, str(path))
    token_files.write(
        table, Tokenizer.from_file(BYTE_TOKENIZER), 2, FileLayout(**layout)
    )
    return token_files


def expected_rows(rows):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    sequences = [
        [*ids, 2]
        for ids in get_reference_token_ids(BYTE_TOKENIZER, [row[1] for row in rows])
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (start, row[0], len(ids), ids)
        for row, start, ids in zip(rows, offsets, sequences)
    ]


@pytest.fixture(scope="module")
def odd_files(spark, tmp_path_factory):
    df = with_conflicting_columns(documents(spark, *make_edge_case_rows()))
    return written(spark, tmp_path_factory.mktemp("tokens"), df)


def test_edge_case_documents_round_trip(odd_files):
    actual = collect_sorted_rows(odd_files.read(), "start", "doc_id", "n_tokens", "ids")
    assert actual == expected_rows(make_edge_case_rows())
    assert odd_files.manifest().count() > 1


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 1), (500, 520), (-300, -2), (-40, 10**9), (9, 9)]
)
def test_read_range_spans_documents_and_files(odd_files, start, stop):
    all_ids = list(
        chain.from_iterable(row[3] for row in expected_rows(make_edge_case_rows()))
    )
    start, stop = (
        offset + len(all_ids) if offset < 0 else offset for offset in (start, stop)
    )
    actual = collect_sorted_rows(odd_files.read_range(start, stop), "start", "ids")
    assert list(chain.from_iterable(ids for _, ids in actual)) == all_ids[start:stop]


def test_reads_use_predicate_pushdown_and_column_pruning(odd_files, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(
        odd_files.read().filter("doc_id = 5").select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,5)" in plan and "ids:" not in plan
    assert "GreaterThanOrEqual(offset" in get_executed_plan(
        odd_files.read_range(500, 520)
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_writes_standard_parquet_with_configured_layout(
    spark, folder, encoding, stored_as
):
    rows = [(i * 7919 % 400, generate_text(i, 300)) for i in range(400)]
    layout = {"encoding": encoding, "tokens_per_row_group": 10_000, "page_bytes": 4000}
    written(spark, folder, documents(spark, *rows), **layout)

    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(folder, "documents").glob("part-*"))
    ]
    actual = [row for file in files for row in file.read(["doc_id", "ids"]).to_pylist()]
    assert actual == [{"doc_id": row[1], "ids": row[3]} for row in expected_rows(rows)]
    assert sum(file.num_row_groups for file in files) > len(files)
    first_row_group = files[0].metadata.row_group(0)
    assert stored_as in first_row_group.column(4).encodings
    assert (
        first_row_group.column(4).has_offset_index
        and first_row_group.column(0).has_column_index
    )


def test_reads_empty_corpus_but_rejects_incomplete_output(spark, folder):
    with pytest.raises(FileNotFoundError):
        TokenFiles(spark, folder).read()
    token_files = written(spark, folder, documents(spark))
    assert token_files.read().isEmpty() and token_files.read_range(0, 5).isEmpty()


def test_query_round_trips_sample_corpus(spark, small_data):
    rows = expected_rows(
        collect_sorted_rows(queries.read_documents(spark, small_data), "doc_id", "text")
    )
    assert collect_sorted_rows(queries.token_file_contents(spark, small_data)) == [
        (doc_id, start, n_tokens, zlib.crc32(np.array(ids, "<u4")))
        for start, doc_id, n_tokens, ids in rows
    ]
