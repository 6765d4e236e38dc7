"""Integration tests for the corpus pipeline. The low-quality texts and the credential are fake."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillscope.llm import frames
from tillscope.llm.queries import WORD_TOKENIZER
from tillscope.workspace import create_inline_table, materialize_as_parquet

SECRET = "3f9a1c7be04d58a6297cbe13f0d4a865"


def write_tables(spark, folder, labels):
    tables = {
        "labels": ({"doc_id": "bigint", "quality": "int"}, labels),
        "benchmark": (
            {"item_id": "bigint", "text": "string"},
            [(1, generate_text(999, 30))],
        ),
    }
    for name, (schema, rows) in tables.items():
        create_inline_table(spark, schema, rows).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )


def get_stage_outputs(spark, docs, folder):
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = outputs[name] = materialize_as_parquet(stage(spark, docs, folder))
    return outputs


def ids_of(table):
    return {doc_id for (doc_id,) in table.select("doc_id").collect()}


def test_each_stage_handles_target_rows_and_preserves_clean_documents(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 1)
    clean_rows = [(n, generate_text(n, 100 + n)) for n in range(60)]
    low_quality_rows = [
        (n, "### ".join(generate_text(n, 100).split())) for n in range(100, 115)
    ]
    duplicate_rows = [(200, clean_rows[0][1]), (201, f"{clean_rows[1][1]} and more")]
    contaminated_row = (300, f"{generate_text(300, 90)} {generate_text(999, 12)}")
    secret_row = (400, f'{generate_text(400, 150)} token = "{SECRET}"')
    write_tables(
        spark,
        folder,
        [(n, int(n < 100)) for n, _ in clean_rows[:40] + low_quality_rows[:10]],
    )
    docs = documents(
        spark,
        *clean_rows,
        *low_quality_rows,
        *duplicate_rows,
        contaminated_row,
        secret_row,
    )

    outputs = get_stage_outputs(spark, docs, folder)

    ids_by_stage = [ids_of(docs), *map(ids_of, outputs.values())]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(range(100, 115)), {200, 201}, {300}, set(), set()]
    expected_rows = [*clean_rows, (400, secret_row[1].replace(SECRET, "[REDACTED]"))]
    assert collect_sorted_rows(outputs["secrets"]) == collect_sorted_rows(
        documents(spark, *expected_rows)
    )
    expected_lengths = [
        len(ids) + 1
        for ids in get_reference_token_ids(
            WORD_TOKENIZER, [text for _, text in expected_rows]
        )
    ]
    assert [
        length
        for _, length in collect_sorted_rows(outputs["packing"], "doc_id", "length")
    ] == expected_lengths


def test_edge_case_rows_and_conflicting_columns_pass_through_every_stage(spark, folder):
    write_tables(spark, folder, [])
    docs = with_conflicting_columns(documents(spark, *make_edge_case_rows()))
    *filtered_dfs, packed_df = get_stage_outputs(spark, docs, folder).values()
    assert all(output.dtypes == docs.dtypes for output in filtered_dfs)
    assert collect_sorted_rows(filtered_dfs[0]) == collect_sorted_rows(docs)
    expected = docs.filter("doc_id IS NULL OR doc_id NOT IN (2, 6)").distinct()
    assert collect_sorted_rows(filtered_dfs[-1]) == collect_sorted_rows(expected)
    assert collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(expected, "doc_id")


@pytest.mark.parametrize("rows", [[], [(1, "only one")]], ids=["empty", "single"])
def test_pipeline_runs_on_empty_and_single_row_input(spark, folder, rows):
    write_tables(spark, folder, [(1, 1)])
    documents(spark, *rows).write.parquet(f"{folder}/documents.parquet")
    result = collect_sorted_rows(
        corpus_pipeline.run(spark, folder), "doc_id", "length", "offset"
    )
    assert result == [(1, 3, 0)] * len(rows)
