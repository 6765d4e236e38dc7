"""Incrementally maintained token totals by source, language and tokenizer version.

A delta is a row of signed counts. Counts are additive, so each batch of deltas is aggregated per
group and merged into the stored totals without rescanning other documents.
"""

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.frames import doc_id, text_or_empty
from tillscope.llm.tasks import map_texts
from tillscope.llm.tokenizer import Tokenizer
from tillscope.schema import to_ddl
from tillscope.sources.files import AppliedBatchRegistry, CommitLog
from tillscope.workspace import create_inline_table

GROUP_COLUMNS = ("source", "lang", "tokenizer")
COUNT_COLUMNS = ("n_documents", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = dict.fromkeys(GROUP_COLUMNS, "string") | dict.fromkeys(
    COUNT_COLUMNS, "bigint"
)


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, grouping columns and counts per document, usable as insert deltas.

    A null or empty text counts as a document with zero tokens, and texts are never truncated.
    Every row is counted, including duplicates and rows without an id. A null source or language
    forms its own group. Other columns are ignored, and empty input returns no rows.
    """
    projected = documents.select(
        doc_id(),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        text_or_empty(),
    )
    counts = map_texts(
        projected,
        lambda texts: [np.diff(tokenizer.encode(texts)[1])],
        "n_tokens bigint",
    )
    constants = {
        "tokenizer": F.lit(tokenizer.version),
        "n_documents": F.lit(1).cast("bigint"),
    }
    return counts.withColumns(constants).select(
        "doc_id", *GROUP_COLUMNS, *COUNT_COLUMNS
    )


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Negate ``counts`` to produce deltas that remove these documents from the totals."""
    return counts.withColumns({name: -F.col(name) for name in COUNT_COLUMNS})


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas that replace documents' old counts, groups or tokenizer with the new ones."""
    return build_delete_deltas(old_counts).unionByName(new_counts)


class TokenRollup:
    """Token totals stored at ``path``. Supports only one writer at a time.

    A single commit log record references both a batch and the totals that include it, so each
    batch is applied atomically even if its job is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._journal = CommitLog(spark, path)
        self._batches = AppliedBatchRegistry(spark, path)

    def totals(self) -> DataFrame:
        """Return the current totals, with one row per non-empty group."""
        return self._totals_of(self._journal.latest()[1])

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply ``deltas`` and return True, or return False if ``batch_id`` was already committed.

        Commits are idempotent, so a batch can be replayed at any time. Null counts are ignored. A
        batch that would make a total negative raises ``ValueError`` and leaves the totals unchanged.
        """
        version, latest_record = self._journal.latest()
        if not self._batches.is_new(batch_id, latest_record and latest_record["batch"]):
            return False

        record = {"batch": batch_id, "folder": f"_versions/{uuid.uuid4().hex}"}
        count_cols = [F.col(name) for name in COUNT_COLUMNS]
        (
            deltas.select(
                *(F.col(name).cast(dtype) for name, dtype in _TOTALS_SCHEMA.items())
            )
            .unionByName(self._totals_of(latest_record))
            .groupBy(*GROUP_COLUMNS)
            .agg(
                *(
                    F.coalesce(F.sum(name), F.lit(0)).alias(name)
                    for name in COUNT_COLUMNS
                )
            )
            .filter(F.greatest(*map(F.abs, count_cols)) > 0)
            .write.parquet(f"{self._path}/{record['folder']}")
        )
        if (
            negative_row := self._totals_of(record)
            .filter(F.least(*count_cols) < 0)
            .first()
        ):
            raise ValueError(
                f"batch {batch_id} removes more than was added: {negative_row}"
            )
        self._journal.add(record, after=version)
        return True

    def _totals_of(self, record: dict | None) -> DataFrame:
        if record is None:
            return create_inline_table(self._spark, _TOTALS_SCHEMA)
        return self._spark.read.schema(to_ddl(_TOTALS_SCHEMA)).parquet(
            f"{self._path}/{record['folder']}"
        )
