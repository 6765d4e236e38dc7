"""Queries that run each operator with production settings on a directory of Parquet tables.

Every query takes ``(spark, data_dir)``. For large outputs, such as token ids, the query returns
checksums that can be used to compare runs.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import (
    decontamination,
    near_duplicates,
    packing,
    quality,
    secret_scan,
    sharding,
)
from tillscope.llm.frames import text_or_empty
from tillscope.llm.neighbours import VectorIndex
from tillscope.llm.phrase_index import PhraseIndex
from tillscope.llm.text_features import extract_text_features
from tillscope.llm.token_files import TokenFiles
from tillscope.llm.tokenizer import ID_TYPE, Tokenizer
from tillscope.sources.catalog import read_table
from tillscope.workspace import new_run_folder, materialize_as_parquet

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return read_table(spark, data_dir, "documents")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 4,096 tokens and return their positions."""
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    chunks = packing.tokenize_and_chunk(
        read_documents(spark, data_dir), tokenizer, WORD_END_ID
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and return the top five cosine neighbours of every fiftieth one."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = VectorIndex(spark, new_run_folder(spark))
    index.write(embeddings)
    return index.search(embeddings.filter(F.col("vec_id") % 50 == 0), k=5)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind, and live and example counts.

    A span covers the full match, so an assignment's span starts at the key name. ``base_sha256``
    is a digest of the spans detected by pattern matching alone.
    """
    documents = read_documents(spark, data_dir)
    matches = find_secrets_by_source(documents).withColumn(
        "start", F.col("match_start")
    )
    certain_kinds = [rule.name for rule in secret_scan.SECRET_RULES if rule.certain]

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def count_spans(field: str, value: str) -> Column:
        return F.size(filter_spans(field, value)).cast("bigint").alias(f"n_{value}")

    def serialize_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        )
        return F.array_join(formatted, ",")

    return secret_scan.spans_per_document(documents, matches).select(
        "doc_id",
        *(count_spans("kind", name) for name in certain_kinds),
        F.sha2(serialize_spans(filter_spans("kind", *certain_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
        count_spans("verdict", "live"),
        count_spans("verdict", "example"),
    )


def find_secrets_by_source(documents: DataFrame) -> DataFrame:
    """Find secrets, using ``source`` as the owner and ``lang`` as the repository."""
    return secret_scan.find_secrets(documents, repository="lang", owner="source")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, length and checksum."""
    token_files = TokenFiles(spark, new_run_folder(spark))
    documents = read_documents(spark, data_dir)
    token_files.write(documents, Tokenizer.from_file(BYTE_TOKENIZER), BYTE_END_ID)
    return token_files.read().mapInArrow(
        _with_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shuffled shards of equal row counts and read back each document's shard and slot."""
    documents = read_documents(spark, data_dir)
    return sharding.write_shards(documents, new_run_folder(spark), shards=16).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores = train_and_score_quality(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    predicted = F.col("keep").cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "strength"
    )


def train_and_score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on 80% of the labels and score all documents, holding out 20% for evaluation."""
    features = materialize_as_parquet(extract_text_features(documents))
    ranker = quality.fit_to_labels(features, labels.filter(~_is_held_out()))
    return quality.score_documents(features, ranker)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and benchmark items involved in each document's 10-gram overlaps."""
    index = PhraseIndex(spark, new_run_folder(spark))
    index.write(read_documents(spark, data_dir))
    return decontamination.compute_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        *("doc_id", "n_words", "n_hit", "n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        *("contaminated", "n_near_items"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates and flag the document to keep in each cluster."""
    return near_duplicates.cluster_near_duplicates(
        read_documents(spark, data_dir)
    ).drop("row_key")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _with_checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"].values.to_numpy().view(ID_TYPE)
        offsets = batch["ids"].offsets.to_numpy()
        checksums = [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
