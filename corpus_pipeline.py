"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the output of the previous stage and the directory
containing the ``labels`` and ``benchmark`` tables. All but the last stage preserve the input
columns. Nulls, empty and long texts, duplicate rows and empty tables are handled as documented by
each stage's operator; none of these cause a row to be dropped, except that duplicates are removed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import (
    decontamination,
    near_duplicates,
    packing,
    quality,
    queries,
    secret_scan,
)
from tillscope.llm.frames import temp_column_name
from tillscope.llm.phrase_index import PhraseIndex
from tillscope.llm.tokenizer import Tokenizer
from tillscope.session import build_session
from tillscope.sources.catalog import read_table
from tillscope.workspace import new_run_folder, materialize_as_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker. Keep all if there are no usable labels."""
    scores = queries.train_and_score_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_rejected(docs, scores)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster."""
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.cluster_near_duplicates(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or a shorter item in full."""
    index = PhraseIndex(spark, new_run_folder(spark))
    index.write(docs)
    return decontamination.drop_contaminated(
        docs, index, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with the placeholder for its verdict and adjust ``n_chars`` to match."""
    original_length_col = temp_column_name("length")
    with_length_df = docs.withColumn(original_length_col, F.length("text"))
    redacted_df = secret_scan.redact_secrets(
        with_length_df, queries.find_secrets_by_source(docs)
    )
    length_delta = F.coalesce(F.length("text") - F.col(original_length_col), F.lit(0))
    return redacted_df.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        original_length_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, sequence id and offset."""
    tokenizer = Tokenizer.from_file(queries.WORD_TOKENIZER)
    chunks = packing.tokenize_and_chunk(docs, tokenizer, queries.WORD_END_ID)
    return packing.pack_chunks(chunks).select(
        *("doc_id", "piece", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("sequence_id", "offset", "ids"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
