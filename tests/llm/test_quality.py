"""Tests for the quality ranker. Low-quality documents are built by corrupting synthetic text."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillscope.llm import quality, queries
from tillscope.llm.text_features import FEATURES, measure, extract_text_features
from tillscope.workspace import create_inline_table, materialize_as_parquet

LOW_QUALITY_GENERATORS = [
    lambda words: "### ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[:1] * len(words)),
]


def create_labels_df(spark, rows):
    return create_inline_table(spark, {"doc_id": "bigint", "quality": "int"}, rows)


def spoiled(seed, share):
    words = generate_text(seed, 200).split()
    return " ".join(
        "$$$" if i < share * len(words) else word for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus in which every fifth document is low quality."""
    texts = [generate_text(i, 60 + i) for i in range(300)]
    texts[::5] = [
        LOW_QUALITY_GENERATORS[i % 3](text.split()) for i, text in enumerate(texts[::5])
    ]
    return with_conflicting_columns(documents(spark, *enumerate(texts)))


@pytest.fixture(scope="module")
def features(corpus):
    return materialize_as_parquet(extract_text_features(corpus))


@pytest.fixture(scope="module")
def ranker(spark, features):
    rows = [(n, int(n % 5 > 0)) for n in range(150)] + [
        (1, None),
        (None, 0),
        (2, 7),
        (999, 0),
    ]
    return quality.fit_to_labels(features, create_labels_df(spark, rows))


def test_features_are_computed_per_document():
    texts = ["", "Go go go GO 42 #\n", generate_text(1, 50), "go"]
    batched = measure(pa.array(texts))
    assert np.array_equal(
        batched, np.vstack([measure(pa.array([text])) for text in texts])
    )
    actual = dict(zip(FEATURES, batched[1] ** 2))
    byte_counts = [
        actual[name] * (17 + 50)
        for name in ("capitals", "digits", "symbols", "line_breaks")
    ]
    repetition_features = (
        "doubled_words",
        "repeated_words",
        "commonest_word",
        "repeated_phrases",
    )
    assert byte_counts == pytest.approx([3, 2, 1, 1], abs=1e-4)
    assert [actual[name] * (5 + 10) for name in repetition_features] == pytest.approx(
        [3, 3, 4, 1], abs=1e-4
    )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    diffs = rng.normal(size=(20_000, 3))
    first_wins = rng.random(len(diffs)) < 1 / (1 + np.exp(-diffs @ weights))
    fitted_weights = quality._fit_bradley_terry(
        np.where(first_wins[:, None], diffs, -diffs)
    )
    assert fitted_weights == pytest.approx(weights, abs=0.1)


def test_pairwise_ranker_generalizes_to_unseen_documents(spark):
    noise_rates = np.random.default_rng(1).random(120)
    features = materialize_as_parquet(
        extract_text_features(
            documents(spark, *enumerate(map(spoiled, range(120), noise_rates)))
        )
    )
    rows = [
        sorted((n, n + step), key=noise_rates.__getitem__)
        for n in range(60)
        for step in (1, 7)
    ]
    pairs_df = create_inline_table(
        spark, {"winner_id": "bigint", "loser_id": "bigint"}, [*rows, (None, 1)]
    )
    ranker = quality.fit_to_pairs(features, pairs_df)
    scores = collect_sorted_rows(
        quality.score_documents(features, ranker, 0.25), "doc_id", "strength", "keep"
    )
    assert np.corrcoef([row[1] for row in scores[70:]], noise_rates[70:])[0, 1] < -0.95
    assert sum(not keep for *_, keep in scores) == 30
    assert quality.fit_to_pairs(features, pairs_df.limit(0)) == quality.Ranker()
    with pytest.raises(ValueError, match="reject_share"):
        quality.score_documents(features, ranker)


def test_drops_only_low_quality_documents(corpus, features, ranker):
    filtered_df = quality.drop_rejected(
        corpus, quality.score_documents(features, ranker)
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        corpus.filter("doc_id % 5 > 0")
    )


def test_clean_corpus_has_few_false_rejections(features, ranker):
    scores_df = quality.score_documents(
        features.filter("row_key.doc_id % 5 > 0"), ranker
    )
    assert scores_df.filter("NOT keep").count() <= 2


def test_training_sample_is_bounded_and_independent_of_row_order(spark, features):
    labels_df = create_labels_df(spark, [(n, int(n % 5 > 0)) for n in range(300)])
    ranker = quality.fit_to_labels(features, labels_df, max_examples=40)
    assert ranker == quality.fit_to_labels(
        features.repartition(5), labels_df, max_examples=40
    )
    assert ranker != quality.fit_to_labels(features, labels_df)


def test_edge_case_scores_depend_only_on_text(spark, ranker):
    df = with_conflicting_columns(documents(spark, *make_edge_case_rows()))
    scores = collect_sorted_rows(
        quality.score_documents(extract_text_features(df), ranker), "doc_id", "score"
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] and dict(scores)[5] == dict(scores)[6]
    assert quality.score_documents(
        extract_text_features(documents(spark)), ranker
    ).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]], ids=["none", "one kind"])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, features, labels):
    ranker = quality.fit_to_labels(features, create_labels_df(spark, labels))
    assert set(
        collect_sorted_rows(quality.score_documents(features, ranker), "keep")
    ) == {(True,)}


def test_quality_query_is_accurate_on_held_out_labels(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    scores_df = materialize_as_parquet(queries.quality_scores(spark, medium_data))
    assert scores_df.filter("predicted != int(score >= 0.3)").isEmpty()
    held_out = np.array(
        collect_sorted_rows(
            scores_df.join(labels_df, "doc_id").filter("held_out"),
            "quality",
            "predicted",
        )
    )
    assert all(
        (held_out[held_out[:, 0] == label, 1] == label).mean() >= 0.9
        for label in (0, 1)
    )

    flipped_labels_df = labels_df.join(scores_df, "doc_id").withColumn(
        "quality", F.expr("quality ^ int(held_out)")
    )
    rescored_df = queries.train_and_score_quality(
        queries.read_documents(spark, medium_data), flipped_labels_df
    )
    assert collect_sorted_rows(rescored_df, "doc_id", "score") == collect_sorted_rows(
        scores_df, "doc_id", "score"
    )
