"""Tests that evaluate the models on held-out customers against simple baselines."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    filter_complete_rows,
    read_csv_lines,
    features_table,
    collect_sorted_rows,
    to_pandas,
)
from tillscope.operators import prediction
from tillscope.operators.evaluation import compute_roc_auc, compute_calibration
from tillscope.plans.prediction import train_churn_model, train_spend_forecast
from tillscope.queries import features
from tillscope.queries import prediction as queries
from tillscope.schema import FEATURES_SCHEMA, MEASURES
from tillscope.sources.catalog import read_table
from tillscope.sources.models import load_pipeline
from tillscope.workspace import create_inline_table


def auc(scores, churned):
    """Compute ROC AUC as the fraction of churned/retained pairs ranked correctly; ties count half."""
    scores = np.asarray(scores, float)
    churned = np.asarray(churned, bool)
    return (np.sign(scores[churned][:, None] - scores[~churned]).mean() + 1) / 2


def read_metrics(path):
    names, values = (row.split(",") for row in read_csv_lines(path))
    return dict(zip(names, map(float, values)))


@pytest.fixture(scope="module")
def examples(spark, medium_data):
    return filter_complete_rows(
        to_pandas(queries.churn_training_set(spark, medium_data))
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic training data in which a low order count is the only predictor of churn."""
    rng = np.random.default_rng(2)
    rows = [
        (n, rng.random(), n % 10, rng.random(), int(rng.integers(300)), int(n % 10 < 4))
        for n in range(600)
    ]
    return create_inline_table(spark, {**FEATURES_SCHEMA, "churned": "int"}, rows)


def test_roc_auc_is_exact_per_group(spark):
    rng = np.random.default_rng(4)
    rows = [(n % 2, float(rng.integers(6)), int(rng.integers(2))) for n in range(300)]
    schema = {"customer_id": "bigint", "part": "int", "x": "double", "churned": "int"}
    df = create_inline_table(
        spark, schema, [(n, *row) for n, row in enumerate([*rows, (2, 1.0, 1)])]
    )
    groups = pd.DataFrame(rows).groupby(0)
    expected = [(key, pytest.approx(auc(group[1], group[2]))) for key, group in groups]
    assert collect_sorted_rows(compute_roc_auc(df, "x", "part")) == [
        *expected,
        (2, None),
    ]


def test_predictive_feature_is_learned_and_ranked_first(spark, planted):
    model = prediction.fit_churn_forest(planted.where("customer_id < 450"))
    importance_df = prediction.compute_feature_importance(
        model, planted.where("customer_id >= 450")
    )
    top_feature, *other_features = importance_df.orderBy("importance_rank").collect()
    assert top_feature.measure == "num_orders"
    assert top_feature.importance > 0.9 and top_feature.auc_drop > 0.3
    assert [row.auc_drop for row in other_features] == pytest.approx([0] * 3, abs=0.01)

    rows = [(1, 0.5, 1, 0.5, 0), (2, 0.5, 9, 0.5, 200)]
    rows += [(3, 0.5, 0, None, 91), (4, 0.5, 1, 0.5, None)]
    scored_df = prediction.with_predicted_risk(features_table(spark, rows), model)
    assert collect_sorted_rows(
        scored_df, "customer_id", "churn_risk", scored_df.churn_probability.isNull()
    ) == [
        (1, "High", False),
        (2, "Low", False),
        (3, "High", True),
        (4, "Low", True),
    ]


def test_training_ignores_row_order(planted):
    def fit_and_predict(train_df):
        model = prediction.fit_churn_forest(prediction.prepare_examples(train_df))
        return collect_sorted_rows(prediction.with_churn_probability(planted, model))

    assert fit_and_predict(planted.repartition(3)) == fit_and_predict(
        planted.orderBy("total_spend")
    )


@pytest.mark.parametrize("churned", [0, 1])
def test_forest_trained_on_single_class_predicts_that_class(planted, churned):
    model = prediction.fit_churn_forest(planted.where(f"churned = {churned}"))
    scored_df = prediction.with_churn_probability(planted, model)
    assert set(collect_sorted_rows(scored_df, "churn_probability")) == {(churned,)}


def test_empty_training_set_raises_descriptive_error(planted):
    with pytest.raises(ValueError, match="no customers with complete measures"):
        prediction.fit_churn_forest(planted.limit(0))


def test_churn_model_is_competitive_with_baseline_and_is_saved(
    spark, medium_data, examples, folder
):
    scored_df = train_churn_model(
        read_table(spark, medium_data, "invoice_lines"), folder
    )
    scored_pdf = to_pandas(scored_df)
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    assert sorted(scored_pdf.customer_id) == sorted(examples.customer_id)
    assert 0.15 <= scored_pdf.held_out.mean() <= 0.25
    assert (scored_pdf.predicted == (scored_pdf.churn_probability > 0.5)).all()

    metrics = read_metrics(f"{folder}/churn_metrics")
    assert metrics["auc"] == pytest.approx(
        auc(holdout_pdf.churn_probability, holdout_pdf.churned)
    )
    assert metrics["auc"] >= auc(holdout_pdf.recency_days, holdout_pdf.churned) - 0.02
    assert (
        metrics["false_positives"]
        == (holdout_pdf.predicted > holdout_pdf.churned).sum()
    )

    model = load_pipeline(spark, f"{folder}/churn_model")
    rescored_df = prediction.with_churn_probability(scored_df, model, "again")
    assert rescored_df.where("abs(again - churn_probability) > 1e-12").isEmpty()


def test_scores_cover_all_customers_and_are_calibrated(spark, medium_data, examples):
    result_pdf = to_pandas(queries.churn_scores(spark, medium_data))
    features_pdf = to_pandas(features.customer_features(spark, medium_data))
    assert sorted(result_pdf.customer_id) == sorted(features_pdf.customer_id)
    scored_pdf = result_pdf.dropna(subset="churn_probability")
    assert set(scored_pdf.customer_id) == set(
        filter_complete_rows(features_pdf).customer_id
    )
    train_pdf = examples.merge(result_pdf.drop(columns="recency_days"))
    assert (
        train_pdf.cutoff_probability.count()
        == result_pdf.cutoff_probability.count()
        == len(examples)
    )
    assert train_pdf.cutoff_probability.mean() == pytest.approx(
        train_pdf.churned.mean(), abs=0.05
    )
    baseline_auc = auc(train_pdf.recency_days, train_pdf.churned)
    assert auc(train_pdf.cutoff_probability, train_pdf.churned) >= baseline_auc - 0.02


def test_tuning_selects_depth_with_highest_cv_auc(spark, medium_data, examples):
    cv_pdf = to_pandas(queries.churn_model_tuning(spark, medium_data))
    assert len(cv_pdf) == 3 * len(examples)
    assert (cv_pdf.groupby("customer_id").fold.nunique() == 1).all()
    assert cv_pdf.fold.value_counts(normalize=True).between(0.25, 0.42).all()
    auc_by_depth = {}
    for depth, group in cv_pdf.groupby("max_depth"):
        auc_by_depth[depth] = auc(group.churn_probability, group.churned)
        assert group.cv_auc.unique().tolist() == pytest.approx([auc_by_depth[depth]])
    assert (
        cv_pdf.chosen == (cv_pdf.max_depth == max(auc_by_depth, key=auc_by_depth.get))
    ).all()
    assert (
        max(auc_by_depth.values())
        >= auc(examples.recency_days, examples.churned) - 0.02
    )


def test_calibration_bins_include_zero_and_one(spark):
    rows = [(0.0, 0), (0.05, 1), (0.5, 0), (1.0, 1)]
    scored_df = create_inline_table(
        spark, {"churn_probability": "double", "churned": "int"}, rows
    )
    assert collect_sorted_rows(compute_calibration(scored_df)) == [
        (1, 2, 0.025, 0.5),
        (6, 1, 0.5, 0),
        (10, 1, 1, 1),
    ]


def test_holdout_calibration_error_is_within_tolerance(spark, medium_data):
    bins_pdf = to_pandas(queries.churn_model_calibration(spark, medium_data))
    errors = (bins_pdf.predicted_share - bins_pdf.churned_share).abs()
    assert np.average(errors, weights=bins_pdf.num_customers) < 0.1


def test_importances_cover_all_features_and_sum_to_one(spark, small_data):
    importance_pdf = to_pandas(queries.churn_feature_importance(spark, small_data))
    assert sorted(importance_pdf.measure) == sorted(MEASURES)
    assert importance_pdf.importance.sum() == pytest.approx(1)
    assert importance_pdf.sort_values(
        "importance_rank"
    ).importance.is_monotonic_decreasing


def test_spend_forecast_is_competitive_with_baselines_and_is_saved(
    spark, medium_data, folder
):
    forecast_df = train_spend_forecast(
        read_table(spark, medium_data, "invoice_lines"), folder
    )
    forecast_pdf = to_pandas(forecast_df)
    holdout_pdf = forecast_pdf[forecast_pdf.held_out]
    assert np.isfinite(forecast_pdf.predicted_spend).all()
    assert (
        forecast_pdf.clv_estimate
        == forecast_pdf.total_spend + forecast_pdf.predicted_spend
    ).all()

    mae = (holdout_pdf.predicted_spend - holdout_pdf.future_spend).abs().mean()
    assert (
        mae
        < (
            forecast_pdf[~forecast_pdf.held_out].future_spend.mean()
            - holdout_pdf.future_spend
        )
        .abs()
        .mean()
    )
    assert read_metrics(f"{folder}/spend_metrics")[
        "mean_absolute_error"
    ] == pytest.approx(mae)
    ranks = holdout_pdf[["predicted_spend", "total_spend", "future_spend"]].rank()
    spearman_corr = ranks.corr().future_spend
    assert spearman_corr.predicted_spend >= spearman_corr.total_spend - 0.05

    model = load_pipeline(spark, f"{folder}/spend_model")
    rescored_pdf = to_pandas(
        prediction.with_forecast(forecast_df.select(*FEATURES_SCHEMA), model)
    )
    assert sorted(rescored_pdf.predicted_spend) == pytest.approx(
        sorted(forecast_pdf.predicted_spend)
    )


def test_forest_is_independent_of_parallelism_and_partitioning(
    spark, planted, monkeypatch
):
    noisy_df = planted.withColumn("churned", (planted.customer_id % 7 < 3).cast("int"))

    def fit_and_predict(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        model = prediction.fit_churn_forest(
            prediction.prepare_examples(noisy_df.repartition(parallelism))
        )
        return collect_sorted_rows(prediction.with_churn_probability(noisy_df, model))

    assert fit_and_predict(2) == fit_and_predict(5)
