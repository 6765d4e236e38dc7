"""Queries that train and evaluate churn and future spend models on invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import prediction
from tillscope.operators.churn import backtest_rule, build_training_set
from tillscope.operators.evaluation import compute_calibration
from tillscope.operators.features import customer_features
from tillscope.plans.prediction import (
    fit_with_holdout,
    score_customers,
    train_churn_model,
    train_spend_forecast,
)
from tillscope.sources.catalog import read_table
from tillscope.sources.models import load_pipeline, save_pipeline
from tillscope.workspace import new_run_folder


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


CHURN_TRAINING_SET_SQL = """
WITH dated AS (
    SELECT *, max(invoice_date) OVER () - INTERVAL 90 DAY AS cutoff, invoice_date < cutoff AS past
    FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
)
SELECT customer_id, coalesce(sum(quantity * unit_price) FILTER (past), 0)::DOUBLE AS total_spend,
       count(DISTINCT invoice_no) FILTER (past) AS num_orders,
       total_spend / nullif(num_orders, 0) AS avg_order_value,
       (epoch_us(cutoff) - epoch_us(max(invoice_date) FILTER (past))) // 86400000000
           AS recency_days,
       bool_and(past)::INT AS churned,
       coalesce(sum(quantity * unit_price) FILTER (NOT past), 0)::DOUBLE AS future_spend
FROM dated GROUP BY customer_id, cutoff HAVING bool_or(past)
"""


def churn_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pre-cutoff features, labelled with churn and spend over the following 90 days."""
    return build_training_set(_lines(spark, data_dir))


CHURN_RULE_BACKTEST_SQL = f"""
SELECT limit_days,
       count(*) FILTER (recency_days > limit_days AND churned = 1) AS true_positives,
       count(*) FILTER (recency_days > limit_days AND churned = 0) AS false_positives,
       count(*) FILTER (recency_days <= limit_days AND churned = 1) AS false_negatives,
       count(*) FILTER (recency_days <= limit_days AND churned = 0) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS rule_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS rule_recall
FROM (SELECT *, unnest([30, 60, 90, 120, 180]) AS limit_days
      FROM (SELECT recency_days, churned FROM ({CHURN_TRAINING_SET_SQL})
            UNION ALL SELECT NULL, NULL))
GROUP BY limit_days
"""


def churn_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recency rule against observed churn at 90 days and other thresholds."""
    return backtest_rule(build_training_set(_lines(spark, data_dir)))


def churn_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return churn predictions for the training and holdout sets."""
    scored = train_churn_model(_lines(spark, data_dir), new_run_folder(spark))
    return scored.select(
        "customer_id", "churned", "held_out", "churn_probability", "predicted"
    )


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current customer's churn probability and label with a saved random forest.

    ``cutoff_probability`` is the same model's score at the training cutoff, 90 days earlier.
    """
    lines = _lines(spark, data_dir)
    output = new_run_folder(spark)
    examples = prediction.prepare_examples(build_training_set(lines))
    save_pipeline(spark, prediction.fit_churn_forest(examples), f"{output}/churn_model")
    model = load_pipeline(spark, f"{output}/churn_model")
    cutoff_scores = prediction.with_churn_probability(
        examples, model, "cutoff_probability"
    )
    return (
        score_customers(customer_features(lines), model, output)
        .select("customer_id", "recency_days", "churn_probability", "churn_risk")
        .join(
            cutoff_scores.select("customer_id", "cutoff_probability"),
            "customer_id",
            "left",
        )
    )


def churn_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated churn predictions for three tree depths, flagging the best depth."""
    examples = prediction.prepare_examples(build_training_set(_lines(spark, data_dir)))
    return prediction.cross_validate_depths(examples)


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four measures by feature importance in the churn model."""
    model, examples = fit_with_holdout(_lines(spark, data_dir))
    return prediction.compute_feature_importance(model, examples.filter("held_out"))


def churn_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn rates per probability bin on the holdout set."""
    model, examples = fit_with_holdout(_lines(spark, data_dir))
    return compute_calibration(
        prediction.with_churn_probability(examples.filter("held_out"), model)
    )


def future_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's spend over the next 90 days and the resulting lifetime value."""
    forecast = train_spend_forecast(_lines(spark, data_dir), new_run_folder(spark))
    return forecast.select(
        "customer_id",
        "total_spend",
        "future_spend",
        "held_out",
        "predicted_spend",
        "clv_estimate",
    )
