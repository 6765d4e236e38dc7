"""Jobs that train, evaluate and apply the churn and spend models."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.churn import build_training_set
from tillscope.operators.evaluation import (
    compute_roc_auc,
    confusion_counts,
    with_holdout,
)
from tillscope.operators.prediction import (
    CHURN_THRESHOLD,
    DEFAULT_MAX_DEPTH,
    fit_churn_forest,
    fit_spend_forecast,
    prepare_examples,
    with_churn_probability,
    with_forecast,
    with_predicted_risk,
)
from tillscope.parallel import run_concurrently
from tillscope.sources.csv_files import write_report
from tillscope.sources.models import save_pipeline
from tillscope.sources.tables import publish

log = logging.getLogger(__name__)


def fit_with_holdout(
    lines: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH
) -> tuple[PipelineModel, DataFrame]:
    """Fit the churn model on an 80% split; return it and all examples with a ``held_out`` flag."""
    examples = with_holdout(prepare_examples(build_training_set(lines)))
    return fit_churn_forest(examples.filter(~F.col("held_out")), max_depth), examples


def train_churn_model(
    lines: DataFrame, output: str, max_depth: int = DEFAULT_MAX_DEPTH
) -> DataFrame:
    """Train the churn random forest on 80% of the customers and evaluate it on the rest.

    Writes ``churn_model`` and ``churn_metrics`` (holdout ROC AUC and confusion counts) under
    ``output``. Returns every example with its prediction.
    """
    model, examples = fit_with_holdout(lines, max_depth)
    predicted_churn = F.col("churn_probability") > CHURN_THRESHOLD
    scored = with_churn_probability(examples, model).withColumn(
        "predicted", predicted_churn.cast("int")
    )

    def write_metrics() -> None:
        holdout = scored.filter("held_out")
        auc = compute_roc_auc(holdout, "churn_probability").scalar()
        metrics = holdout.agg(*confusion_counts(predicted_churn)).withColumn("auc", auc)
        write_report(metrics, f"{output}/churn_metrics")

    run_concurrently(
        write_metrics,
        lambda: save_pipeline(lines.sparkSession, model, f"{output}/churn_model"),
    )
    log.info("saved the churn model and its metrics under %s", output)
    return scored


def score_customers(
    customers: DataFrame, model: PipelineModel, output: str
) -> DataFrame:
    """Publish features or segments with the model's churn label, as ``<output>/scored_customers``.

    The reports accept scored segments as they are, and then use these labels instead of the rule.
    """
    return publish(with_predicted_risk(customers, model), f"{output}/scored_customers")


def train_spend_forecast(lines: DataFrame, output: str) -> DataFrame:
    """Train the 90-day spend forecast model and evaluate it on a 20% holdout set.

    Writes ``spend_model`` and ``spend_metrics`` under ``output``. The metrics compare holdout errors
    with a baseline that always predicts the training mean. Returns every example with its forecast.
    """
    examples = with_holdout(prepare_examples(build_training_set(lines)))
    training = examples.filter(~F.col("held_out"))
    model = fit_spend_forecast(training)
    forecast = with_forecast(examples, model)

    errors = forecast.filter("held_out").select(
        (F.col("predicted_spend") - F.col("future_spend")).alias("error"),
        (training.select(F.avg("future_spend")).scalar() - F.col("future_spend")).alias(
            "baseline"
        ),
    )
    metrics = errors.agg(
        F.count("*").alias("num_customers"),
        F.avg(F.abs("error")).alias("mean_absolute_error"),
        F.sqrt(F.avg(F.pow("error", 2))).alias("root_mean_squared_error"),
        F.avg(F.abs("baseline")).alias("baseline_mean_absolute_error"),
    )
    run_concurrently(
        lambda: write_report(metrics, f"{output}/spend_metrics"),
        lambda: save_pipeline(lines.sparkSession, model, f"{output}/spend_model"),
    )
    log.info("saved the spend model and its metrics under %s", output)
    return forecast


def forecast_customer_value(
    customers: DataFrame, model: PipelineModel, output: str
) -> DataFrame:
    """Publish features or segments with their forecast value, as ``<output>/valued_customers``."""
    return publish(with_forecast(customers, model), f"{output}/valued_customers")
