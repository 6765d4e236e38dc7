"""Random forest models that predict churn and future spend from the four customer measures.

Training data comes from :func:`tillscope.operators.churn.build_training_set`.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.labels import is_lapsed, risk_label
from tillscope.operators.evaluation import compute_roc_auc, assign_fold
from tillscope.operators.scaling import complete_rows, is_complete
from tillscope.parallel import run_concurrently
from tillscope.schema import MEASURES
from tillscope.workspace import (
    build_lookup_table,
    cached,
    materialize_statistics,
    materialize,
    create_inline_table,
)

DEFAULT_MAX_DEPTH = 5
TUNING_DEPTHS = (3, 6, 9)
CHURN_THRESHOLD = 0.5
MIN_PARTITIONS = 4
ROWS_PER_PARTITION = 1_000_000

_FOREST_PARAMS = {"numTrees": 20, "maxBins": 64, "minInstancesPerNode": 10, "seed": 42}


def prepare_examples(
    examples: DataFrame,
    min_partitions: int = MIN_PARTITIONS,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Return the complete rows, partitioned by customer ID and sorted within each partition.

    Bootstrap sampling depends on partitioning and row order. The partition count depends only on
    the row count and these two settings, so the same examples give the same model on any cluster.
    """
    complete_df = materialize(complete_rows(examples))
    num_partitions = max(min_partitions, -(-complete_df.count() // rows_per_partition))
    sorted_df = complete_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    return materialize(sorted_df)


def fit_churn_forest(
    examples: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH
) -> PipelineModel:
    """Train a random forest classifier to predict ``churned``. Expects complete rows."""
    classifier = RandomForestClassifier(
        labelCol="churned", maxDepth=max_depth, **_FOREST_PARAMS
    )
    return _fit([_build_assembler(), classifier], examples)


def with_churn_probability(
    customers: DataFrame, model: PipelineModel, output_col: str = "churn_probability"
) -> DataFrame:
    """Add the predicted churn probability, which is null if any measure is missing."""
    # A model trained without churned customers has no probability entry for the positive class.
    positive_prob = F.coalesce(
        F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0)
    )
    input_df = customers.drop(output_col)
    probability = F.when(is_complete(), positive_prob).alias(output_col)
    return model.transform(input_df).select(*input_df.columns, probability)


def with_predicted_risk(customers: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``churn_probability`` and a ``churn_risk`` label, which downstream reports use as is.

    Customers that the model cannot score fall back to the recency rule.
    """
    at_risk = F.coalesce(F.col("churn_probability") > CHURN_THRESHOLD, is_lapsed())
    return with_churn_probability(customers, model).withColumn(
        "churn_risk", risk_label(at_risk)
    )


def cross_validate_depths(
    examples: DataFrame, depths: Sequence[int] = TUNING_DEPTHS, num_folds: int = 3
) -> DataFrame:
    """Return each customer's out-of-fold ``churn_probability`` for each ``max_depth``.

    ``cv_auc`` is the ROC AUC over a depth's pooled predictions. ``chosen`` flags the depth with the
    highest AUC, with ties going to the smallest depth.
    """
    folds_df = examples.withColumn("fold", assign_fold(num_folds))

    def predict_fold(depth: int, fold: int) -> DataFrame:
        model = fit_churn_forest(folds_df.filter(F.col("fold") != fold), depth)
        holdout_df = folds_df.filter(F.col("fold") == fold).withColumn(
            "max_depth", F.lit(depth)
        )
        return with_churn_probability(holdout_df, model)

    columns = ["customer_id", "max_depth", "churned", "fold", "churn_probability"]
    with cached(folds_df):
        fold_results = run_concurrently(
            *(partial(predict_fold, d, f) for d in depths for f in range(num_folds))
        )
        predictions = materialize(
            reduce(DataFrame.unionByName, fold_results).select(*columns)
        )
    scores = materialize_statistics(
        compute_roc_auc(predictions, "churn_probability", "max_depth")
    )
    best_depth = scores.orderBy(F.desc("auc"), "max_depth").first()["max_depth"]
    return predictions.join(build_lookup_table(scores), "max_depth").select(
        *columns,
        F.col("auc").alias("cv_auc"),
        (F.col("max_depth") == best_depth).alias("chosen"),
    )


def compute_feature_importance(
    model: PipelineModel, holdout_df: DataFrame
) -> DataFrame:
    """Compute impurity-based and ablation-based feature importance for a churn model.

    ``importance`` is the measure's share of the total impurity decrease and determines its rank.
    ``auc_drop`` is the decrease in AUC on ``holdout_df`` when the measure is replaced by its
    median. It is small for a measure that is redundant with the others.
    """
    medians = holdout_df.select(
        *(F.percentile_approx(name, 0.5) for name in MEASURES)
    ).first()
    ablated_df = holdout_df.withColumn(
        "hidden", F.explode(F.lit([*MEASURES, "nothing"]))
    ).withColumns(
        {
            name: F.when(F.col("hidden") == name, median).otherwise(F.col(name))
            for name, median in zip(MEASURES, medians)
        }
    )
    scores = compute_roc_auc(
        with_churn_probability(ablated_df, model), "churn_probability", "hidden"
    )
    scores = materialize_statistics(scores.withColumnRenamed("hidden", "measure"))
    baseline_auc = scores.filter(F.col("measure") == "nothing").select("auc").scalar()

    importances = sorted(
        zip(model.stages[-1].featureImportances.toArray(), MEASURES), reverse=True
    )
    ranking = create_inline_table(
        holdout_df.sparkSession,
        {"measure": "string", "importance_rank": "int", "importance": "double"},
        [
            (name, rank, importance)
            for rank, (importance, name) in enumerate(importances, 1)
        ],
    )
    return ranking.join(scores, "measure", "left").select(
        *ranking.columns, (baseline_auc - F.col("auc")).alias("auc_drop")
    )


def fit_spend_forecast(examples: DataFrame) -> PipelineModel:
    """Train a random forest regressor to predict ``future_spend``. Expects complete rows.

    Spend is heavy-tailed and trees cannot extrapolate, so the target is normalized by the
    customer's absolute past spend plus one average order value.
    """
    (mean_order_value,) = examples.select(
        F.round(F.avg(F.abs("avg_order_value")))
    ).first()
    scale_sql = f"(abs(total_spend) + {max(mean_order_value or 0.0, 1.0)!r}D)"
    regressor = RandomForestRegressor(
        labelCol="relative_spend",
        maxDepth=DEFAULT_MAX_DEPTH,
        featureSubsetStrategy="3",
        **_FOREST_PARAMS,
    )
    rescaler = SQLTransformer(
        statement=f"SELECT *, prediction * {scale_sql} AS predicted_spend FROM __THIS__"
    )
    labelled_df = examples.withColumn(
        "relative_spend", F.col("future_spend") / F.expr(scale_sql)
    )
    return _fit([_build_assembler(), regressor, rescaler], labelled_df)


def with_forecast(customers: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_spend`` and ``clv_estimate`` (past + predicted); null for incomplete rows."""
    predicted_spend = F.when(is_complete(), F.col("predicted_spend"))
    input_df = customers.drop("predicted_spend")
    return (
        model.transform(input_df)
        .select(*input_df.columns, predicted_spend.alias("predicted_spend"))
        .withColumn("clv_estimate", F.col("total_spend") + F.col("predicted_spend"))
    )


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(
        inputCols=list(MEASURES), outputCol="features", handleInvalid="keep"
    )


def _fit(stages: list, examples: DataFrame) -> PipelineModel:
    if examples.isEmpty():
        raise ValueError(
            "there are no customers with complete measures from before the cutoff"
        )
    return Pipeline(stages=stages).fit(examples)
