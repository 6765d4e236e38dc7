"""Document quality filtering with a Bradley-Terry model trained on pairwise preferences.

Each document's strength is a linear function of its text features, and the log-odds that one
document is preferred to another equal their difference in strength. Fitting is therefore logistic
regression on the feature differences of preference pairs. Documents whose strength falls below a
corpus-wide quantile are rejected.

These functions take the output of ``extract_text_features``. Materialize it first, since each of
them reads it.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.frames import doc_id, row_key, exclude_keys
from tillscope.llm.text_features import FEATURES
from tillscope.operators.quantiles import exact_quantiles

MAX_EXAMPLES = 20_000
PASS_SCORE = 0.3

_PAIRS_PER_EXAMPLE = 4
_L2_PENALTY = 1.0
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Ranker:
    """Linear model over ``FEATURES``. With a ``bias``, strength is the log-odds of high quality."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    bias: float | None = None

    def strength(self, features: Column) -> Column:
        """Compute a document's Bradley-Terry strength from its feature vector."""
        terms = (
            features[i].cast("double") * weight for i, weight in enumerate(self.weights)
        )
        return sum(terms, F.lit(self.bias or 0.0))


def fit_to_pairs(
    features: DataFrame, pairs: DataFrame, max_pairs: int = MAX_EXAMPLES
) -> Ranker:
    """Fit a ranker to preference pairs given as ``winner_id`` and ``loser_id``.

    At most ``max_pairs`` pairs are sampled by hash. Pairs with a null or unknown id are ignored.
    If there are no pairs, all documents get the same strength.
    """
    sides = ("winner", "loser")
    joined = pairs.select("winner_id", "loser_id")
    for side in sides:
        side_features = features.select("row_key.doc_id", "features").toDF(
            f"{side}_id", side
        )
        joined = joined.join(side_features, f"{side}_id")
    winners, losers = _collect_sample(joined, max_pairs, *sides)
    return (
        Ranker(tuple(_fit_bradley_terry(winners - losers).tolist()))
        if len(winners)
        else Ranker()
    )


def fit_to_labels(
    features: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Ranker:
    """Fit a ranker to binary ``labels``, preferring documents with ``quality`` 1 to those with 0.

    At most ``max_examples`` labelled documents are sampled by hash and paired at random. Strengths
    are then calibrated to log-odds by Platt scaling on the same sample. Other label values, null
    labels and labels of unknown documents are ignored. Unless both classes are present, all
    documents get the same strength, so none will be rejected.
    """
    valid_labels = labels.select(doc_id(), F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    examples = features.select("row_key.doc_id", "features").join(
        valid_labels, "doc_id"
    )
    feature_matrix, quality = _collect_sample(
        examples, max_examples, "features", "quality"
    )
    positives = np.flatnonzero(quality == 1)
    negatives = np.flatnonzero(quality == 0)
    if not len(positives) or not len(negatives):
        return Ranker(bias=0.0)

    rng = np.random.default_rng(0)
    num_pairs = _PAIRS_PER_EXAMPLE * len(feature_matrix)
    weights = _fit_bradley_terry(
        feature_matrix[rng.choice(positives, num_pairs)]
        - feature_matrix[rng.choice(negatives, num_pairs)]
    )
    # Platt's smoothed targets avoid 0 and 1, keeping the slope finite if the classes are separable.
    targets = np.where(
        quality == 1, 1 - 1 / (len(positives) + 2), 1 / (len(negatives) + 2)
    )
    inputs = np.column_stack([feature_matrix @ weights, np.ones(len(feature_matrix))])
    slope, bias = _fit_logistic_regression(inputs, targets, ridge=1e-6)
    return Ranker(tuple((slope * weights).tolist()), float(bias))


def score_documents(
    features: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    pass_score: float = PASS_SCORE,
) -> DataFrame:
    """Return ``row_key``, ``doc_id``, ``strength``, a ``score`` in [0, 1] and ``keep`` per row.

    The exact ``reject_share`` quantile of all strengths maps to ``pass_score``, and lower scores
    are rejected; documents tied at the quantile are all kept. ``reject_share`` defaults to the
    fraction of low-quality documents the ranker expects, so a clean corpus loses very few rows.

    Empty and null texts, duplicate rows and rows without an id are scored and counted normally.
    Empty input returns no rows.
    """
    if reject_share is None and ranker.bias is None:
        raise ValueError(
            "preferences alone do not say how much is poor; give a reject_share"
        )
    if reject_share is not None and not 0 <= reject_share < 1:
        raise ValueError("the reject_share must be at least 0 and below 1")
    strength = F.col("strength")
    strengths = features.select(
        "row_key", ranker.strength(F.col("features")).alias("strength")
    )
    reject_probability = (
        1 / (1 + F.exp(strength)) if reject_share is None else F.lit(reject_share)
    )
    row_count, expected_rejects = strengths.agg(
        F.count("*"), F.sum(reject_probability)
    ).first()

    threshold = 0.0
    if row_count:
        # Place the threshold midway between the last rejected and the first retained document.
        quantile = min(
            1.0, max(0.0, (round(expected_rejects) - 0.5) / max(1, row_count - 1))
        )
        threshold = exact_quantiles(
            strengths, ["strength"], quantiles={"cut": quantile}
        ).first()["cut"]
    score = pass_score / (pass_score + (1 - pass_score) * F.exp(threshold - strength))
    return strengths.select(
        "row_key", "row_key.doc_id", "strength", score.alias("score")
    ).withColumn("keep", F.col("score") >= pass_score)


def drop_rejected(documents: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter out the documents rejected by ``scores``, preserving all columns."""
    return exclude_keys(
        documents, row_key(), scores.filter(~F.col("keep")).select("row_key")
    )


def _collect_sample(examples: DataFrame, limit: int, *columns: str) -> list[np.ndarray]:
    """Collect ``columns`` from up to ``limit`` rows, sampled by hash regardless of input order."""
    sample = (
        examples.orderBy(F.xxhash64(*examples.columns))
        .limit(limit)
        .select(*columns)
        .toArrow()
    )
    return [np.array(sample[name].to_numpy().tolist(), np.float64) for name in columns]


def _fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Fit Bradley-Terry weights to winner-minus-loser feature differences."""
    scale = np.sqrt((differences**2).mean(axis=0)) + 0.01
    return (
        _fit_logistic_regression(
            differences / scale, np.ones(len(differences)), _L2_PENALTY
        )
        / scale
    )


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimize L2-regularized logistic loss by Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge / 2 * weights @ weights

    weights = np.zeros(inputs.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -inputs @ weights))
        gradient = inputs.T @ (probs - targets) + ridge * weights
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
