"""Learn a quality score from pairwise preferences with the Bradley-Terry model.

A document's strength is a linear function of its text features. The probability that one document
is preferred to another is the sigmoid of their strength difference. Preferences only determine
relative strengths, so the classification threshold is set afterwards, as a quantile of strength
over the whole corpus.

Fitting and scoring take the output of `text_statistics`, so text is scanned only once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.llm.calibration import ScoreHistogram, get_consistent_labels, hash_sample
from seatsweep.llm.text_statistics import quality_features
from seatsweep.scratch import materialize, materialize_lookup

MAX_PAIRS = 20_000
# Clip strengths to this magnitude, beyond which the sigmoid saturates in floating point.
MAX_STRENGTH = 40.0


def preferences_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample up to ``max_pairs`` id pairs: ``winner`` has ``quality`` 1 and ``loser`` has 0.

    Pairs are drawn from a hash sample of up to ``max_pairs`` ids per class. Null and conflicting
    labels are ignored. Returns no pairs unless both classes are present.
    """
    consistent_labels = materialize(get_consistent_labels(labels))

    def sample_ids(is_good: bool) -> np.ndarray:
        ids = consistent_labels.where(F.col("is_good") == is_good).select("doc_id")
        return np.sort(hash_sample(ids, max_pairs).toArrow()["doc_id"].to_numpy())

    positive_ids = sample_ids(True)
    negative_ids = sample_ids(False)
    n_pairs = len(positive_ids) * len(negative_ids)
    pair_indices = np.random.default_rng(0).choice(
        n_pairs, min(n_pairs, max_pairs), replace=False
    )
    winner_indices, loser_indices = np.divmod(pair_indices, max(len(negative_ids), 1))
    pairs = pa.table(
        {"winner": positive_ids[winner_indices], "loser": negative_ids[loser_indices]}
    )
    return labels.sparkSession.createDataFrame(pairs)


def fit_ranker(
    statistics: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    ridge: float = 1.0,
) -> np.ndarray:
    """Fit feature weights to ``preferences``, a table of ``winner`` and ``loser`` ids.

    Trains on a hash sample of at most ``max_pairs`` pairs. Pairs with a null or unknown id are
    skipped, and features are averaged over rows that share an id. Returns all-zero weights if there
    are no pairs.
    """
    pairs = materialize_lookup(
        hash_sample(preferences.select("winner", "loser"), max_pairs)
    )
    ids = pairs.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
    features = _build_features()
    means = F.array(*(F.avg(feature) for feature in features)).alias("features")
    doc_features = (
        statistics.join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(means)
    )
    features_by_id = {
        doc_id: np.array(values) for doc_id, values in doc_features.collect()
    }
    valid_pairs = sorted(
        pair
        for pair in pairs.collect()
        if all(doc_id in features_by_id for doc_id in pair)
    )
    differences = np.array(
        [
            features_by_id[winner] - features_by_id[loser]
            for winner, loser in valid_pairs
        ]
    )
    return fit_bradley_terry(differences.reshape(-1, len(features)), ridge)


def fit_bradley_terry(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimize L2-regularized logistic loss on winner-minus-loser features by damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum()
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(100):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        hessian = (differences.T * error_prob * (1 - error_prob)) @ differences
        neg_gradient = differences.T @ error_prob - ridge * weights
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), neg_gradient)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def score_quality(
    statistics: DataFrame,
    weights: np.ndarray,
    reject: float | DataFrame,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (0 or 1) and ``strength`` for each row.

    ``reject`` is either the fraction of the corpus to classify as low quality or a table of labels
    used to calibrate that fraction; single-class labels reject nothing. A document at that strength
    quantile scores ``threshold``, and ``predicted`` is 1 at or above it. Identical texts get the
    same score, so ties are never split. Null, empty and very long texts, and rows with null or
    duplicate ids, are scored normally. Other columns are ignored. Empty input returns no rows.
    """
    raw_strength = sum(
        float(weight) * feature
        for weight, feature in zip(weights, _build_features(), strict=True)
    )
    strength = F.least(
        F.greatest(raw_strength, F.lit(-MAX_STRENGTH)), F.lit(MAX_STRENGTH)
    )
    strengths = statistics.select("doc_id", strength.alias("strength"))
    labels = reject if isinstance(reject, DataFrame) else None
    histogram = ScoreHistogram.of(strengths, F.col("strength"), MAX_STRENGTH, labels)
    if labels is not None:
        reject = histogram.calibrated_share() if histogram.has_both_labels else 0.0
    sigmoid_midpoint = histogram.quantile(reject) - math.log(
        threshold / (1 - threshold)
    )
    score = 1 / (1 + F.exp(sigmoid_midpoint - F.col("strength")))
    predicted = (score >= threshold).cast("int")
    return strengths.select(
        "doc_id", score.alias("score"), predicted.alias("predicted"), "strength"
    )


def _build_features() -> list[Column]:
    """Return the rates, their square roots and length features, all near zero for typical prose."""
    rates = quality_features()
    word_length = rates.pop("word_length") - math.log(5)
    sqrt_rates = [F.sqrt(rate) for rate in rates.values()]
    inv_sqrt_words = 1 / F.sqrt(F.col("n_words") + 1)
    return [
        *rates.values(),
        *sqrt_rates,
        word_length,
        F.abs(word_length),
        inv_sqrt_words,
    ]
