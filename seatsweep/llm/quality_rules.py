"""Quality filtering with two fixed rules and an isolation forest (Liu, Ting and Zhou, 2008).

Random splits on the text statistics isolate outliers in fewer steps than typical documents, so new
kinds of low-quality text do not need their own rules. Labeled rows are used to calibrate the
anomaly threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import skew_join_aggregate
from seatsweep.llm.calibration import ScoreHistogram, get_consistent_labels, hash_sample
from seatsweep.llm.text_statistics import quality_features, text_statistics
from seatsweep.scratch import materialize


@dataclass(frozen=True)
class QualityRules:
    """Fixed rule thresholds and isolation forest hyperparameters.

    The forest is trained on a hash sample of at most ``trees * rows_per_tree`` documents that pass
    the fixed rules and are not labeled low quality. Each rate is centered on its median and
    quantized in steps of ``resolution``, so that a rare but small deviation, such as one duplicate
    line, is not treated as an anomaly. ``default_threshold`` applies unless both label classes are
    available for calibration.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 100
    rows_per_tree: int = 256
    resolution: float = 0.2
    default_threshold: float = 0.65


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, statistics, ``base_failed``, ``anomaly`` (0 to 1) and ``kept`` per row.

    A document is kept if it passes the fixed rules and its anomaly score is at most the threshold
    that minimizes misclassifications on ``labels`` (``doc_id``, ``quality`` 0 or 1). Null and
    conflicting labels are ignored. Null or empty text has no words and fails; long text is not
    truncated. Identical texts get the same result, whether their ids are distinct, duplicated or
    null. Other columns are ignored. Empty input returns no rows.
    """
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    statistics = text_statistics(docs).withColumn(
        "base_failed", too_short | too_repetitive
    )
    features = list(quality_features().values())
    negative_labels = get_consistent_labels(labels).where(~F.col("is_good"))
    candidates = skew_join_aggregate(
        statistics.where("NOT base_failed"), negative_labels, "doc_id", "left_anti"
    )
    sample = (
        hash_sample(candidates, rules.trees * rules.rows_per_tree)
        .select(features)
        .collect()
    )
    points = np.array(sorted(sample), float).reshape(-1, len(features))
    medians = np.median(points, axis=0) if len(points) else 0.0

    def quantize(rates: np.ndarray) -> np.ndarray:
        return np.trunc((rates - medians) / rules.resolution)

    forest = IsolationForest(quantize(points), rules.trees, rules.rows_per_tree)

    @F.arrow_udf("double")
    def score_anomaly(rows: pa.Array) -> pa.Array:
        rates = rows.flatten().to_numpy().reshape(len(rows), -1)
        unique_points, inverse = np.unique(quantize(rates), axis=0, return_inverse=True)
        return pa.array(forest.anomaly(unique_points)[inverse])

    scored = materialize(
        statistics.withColumn("anomaly", score_anomaly(F.array(features)))
    )
    passes_rules = ~F.col("base_failed")
    inlier_score = -F.col("anomaly")
    histogram = ScoreHistogram.of(scored.where(passes_rules), inlier_score, 1.0, labels)
    threshold = rules.default_threshold
    if histogram.has_both_labels:
        threshold = -histogram.quantile(histogram.calibrated_share())
    return scored.withColumn("kept", passes_rules & (F.col("anomaly") <= threshold))


class IsolationForest:
    """Isolation trees stored as complete binary trees in heap layout for vectorized traversal."""

    def __init__(
        self, points: np.ndarray, trees: int, rows_per_tree: int, seed: int = 0
    ) -> None:
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(points))
        self._height = max(sample_size - 1, 1).bit_length()
        self._usual_path = max(_average_path_length(sample_size), 1.0)
        shape = trees, 2 << self._height
        self._feature = np.zeros(shape, np.int64)
        self._split = np.full(shape, np.inf)
        self._depth, self._remaining = np.zeros((2, *shape))
        self._low, self._high = np.zeros((2, *shape, points.shape[1]))
        for tree in range(trees):
            self._grow(
                tree,
                1,
                points[rng.choice(len(points), sample_size, replace=False)],
                rng,
            )

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: near 1 for outliers and about 0.5 or less for inliers.

        A point outside the range of its leaf's training samples is treated as isolated by one more
        split. This detects deviations absent from the training data, for which no tree has a split.
        """
        row_indices = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for tree, (features, thresholds) in enumerate(zip(self._feature, self._split)):
            node = np.ones(len(points), np.int64)
            for _ in range(self._height):
                node = 2 * node + (
                    points[row_indices, features[node]] > thresholds[node]
                )
            leaf = tree, node
            in_bounds = (
                (points >= self._low[leaf]) & (points <= self._high[leaf])
            ).all(axis=1)
            remaining = self._remaining[leaf]
            total_path_length += self._depth[leaf] + np.where(
                in_bounds, remaining, np.minimum(remaining, 1)
            )
        return 2.0 ** (
            -np.maximum(total_path_length / len(self._split), 1) / self._usual_path
        )

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == self._height or not len(splittable_features):
            # Split thresholds below a leaf are infinite, so points reach its leftmost descendant.
            leaf = tree, node << (self._height - depth)
            self._depth[leaf], self._remaining[leaf] = depth, _average_path_length(
                len(points)
            )
            self._low[leaf] = points.min(axis=0, initial=np.inf)
            self._high[leaf] = points.max(axis=0, initial=-np.inf)
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        values = points[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self._feature[tree, node], self._split[tree, node] = feature, threshold
        self._grow(tree, 2 * node, points[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, points[values > threshold], rng)


def _average_path_length(n_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_samples`` points."""
    return 2 * sum(1 / n for n in range(2, n_samples + 1))
