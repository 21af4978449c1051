"""Shared quality model utilities: labels, bounded sampling and thresholds from exact histograms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import skew_join_aggregate

# Number of score bins, which bounds the amount of data collected to the driver.
HISTOGRAM_BINS = 20_000


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``is_good`` for ids whose 0/1 ``quality`` labels all agree."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.avg("quality").alias("mean"))
        .where(F.col("mean").isin(0, 1))
        .select("doc_id", (F.col("mean") == 1).alias("is_good"))
    )


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows with the lowest hashes, independent of partitioning.

    Rows are prefiltered to about ``2 * size``; otherwise every task would return ``size`` rows.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 2)
    hash_threshold = min((2 * size << 62) // max(df.count(), 1), 1 << 62)
    return df.where(row_hash < hash_threshold).distinct().orderBy(row_hash).limit(size)


@dataclass(frozen=True)
class ScoreHistogram:
    """Cumulative total, good and bad row counts at ascending thresholds between non-empty bins."""

    cuts: np.ndarray
    rows: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def of(
        cls,
        scored_docs: DataFrame,
        score: Column,
        limit: float,
        labels: DataFrame | None,
    ) -> ScoreHistogram:
        """Build a histogram of all rows and labelled rows for scores in ``[-limit, limit]``."""
        bin_width = 2 * limit / HISTOGRAM_BINS
        binned = scored_docs.select("doc_id", F.floor(score / bin_width).alias("cell"))
        if labels is None:
            binned = binned.withColumn("is_good", F.lit(None).cast("boolean"))
        else:
            binned = skew_join_aggregate(
                binned, get_consistent_labels(labels), "doc_id", "left"
            )
        aggregates = F.count("*"), F.count_if("is_good"), F.count_if(~F.col("is_good"))
        histogram = np.array(
            sorted(binned.groupBy("cell").agg(*aggregates).collect())
        ).reshape(-1, 4)
        centers = np.concatenate(
            [
                [-limit - bin_width],
                (histogram[:, 0] + 0.5) * bin_width,
                [limit + 2 * bin_width],
            ]
        )
        cumulative_counts = np.vstack(
            [np.zeros(3), np.cumsum(histogram[:, 1:], axis=0)]
        )
        return cls((centers[:-1] + centers[1:]) / 2, *cumulative_counts.T)

    @property
    def has_both_labels(self) -> bool:
        """Whether both good and bad rows are available for calibration."""
        return bool(self.good[-1] and self.bad[-1])

    def calibrated_share(self) -> float:
        """Return the fraction of lowest-scoring rows to reject to minimize misclassifications.

        Errors are counted on labelled rows. Among equally good thresholds, the one closest to the
        midpoint of their range is used.
        """
        errors = self.good + self.bad[-1] - self.bad
        best_indices = np.flatnonzero(errors == errors.min())
        midpoint = (self.cuts[best_indices[0]] + self.cuts[best_indices[-1]]) / 2
        return self.rows[
            best_indices[np.abs(self.cuts[best_indices] - midpoint).argmin()]
        ] / max(self.rows[-1], 1)

    def quantile(self, fraction: float) -> float:
        """Return the threshold closest to the ``fraction`` quantile, without splitting ties."""
        return float(self.cuts[np.abs(self.rows - fraction * self.rows[-1]).argmin()])
