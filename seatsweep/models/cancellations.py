"""Predict subscription cancellations using labels from the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import mark_matches
from seatsweep.models.training import feature_array, fit_linear, predict_probability
from seatsweep.policy import CANCELLED, UNDER_REVIEW, has_status, mostly_idle
from seatsweep.schema import TEAM_TOOL_KEY
from seatsweep.scratch import materialize
from seatsweep.session import map_concurrently

FOLDS = 4


def predict_cancellations(
    waste_df: DataFrame, changes_df: DataFrame, num_folds: int = FOLDS
) -> DataFrame:
    """Return ``cancel_risk`` and the ``cancelled`` label for each uncancelled subscription.

    ``waste_df`` is the output of `activity.subscription_waste`; the change log only supplies the
    label. Subscriptions are split into folds, and each fold is scored by a model trained on the
    others, so all predictions are out-of-fold.
    """
    uncancelled_df = waste_df.where(~has_status(CANCELLED))
    cancelled_keys_df = (
        changes_df.where(has_status(CANCELLED)).select(TEAM_TOOL_KEY).distinct()
    )
    idle_share = F.coalesce(F.try_divide("idle_seats", "total_seats"), F.lit(1.0))
    features = feature_array(
        idle_share,
        mostly_idle(),
        has_status(UNDER_REVIEW),
        F.log1p(F.greatest("monthly_cost", F.lit(0))),
        F.log1p("total_seats"),
    )
    labeled_df = materialize(
        mark_matches(
            uncancelled_df, cancelled_keys_df, TEAM_TOOL_KEY, "cancelled"
        ).select(
            "subscription_id",
            idle_share.alias("idle_share"),
            "cancelled",
            features,
            F.pmod(F.xxhash64("subscription_id"), F.lit(num_folds)).alias("fold"),
        )
    )

    def score_fold(fold: int) -> Column:
        is_held_out = F.col("fold") == fold
        model = fit_linear(
            labeled_df.where(~is_held_out), F.col("cancelled"), "binomial"
        )
        return F.when(is_held_out, predict_probability(model))

    fold_scores = map_concurrently(
        waste_df.sparkSession, score_fold, range(num_folds)
    ).values()
    return labeled_df.withColumn("cancel_risk", F.coalesce(*fold_scores)).drop(
        "features", "fold"
    )
