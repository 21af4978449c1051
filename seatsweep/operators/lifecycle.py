"""Subscription status transitions: flagging, resetting and removal of the last seat.

Each transition returns the full subscriptions table with the new ``status``, the
``previous_status``, and any additional input columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import mark_matches
from seatsweep.policy import ACTIVE, UNDER_REVIEW, should_flag_for_review, has_status


def status_changed() -> Column:
    """Return a predicate matching rows whose status was changed by a transition in this module."""
    return F.col("status") != F.col("previous_status")


def flag_idle_subscriptions(waste: DataFrame) -> DataFrame:
    """Flag active subscriptions for review if at least half their assigned seats are idle.

    ``waste`` is the output of `activity.subscription_waste`. The operation is idempotent: it never
    clears a flag or cancels a subscription.
    """
    return _set_status(waste, UNDER_REVIEW, where=should_flag_for_review())


def reset_status(subscriptions: DataFrame, from_status: str | None = None) -> DataFrame:
    """Reset all subscriptions to active, or only those whose status is exactly ``from_status``."""
    should_reset = F.lit(True) if from_status is None else has_status(from_status)
    return _set_status(subscriptions, ACTIVE, where=should_reset)


def put_under_review(subscriptions: DataFrame, targets: DataFrame) -> DataFrame:
    """Flag the subscriptions whose id appears in ``targets``, regardless of current status."""
    ids = targets.select("subscription_id").distinct()
    marked = mark_matches(subscriptions, ids, ["subscription_id"], "named")
    return _set_status(marked, UNDER_REVIEW, where=F.col("named")).drop("named")


def flag_emptied(
    subscriptions: DataFrame, seats: DataFrame, is_removed: Column
) -> DataFrame:
    """Flag subscriptions left with no seats after removing those that match ``is_removed``.

    Overrides any status, including CANCELLED. Subscriptions that already had no seats are
    unaffected. Adds ``seats_removed`` and ``seats_left``.
    """
    seat_counts = seats.groupBy("subscription_id").agg(
        F.count_if(is_removed).alias("seats_removed"),
        F.count_if(~is_removed).alias("seats_left"),
    )
    with_counts = subscriptions.join(seat_counts, "subscription_id", "left").fillna(
        0, ["seats_removed", "seats_left"]
    )
    lost_last_seat = (F.col("seats_removed") > 0) & (F.col("seats_left") == 0)
    return _set_status(with_counts, UNDER_REVIEW, where=lost_last_seat)


def _set_status(subscriptions: DataFrame, status: str, where: Column) -> DataFrame:
    old_status = F.col("status")
    return subscriptions.withColumns(
        {
            "previous_status": old_status,
            "status": F.when(where, status).otherwise(old_status),
        }
    )
