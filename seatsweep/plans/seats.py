"""Jobs that add and remove seats. Seats and the resulting status changes commit atomically."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import skew_join_aggregate, mark_matches
from seatsweep.operators import activity, lifecycle, seat_log
from seatsweep.operators.integrity import assign_keys, get_max_id
from seatsweep.policy import ACTIVE, IdleRule, has_status
from seatsweep.schema import SEAT_KEY, SEATS, SUBSCRIPTIONS
from seatsweep.scratch import materialize
from seatsweep.sources.store import Append, Replace, Store

REJECTED_CHANGES = "rejected_seat_changes"
BATCH_VIOLATIONS = "seat_batch_violations"


def remove_seats(store: Store, removals: DataFrame) -> DataFrame:
    """Delete the seats listed in ``removals`` and flag the subscriptions left with no seats.

    Returns each subscription's ``seats_removed``, ``seats_left`` and new ``status``.
    """
    marked = mark_matches(
        store.seats, removals.select(SEAT_KEY).distinct(), SEAT_KEY, "removed"
    )
    subscriptions = _delete_seats(store, marked, F.col("removed"))
    return subscriptions.select(
        "subscription_id", "seats_removed", "seats_left", "status"
    )


def reclaim_idle_seats(store: Store, rule: IdleRule) -> DataFrame:
    """Delete all idle seats from active subscriptions and flag those left with no seats.

    Returns the deleted seats with their last-used date and their subscription's resulting state.
    """
    seats = store.seats.join(activity.get_last_usage(store.events), SEAT_KEY, "left")
    active = store.subscriptions.where(has_status(ACTIVE))
    marked = materialize(mark_matches(seats, active, ["subscription_id"], "is_active"))
    is_reclaimable = F.col("is_active") & rule.is_idle()
    subscriptions = _delete_seats(store, marked, is_reclaimable)
    return (
        marked.where(is_reclaimable)
        .join(subscriptions, "subscription_id")
        .select("seat_id", *SEAT_KEY, "last_used_date", "seats_left", "status")
    )


def apply_seat_changes(store: Store, changes: DataFrame, batch_name: str) -> DataFrame:
    """Replay a log of assignments and removals in time order. Idempotent per ``batch_name``.

    A subscription that loses its last seat at any point goes under review. Returns the stored
    seats, with ``is_new`` set for those created by this batch or later.
    """
    batch_key = f"seat_changes:{batch_name}"
    if store.mark(batch_key) is None:
        seats = store.seats
        subscriptions = store.subscriptions
        max_id = get_max_id(seats, "seat_id")
        validated = materialize(
            seat_log.validate_seat_changes(changes, subscriptions, store.users)
        )
        valid_changes = validated.where(F.col("reason").isNull())
        effective = materialize(seat_log.effective_changes(seats, valid_changes))
        emptied = seat_log.last_seat_removals(seats, effective)
        flagged = lifecycle.put_under_review(subscriptions, emptied)
        store.commit(
            {
                SEATS.name: Replace(seat_log.seats_after(seats, effective, max_id)),
                SUBSCRIPTIONS.name: Replace(flagged.select(SUBSCRIPTIONS.columns)),
                REJECTED_CHANGES: Append(validated.dropna(subset=["reason"])),
            },
            marks={batch_key: max_id},
        )
    return store.seats.withColumn("is_new", F.col("seat_id") > store.mark(batch_key))


def append_seat_batches(store: Store, changes: DataFrame) -> DataFrame:
    """Append each subscription's assignments atomically; one invalid row rejects its whole batch.

    Returns each batch's outcome and its subscription's resulting seat count.
    """
    seats = store.seats
    assignments = materialize(
        seat_log.validate_assignments(changes, seats, store.subscriptions, store.users)
    )
    outcomes = seat_log.get_batch_outcomes(assignments)
    accepted = skew_join_aggregate(
        assignments, outcomes.where("accepted"), "subscription_id", "left_semi"
    )
    new_seats = assign_keys(
        accepted, "seat_id", SEAT_KEY, after=get_max_id(seats, "seat_id")
    )
    store.commit(
        {
            SEATS.name: Append(new_seats.select(SEATS.columns)),
            BATCH_VIOLATIONS: Append(assignments.dropna(subset=["reason"])),
        }
    )
    seat_counts = store.seats.groupBy("subscription_id").agg(
        F.count("*").alias("seats_after")
    )
    return outcomes.join(seat_counts, "subscription_id", "left").fillna(
        0, ["seats_after"]
    )


def _delete_seats(store: Store, seats: DataFrame, should_delete: Column) -> DataFrame:
    subscriptions = materialize(
        lifecycle.flag_emptied(store.subscriptions, seats, should_delete)
    )
    store.commit(
        {
            SEATS.name: Replace(seats.where(~should_delete).select(SEATS.columns)),
            SUBSCRIPTIONS.name: Replace(subscriptions.select(SUBSCRIPTIONS.columns)),
        }
    )
    return subscriptions
