"""Validate the change log of seat assignments and removals, and apply it to the seat table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.dates import utc_date
from seatsweep.functions.frames import mark_matches, union_by_name
from seatsweep.functions.ordering import sort_within_groups, previous_value, running_sum
from seatsweep.operators.integrity import assign_keys, validate_rows
from seatsweep.schema import SEAT_KEY, SEATS

ASSIGN = "ASSIGN"
REMOVE = "REMOVE"

# Changes are applied in this order, regardless of arrival time. Initial-state rows have nulls in
# both columns, so they sort first.
CHANGE_ORDER = ["changed_at", "change_id"]


def has_change_type(change_type: str) -> Column:
    """Return a null-safe predicate for an exact match on ``change_type``."""
    return F.col("change_type").eqNullSafe(change_type)


def validate_seat_changes(
    changes: DataFrame, subscriptions: DataFrame, users: DataFrame
) -> DataFrame:
    """Deduplicate changes and add a rejection ``reason`` (null if valid)."""
    rejection_rules = {
        "UNKNOWN_TYPE": ~(has_change_type(ASSIGN) | has_change_type(REMOVE))
    }
    return validate_rows(
        changes.distinct(),
        {"subscription_id": subscriptions, "user_id": users},
        rejection_rules,
    )


def effective_changes(seats: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter valid changes to those that create or delete a seat, starting from ``seats``.

    A seat always exists after an ASSIGN and never after a REMOVE, so a change is a no-op exactly
    when its type matches the previous one. A stored seat counts as an initial ASSIGN.
    """
    initial_state = seats.join(
        changes.select(SEAT_KEY).distinct(), SEAT_KEY, "left_semi"
    ).select(*SEAT_KEY, F.lit(ASSIGN).alias("change_type"))
    log = union_by_name(
        [changes.select(*SEAT_KEY, "change_type", *CHANGE_ORDER), initial_state]
    )
    previous_type = F.coalesce("previous_type", F.lit(REMOVE))
    return (
        sort_within_groups(log, CHANGE_ORDER, within=SEAT_KEY)
        .scan(previous_type=previous_value("change_type"))
        .rows.where(
            F.col("change_id").isNotNull() & (F.col("change_type") != previous_type)
        )
        .drop("previous_type")
    )


def last_seat_removals(seats: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the `effective_changes` that left a subscription with no seats, even temporarily."""
    initial_counts = (
        seats.groupBy("subscription_id")
        .agg(F.count("*").alias("seats_gained"))
        .join(changes.select("subscription_id").distinct(), "subscription_id")
    )
    deltas = changes.withColumn(
        "seats_gained", F.when(has_change_type(ASSIGN), 1).otherwise(-1)
    )
    return (
        sort_within_groups(
            union_by_name([deltas, initial_counts]),
            CHANGE_ORDER,
            within=["subscription_id"],
        )
        .scan(seats_held=running_sum(F.col("seats_gained")))
        .rows.where(F.col("seats_held") == 0)
        .select("change_id", *SEAT_KEY, "changed_at")
    )


def seats_after(seats: DataFrame, changes: DataFrame, max_id: int) -> DataFrame:
    """Apply the `effective_changes` to the seat table. New seat ids start after ``max_id``."""
    final_state = changes.groupBy(SEAT_KEY).agg(
        F.max_by(has_change_type(ASSIGN), F.struct(*CHANGE_ORDER)).alias("exists"),
        utc_date(F.max("changed_at")).alias("assigned_at"),
    )
    inserted = assign_keys(
        final_state.where(F.col("exists")), "seat_id", SEAT_KEY, after=max_id
    )
    return union_by_name(
        [seats.join(final_state, SEAT_KEY, "left_anti"), inserted]
    ).select(SEATS.columns)


def validate_assignments(
    changes: DataFrame, seats: DataFrame, subscriptions: DataFrame, users: DataFrame
) -> DataFrame:
    """Check requested assignments against seat table constraints and add a rejection ``reason``.

    Returns one row per requested seat; ``requests`` counts its distinct ASSIGN changes.
    """
    requested = (
        changes.where(has_change_type(ASSIGN) & F.col("subscription_id").isNotNull())
        .distinct()
        .groupBy(SEAT_KEY)
        .agg(
            F.count("*").alias("requests"),
            F.min("change_id").alias("first_change_id"),
            utc_date(F.min("changed_at")).alias("assigned_at"),
        )
    )
    return validate_rows(
        mark_matches(requested, seats, SEAT_KEY, "seated"),
        {"subscription_id": subscriptions, "user_id": users},
        {"ALREADY_SEATED": F.col("seated"), "REPEATED_IN_BATCH": F.col("requests") > 1},
    ).drop("seated")


def get_batch_outcomes(assignments: DataFrame) -> DataFrame:
    """Summarize `validate_assignments` per subscription, accepting only fully valid batches."""
    rejected_count = F.when(F.col("reason").isNotNull(), F.col("requests")).otherwise(0)
    return (
        assignments.groupBy("subscription_id")
        .agg(
            F.sum("requests").alias("batch_rows"),
            F.sum(rejected_count).alias("bad_rows"),
        )
        .withColumn("accepted", F.col("bad_rows") == 0)
    )
