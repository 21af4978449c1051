"""Aggregate usage events to seat and subscription level.

The log is far larger than any other table, so it is always aggregated to one row per seat before
a join. Partial aggregation before the shuffle also reduces skew from high-volume scripted seats,
and partitioning by seat spreads a company-wide subscription across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatsweep.functions.frames import bit_mask, mark_matches
from seatsweep.functions.money import cost_of_seats
from seatsweep.policy import IdleRule
from seatsweep.schema import SEAT_KEY
from seatsweep.sources.tables import Tables


def get_last_usage(events: DataFrame) -> DataFrame:
    """Return ``last_used_date`` per subscription and user in the log, with or without a seat."""
    return events.groupBy(SEAT_KEY).agg(F.max("event_date").alias("last_used_date"))


def seat_last_used(seats: DataFrame, events: DataFrame) -> DataFrame:
    """Return the last usage date of each assigned seat, or null if it was never used."""
    return seats.select(SEAT_KEY).join(get_last_usage(events), SEAT_KEY, "left")


def get_recent_usage(events: DataFrame, rule: IdleRule) -> DataFrame:
    """Return distinct subscription-user pairs active since the cutoff, with or without a seat.

    The date filter is pushed down to the scan, so older events are never shuffled.
    """
    return (
        events.where(F.col("event_date") >= F.lit(rule.cutoff))
        .select(SEAT_KEY)
        .distinct()
    )


def seat_states(seats: DataFrame, events: DataFrame, rule: IdleRule) -> DataFrame:
    """Add an ``in_use`` flag to each seat, which is false for idle seats."""
    return mark_matches(seats, get_recent_usage(events, rule), SEAT_KEY, "in_use")


def current_seat_states(tables: Tables, rule: IdleRule) -> DataFrame:
    """Compute `seat_states` from the tables, reading only the months since the cutoff."""
    return seat_states(tables.seats, tables.events_between(rule.cutoff), rule)


def count_seats(states: DataFrame) -> DataFrame:
    """Count ``total_seats`` and ``idle_seats`` per subscription from `seat_states` output."""
    return states.groupBy("subscription_id").agg(
        F.count("*").alias("total_seats"),
        F.count_if(~F.col("in_use")).alias("idle_seats"),
    )


def seat_utilization(seats: DataFrame, events: DataFrame, rule: IdleRule) -> DataFrame:
    """Count assigned and idle seats for each subscription that has seats."""
    return count_seats(seat_states(seats, events, rule))


def utilization_and_last_use(
    seats: DataFrame, events: DataFrame, rule: IdleRule
) -> DataFrame:
    """Return `seat_utilization` plus each subscription's ``last_used_date``. Scans the full log."""
    return (
        seat_last_used(seats, events)
        .groupBy("subscription_id")
        .agg(
            F.count("*").alias("total_seats"),
            F.count_if(rule.is_idle()).alias("idle_seats"),
            F.max("last_used_date").alias("last_used_date"),
        )
    )


def with_waste(subscriptions: DataFrame, utilization: DataFrame) -> DataFrame:
    """Add seat counts (0 if there are no seats) and ``wasted_spend`` to each subscription.

    Waste is the cost of the idle seats. The per-seat cost is based on seats *purchased*, so
    unassigned seats don't count as waste, and waste is null if none were purchased.
    """
    return (
        subscriptions.join(utilization, "subscription_id", "left")
        .fillna(0, ["total_seats", "idle_seats"])
        .withColumn("wasted_spend", cost_of_seats(F.col("idle_seats")))
    )


def subscription_waste(tables: Tables, rule: IdleRule) -> DataFrame:
    """Compute `with_waste` from the tables. This is the base DataFrame for most reports."""
    return with_waste(
        tables.subscriptions, count_seats(current_seat_states(tables, rule))
    )


def get_lifetime_usage(seats: DataFrame, events: DataFrame) -> DataFrame:
    """Return total and ever-used seats, event count and last use per subscription with seats."""
    seat_usage = events.groupBy(SEAT_KEY).agg(
        F.count("*").alias("events"), F.max("event_date").alias("last_used_date")
    )
    return (
        seats.join(seat_usage, SEAT_KEY, "left")
        .groupBy("subscription_id")
        .agg(
            F.count("*").alias("total_seats"),
            F.count("events").alias("used_seats"),
            F.zeroifnull(F.sum("events")).alias("seat_events"),
            F.max("last_used_date").alias("last_used_date"),
        )
    )


def monthly_usage(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per subscription, user and calendar month.

    A month's days fit in one bit mask, so counting distinct days needs no second shuffle.
    """
    month = F.trunc("event_date", "month").alias("month_start")
    return events.groupBy(*SEAT_KEY, month).agg(
        F.count("*").alias("event_count"),
        F.bit_count(bit_mask(F.dayofmonth("event_date")))
        .cast("bigint")
        .alias("active_days"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def sessionize_usage(events: DataFrame, max_gap: int) -> DataFrame:
    """Split each seat's history into intervals with no internal gap over ``max_gap`` days.

    Each interval has a ``first_date``, a ``last_date`` and the ``next_date`` of use after it. Dates
    are grouped into buckets too short to contain a longer gap. Only each bucket's first and last
    use are kept, so the window function runs over a few rows per seat instead of every event.
    """
    bucket = F.floor(F.unix_date("event_date") / (max_gap + 1)).alias("block")
    seat_window = Window.partitionBy(SEAT_KEY).orderBy("block")
    return (
        events.groupBy(*SEAT_KEY, bucket)
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
        .withColumn("next_date", F.lead("first_date").over(seat_window))
        .drop("block")
    )


def tool_audiences(
    events: DataFrame, subscriptions: DataFrame, rule: IdleRule
) -> DataFrame:
    """Return ``tool_id`` and ``user_id`` for usage since the cutoff, once per subscription used."""
    return (
        get_recent_usage(events, rule)
        .join(subscriptions, "subscription_id")
        .select("tool_id", "user_id")
    )
