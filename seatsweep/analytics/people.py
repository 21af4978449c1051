"""User-level analyses of unused seats, unlicensed usage and seat reassignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import skew_join_aggregate
from seatsweep.functions.money import cost_of_seats, total_money
from seatsweep.functions.ordering import sort_within_groups, group_row_number
from seatsweep.policy import ACTIVE, CANCELLED, IdleRule, has_status
from seatsweep.schema import SEAT_KEY
from seatsweep.scratch import materialize
from seatsweep.sources.tables import Tables


def usage_without_seat(tables: Tables, rule: IdleRule) -> DataFrame:
    """Summarize usage per user and subscription where the user has no assigned seat."""
    user_teams = tables.users.select("user_id", F.col("team_id").alias("user_team_id"))
    usage = tables.events.groupBy(SEAT_KEY).agg(
        F.count("*").alias("event_count"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    # Use a left join: an anti-join would be pushed down below the aggregate, onto the raw events.
    return (
        usage.join(tables.seats, SEAT_KEY, "left")
        .where(F.isnull("seat_id"))
        .join(tables.subscriptions, "subscription_id")
        .join(user_teams, "user_id")
        .select(
            *usage.columns,
            (~rule.is_idle("last_date")).alias("recent"),
            (F.col("team_id") == F.col("user_team_id")).alias("same_team"),
        )
    )


def dormant_users(tables: Tables, rule: IdleRule) -> DataFrame:
    """Return seat holders with no activity since the cutoff, and their monthly seat cost."""
    last_seen = tables.events.groupBy("user_id").agg(
        F.max("event_date").alias("last_seen")
    )
    prices = tables.subscriptions.select(
        "subscription_id", cost_of_seats(F.lit(1)).alias("price")
    )
    seat_totals = (
        tables.seats.join(prices, "subscription_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("seats"), total_money("price").alias("monthly_seat_cost")
        )
    )
    return (
        seat_totals.join(last_seen, "user_id", "left")
        .where(rule.is_idle("last_seen"))
        .join(tables.users, "user_id")
        .select(
            "user_id", "team_id", "email", "seats", "last_seen", "monthly_seat_cost"
        )
    )


def redundant_seats(subscriptions: DataFrame, seat_states: DataFrame) -> DataFrame:
    """Return duplicate seats for the same user and tool, with the cost of each.

    ``seat_states`` is the output of `activity.seat_states`. The seat to keep is chosen by in-use
    status, then lowest cost. The idle report misses a redundant seat whenever its holder signs in
    through both subscriptions.
    """
    user_tool_key = ["user_id", "tool_id"]
    seats = materialize(
        seat_states.join(
            subscriptions.where(~has_status(CANCELLED)), "subscription_id"
        ).select(
            *user_tool_key,
            "subscription_id",
            "in_use",
            F.zeroifnull(cost_of_seats(F.lit(1))).alias("monthly_saving"),
        )
    )
    best_seat = F.min(F.struct(~F.col("in_use"), "monthly_saving", "subscription_id"))
    retained_seats = (
        seats.groupBy(user_tool_key)
        .agg(
            F.count("*").alias("seats"),
            best_seat["subscription_id"].alias("kept_subscription_id"),
        )
        .where(F.col("seats") > 1)
        .drop("seats")
    )
    is_redundant = F.col("subscription_id") != F.col("kept_subscription_id")
    return skew_join_aggregate(seats, retained_seats, user_tool_key).where(is_redundant)


def reassign_idle_seats(tables: Tables, rule: IdleRule) -> DataFrame:
    """Match each active subscription's longest-idle seats to its most active unlicensed users.

    Both sides are ranked and matched by rank, which avoids a cross join of seats and candidates.
    """
    usage = tables.events.groupBy(SEAT_KEY).agg(
        F.max("event_date").alias("last_used_date"),
        F.count_if(F.col("event_date") >= rule.cutoff).alias("recent_events"),
    )
    has_seat = F.col("gives")
    candidates = (
        tables.seats.join(usage, SEAT_KEY, "full")
        .select(*usage.columns, F.isnotnull("seat_id").alias("gives"))
        .where(has_seat == rule.is_idle())
        .join(tables.subscriptions.where(has_status(ACTIVE)), "subscription_id")
        .select(*usage.columns, has_seat)
    )
    priority = F.when(has_seat, F.unix_date("last_used_date")).otherwise(
        -F.col("recent_events")
    )
    return (
        sort_within_groups(
            candidates,
            [priority.asc_nulls_first(), "user_id"],
            ["subscription_id", "gives"],
        )
        .scan(place=group_row_number())
        .rows.groupBy("subscription_id", "place")
        .agg(
            F.max(F.when(has_seat, F.col("user_id"))).alias("from_user_id"),
            F.max(F.when(~has_seat, F.col("user_id"))).alias("to_user_id"),
            F.max("recent_events").alias("recent_events"),
        )
        .dropna()
        .drop("place")
    )
