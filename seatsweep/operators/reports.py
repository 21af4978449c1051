"""Spend and idle-seat audit reports. ``waste`` is the output of `activity.subscription_waste`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.money import total_money
from seatsweep.operators.activity import seat_last_used, subscription_waste
from seatsweep.policy import ACTIVE, UNDER_REVIEW, IdleRule, has_status
from seatsweep.schema import MONEY
from seatsweep.sources.tables import Tables

_SUBSCRIPTION_COLUMNS = [
    "subscription_id",
    "team_id",
    "tool_name",
    "monthly_cost",
    "seats_purchased",
]


def order_by_waste_desc() -> list[Column]:
    """Return the sort order for the idle report."""
    return [F.desc_nulls_last("estimated_wasted_spend"), F.asc("subscription_id")]


def order_by_cost_desc() -> list[Column]:
    """Return the sort order for the flagged report."""
    return [F.desc("monthly_cost"), F.asc("subscription_id")]


def spend_with_status(status: str) -> Column:
    """Return an aggregate that sums the monthly cost of subscriptions with exactly this status."""
    return total_money(F.when(has_status(status), F.col("monthly_cost")))


def spend_summary(subscriptions: DataFrame) -> DataFrame:
    """Return one row with monthly spend across all statuses and the amount under review."""
    return subscriptions.agg(
        total_money("monthly_cost").alias("total_monthly_spend"),
        spend_with_status(UNDER_REVIEW).alias("flagged_monthly_spend"),
    )


def idle_subscriptions(waste: DataFrame, tools: DataFrame) -> DataFrame:
    """Return subscriptions of any status with idle seats, ordered by wasted spend descending."""
    return (
        waste.where(F.col("idle_seats") > 0)
        .join(tools, "tool_id")
        .select(
            *_SUBSCRIPTION_COLUMNS,
            F.col("idle_seats").alias("idle_seat_count"),
            F.col("wasted_spend").alias("estimated_wasted_spend"),
        )
        .orderBy(order_by_waste_desc())
    )


def active_idle_subscriptions(waste: DataFrame, tools: DataFrame) -> DataFrame:
    """Return active subscriptions with idle seats.

    A user has at most one seat per subscription, so the seat count is also a user count.
    """
    return (
        waste.where(has_status(ACTIVE) & (F.col("idle_seats") > 0))
        .join(tools, "tool_id")
        .select(
            *_SUBSCRIPTION_COLUMNS,
            F.col("idle_seats").alias("seats_with_no_recent_use"),
        )
    )


def total_wasted_spend(waste: DataFrame) -> DataFrame:
    """Return one row with the sum of the wasted spend shown in the idle report."""
    return waste.agg(total_money("wasted_spend").alias("total_wasted_spend"))


def flagged_subscriptions(subscriptions: DataFrame, tools: DataFrame) -> DataFrame:
    """Return subscriptions under review, ordered by cost descending.

    The result has the idle report's schema, but the usage log isn't read, so the idle metrics are
    zero. Use `analytics.review.review_queue` for the actual values.
    """
    return (
        subscriptions.where(has_status(UNDER_REVIEW))
        .join(tools, "tool_id")
        .select(
            *_SUBSCRIPTION_COLUMNS,
            F.lit(0).cast("bigint").alias("idle_seat_count"),
            F.lit(0).cast(MONEY).alias("estimated_wasted_spend"),
        )
        .orderBy(order_by_cost_desc())
    )


def register_views(tables: Tables, rule: IdleRule) -> None:
    """Offer ``vw_seat_last_used`` and ``vw_idle_subscriptions`` to the session's SQL users."""
    waste = subscription_waste(tables, rule)
    seat_last_used(tables.seats, tables.events).createOrReplaceTempView(
        "vw_seat_last_used"
    )
    active_idle_subscriptions(waste, tables.tools).createOrReplaceTempView(
        "vw_idle_subscriptions"
    )
