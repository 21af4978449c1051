"""Wasted spend breakdowns and sensitivity analysis. ``waste`` is `activity.subscription_waste`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatsweep.functions.frames import mark_matches
from seatsweep.functions.money import cost_of_seats, total_money
from seatsweep.functions.ordering import (
    sort_within_groups,
    group_row_number,
    running_sum,
)
from seatsweep.operators.activity import get_recent_usage, seat_last_used, seat_states
from seatsweep.operators.pings import parse_pings
from seatsweep.policy import (
    CANCELLED,
    IdleRule,
    should_flag_for_review,
    has_status,
    mostly_idle,
)
from seatsweep.schema import MONEY, SEAT_KEY

IDLE_DAY_THRESHOLDS = (14, 30, 60, 90, 120, 180)


def top_waste_per_team(waste: DataFrame, tools: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each team's ``top_n`` subscriptions by wasted spend, ranked from 1."""
    rank = F.row_number().over(
        Window.partitionBy("team_id").orderBy(_order_by_waste_desc())
    )
    return (
        waste.where(F.col("wasted_spend") > 0)
        .withColumn("waste_rank", rank)
        .where(F.col("waste_rank") <= top_n)
        .join(tools, "tool_id")
        .select("team_id", "waste_rank", "subscription_id", "tool_name", "wasted_spend")
    )


def waste_concentration(waste: DataFrame) -> DataFrame:
    """Rank all subscriptions with wasted spend, adding the cumulative sum and share of waste."""
    wasteful = waste.where(F.col("wasted_spend") > 0).select(
        "subscription_id", "wasted_spend"
    )
    sorted_waste = sort_within_groups(wasteful, _order_by_waste_desc())
    total_waste = sorted_waste.rows.agg(total_money("wasted_spend")).first()[0]
    return (
        sorted_waste.scan(
            waste_rank=group_row_number(),
            running_waste=running_sum(F.col("wasted_spend")),
        )
        .rows.withColumn("running_waste", F.col("running_waste").cast(MONEY))
        .withColumn(
            "running_share", F.col("running_waste").cast("double") / float(total_waste)
        )
    )


def seat_rightsizing(waste: DataFrame) -> DataFrame:
    """Compare purchased, assigned and used seats, with the saving from buying only used seats."""
    purchased = F.col("seats_purchased")
    assigned = F.col("total_seats")
    used = assigned - F.col("idle_seats")

    def excess(value: Column, baseline: Column) -> Column:
        return F.greatest(value - baseline, F.lit(0))

    return waste.where(~has_status(CANCELLED) & (purchased > 0)).select(
        "subscription_id",
        purchased,
        assigned.alias("assigned_seats"),
        used.alias("used_seats"),
        excess(purchased, assigned).alias("unassigned_seats"),
        excess(assigned, purchased).alias("overassigned_seats"),
        excess(purchased, used).alias("surplus_seats"),
        cost_of_seats(excess(purchased, used)).alias("monthly_saving"),
    )


def idle_threshold_sweep(
    subscriptions: DataFrame,
    seats: DataFrame,
    events: DataFrame,
    as_of: date,
    thresholds: Sequence[int] = IDLE_DAY_THRESHOLDS,
) -> DataFrame:
    """Compute audit totals for each idle threshold in a single pass over the usage log."""
    rules = {f"idle_{days}": IdleRule(as_of, days) for days in thresholds}
    recent_events = events.where(
        F.col("event_date") >= min(rule.cutoff for rule in rules.values())
    )
    seat_counts = (
        seat_last_used(seats, recent_events)
        .groupBy("subscription_id")
        .agg(
            F.count("*").alias("total_seats"),
            *(
                F.count_if(rule.is_idle()).alias(idle_col)
                for idle_col, rule in rules.items()
            ),
        )
    )
    total_exprs = [
        F.struct(
            F.lit(rule.idle_days).alias("idle_days"),
            F.zeroifnull(F.sum(idle_col)).alias("idle_seats"),
            F.count_if(F.col(idle_col) > 0).alias("idle_subscriptions"),
            total_money(cost_of_seats(F.col(idle_col))).alias("total_wasted_spend"),
            F.count_if(should_flag_for_review(idle_col)).alias("would_flag"),
        )
        for idle_col, rule in rules.items()
    ]
    return (
        subscriptions.join(seat_counts, "subscription_id")
        .agg(F.array(*total_exprs).alias("totals"))
        .select(F.inline("totals"))
    )


def late_usage_impact(
    subscriptions: DataFrame,
    seats: DataFrame,
    events: DataFrame,
    feed: DataFrame,
    rule: IdleRule,
) -> DataFrame:
    """Find subscriptions with seats misclassified as idle because of late-arriving pings."""
    pings_to_date = parse_pings(feed).where(F.col("event_date") <= rule.as_of)
    states = mark_matches(
        seat_states(seats, events, rule),
        get_recent_usage(pings_to_date, rule),
        SEAT_KEY,
        "pinged",
    )
    is_idle = ~F.col("in_use")
    seat_counts = states.groupBy("subscription_id").agg(
        F.count("*").alias("total_seats"),
        F.count_if(is_idle).alias("idle_before"),
        F.count_if(is_idle & ~F.col("pinged")).alias("idle_after"),
    )
    wrongly_flagged = should_flag_for_review("idle_before") & ~mostly_idle("idle_after")
    return (
        seat_counts.where(F.col("idle_after") < F.col("idle_before"))
        .join(subscriptions, "subscription_id")
        .select(*seat_counts.columns, wrongly_flagged.alias("wrongly_flagged"))
    )


def _order_by_waste_desc() -> list[Column]:
    return [F.desc("wasted_spend"), F.asc("subscription_id")]
