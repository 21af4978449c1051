"""Reports that support the subscription review process."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatsweep.functions.frames import all_matching_labels
from seatsweep.operators import activity, lifecycle
from seatsweep.operators.overlaps import OVERLAP_GROUP
from seatsweep.operators.subscription_log import latest_value
from seatsweep.policy import (
    ACTIVE,
    CANCELLED,
    KNOWN_STATUSES,
    UNDER_REVIEW,
    IdleRule,
    should_flag_for_review,
    has_status,
    mostly_idle,
)
from seatsweep.schema import COST, MONEY, SEAT_KEY, TEAM_TOOL_KEY
from seatsweep.sources.tables import Tables

RENEWAL_NOTICE_DAYS = 30


def review_queue(tables: Tables, rule: IdleRule) -> DataFrame:
    """Return subscriptions under review after flagging, with idle metrics and team alternatives."""
    utilization = activity.utilization_and_last_use(tables.seats, tables.events, rule)
    waste = activity.with_waste(tables.subscriptions, utilization)
    # A team has at most one subscription per tool, so catalog size bounds each window partition.
    alternative_count = F.count_if(has_status(ACTIVE)).over(
        Window.partitionBy(OVERLAP_GROUP)
    )
    return (
        lifecycle.flag_idle_subscriptions(waste)
        .join(tables.tools, "tool_id")
        .withColumn("active_alternatives", alternative_count)
        .where(has_status(UNDER_REVIEW))
        .join(tables.teams, "team_id")
        .select(
            "subscription_id",
            "team_name",
            "tool_name",
            lifecycle.status_changed().alias("newly_flagged"),
            "total_seats",
            "idle_seats",
            "last_used_date",
            "wasted_spend",
            "active_alternatives",
        )
    )


def review_outcomes(waste: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the review outcome of each subscription that is flagged or that the audit would flag.

    The latest status in ``changes`` sets the outcome to CANCELLED or KEPT; otherwise it is OPEN.
    The saving includes cancellations and price changes. ``used_seats_lost`` counts the in-use seats
    removed by a cancellation.
    """
    decisions = changes.groupBy(TEAM_TOOL_KEY).agg(
        latest_value("status").alias("decision"),
        latest_value("monthly_cost").alias("new_cost"),
        F.max(F.when(F.isnotnull("status"), F.col("changed_at"))).alias("decided_at"),
    )
    is_cancelled, is_retained = (
        F.col("decision") == status for status in (CANCELLED, ACTIVE)
    )
    cost_after = (
        F.when(is_cancelled, 0)
        .otherwise(F.coalesce("new_cost", "monthly_cost"))
        .cast(COST)
    )
    used_seats = F.col("total_seats") - F.col("idle_seats")
    return (
        waste.where(has_status(UNDER_REVIEW) | should_flag_for_review())
        .join(decisions, TEAM_TOOL_KEY, "left")
        .select(
            "subscription_id",
            F.when(is_cancelled, CANCELLED)
            .when(is_retained, "KEPT")
            .otherwise("OPEN")
            .alias("outcome"),
            F.when(is_cancelled | is_retained, F.col("decided_at")).alias("decided_at"),
            F.col("monthly_cost").alias("cost_before"),
            cost_after.alias("cost_after"),
            (F.col("monthly_cost") - cost_after).cast(MONEY).alias("monthly_saving"),
            F.when(is_cancelled, used_seats).otherwise(0).alias("used_seats_lost"),
        )
    )


def premature_flags(
    subscriptions: DataFrame, seat_states: DataFrame, rule: IdleRule
) -> DataFrame:
    """Return subscriptions that the audit flags only because of recently assigned idle seats.

    ``seat_states`` is the output of `activity.seat_states`. The audit has no grace period, so a
    rollout can look like waste. This reapplies the rule, excluding idle seats assigned after the
    cutoff.
    """
    is_idle = ~F.col("in_use")
    is_new = F.col("assigned_at") > rule.cutoff
    counts = seat_states.groupBy("subscription_id").agg(
        F.count("*").alias("total_seats"),
        F.count_if(is_idle).alias("idle_seats"),
        F.count_if(is_idle & is_new).alias("new_idle_seats"),
    )
    return (
        counts.join(subscriptions, "subscription_id")
        .withColumn("settled_seats", F.col("total_seats") - F.col("new_idle_seats"))
        .withColumn("settled_idle", F.col("idle_seats") - F.col("new_idle_seats"))
        .where(should_flag_for_review() & ~mostly_idle("settled_idle", "settled_seats"))
        .select(*counts.columns, "team_id", "monthly_cost")
    )


def renewals_due(
    waste: DataFrame,
    tools: DataFrame,
    as_of: date,
    notice_days: int = RENEWAL_NOTICE_DAYS,
) -> DataFrame:
    """Return uncancelled subscriptions renewing within ``notice_days``, with their wasted spend.

    Renewal is annual. A subscription started on 29 February renews on the 28th in non-leap years.
    """
    years = F.greatest(as_of.year - F.year("start_date"), F.lit(1))
    anniversary, next_anniversary = (
        F.add_months("start_date", 12 * age) for age in (years, years + 1)
    )
    return (
        waste.where(~has_status(CANCELLED))
        .withColumn(
            "renewal_date",
            F.when(anniversary >= as_of, anniversary).otherwise(next_anniversary),
        )
        .withColumn("days_left", F.datediff("renewal_date", F.lit(as_of)))
        .where(F.col("days_left") <= notice_days)
        .join(tools, "tool_id")
        .select(
            "subscription_id",
            "team_id",
            "tool_name",
            "start_date",
            "renewal_date",
            "days_left",
            "idle_seats",
            "wasted_spend",
        )
    )


def audit_exceptions(
    subscriptions: DataFrame, seats: DataFrame, events: DataFrame, rule: IdleRule
) -> DataFrame:
    """Return one row per subscription and anomaly that may make its audit metrics unreliable."""
    recent_usage = activity.get_recent_usage(events, rule).withColumn(
        "used", F.lit(True)
    )
    counts = (
        seats.select(*SEAT_KEY, F.lit(True).alias("seated"))
        .join(recent_usage, SEAT_KEY, "full")
        .groupBy("subscription_id")
        .agg(
            F.count("seated").alias("total_seats"),
            F.count_if(F.isnull("used")).alias("idle_seats"),
            F.count("used").alias("recent_users"),
        )
    )
    purchased_seats = F.col("seats_purchased")
    idle_seats = F.col("idle_seats")
    findings = all_matching_labels(
        {
            "NEGATIVE_COST": F.col("monthly_cost") < 0,
            "NOTHING_PURCHASED": purchased_seats <= 0,
            "IDLE_ABOVE_PURCHASED": (idle_seats > 0) & (idle_seats > purchased_seats),
            "ACTIVE_WITHOUT_SEATS": has_status(ACTIVE)
            & (F.zeroifnull("total_seats") == 0),
            "UNKNOWN_STATUS": ~F.col("status").isin(*KNOWN_STATUSES),
            "CANCELLED_IN_USE": has_status(CANCELLED) & (F.col("recent_users") > 0),
        }
    )
    return subscriptions.join(counts, "subscription_id", "left").select(
        "subscription_id",
        F.explode(findings).alias("finding"),
        "team_id",
        "monthly_cost",
    )
