"""Named analytics queries over a directory of tables or a store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from seatsweep.analytics import (
    consolidation,
    people,
    pooling,
    review,
    shortlist,
    spend,
    trends,
    waste,
)
from seatsweep.functions.dates import add_months, past_month_ends
from seatsweep.operators.activity import (
    current_seat_states,
    subscription_waste,
    tool_audiences,
)
from seatsweep.policy import SNAPSHOT_RULE, IdleRule
from seatsweep.sources.store import open_tables


def team_scorecard(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Summarize each team's members, spend, idle seats, waste and overlaps."""
    tables = open_tables(spark, data_dir)
    return spend.team_scorecard(
        subscription_waste(tables, rule), tables.teams, tables.users, tables.tools
    )


def spend_rollup(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Aggregate spend and waste by category and vendor, with all subtotals, for negotiations."""
    tables = open_tables(spark, data_dir)
    return spend.spend_rollup(subscription_waste(tables, rule), tables.tools)


def team_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's chargeback per subscription for the seats its members hold."""
    tables = open_tables(spark, data_dir)
    return spend.team_chargeback(tables.subscriptions, tables.seats, tables.users)


def seat_price_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each team pays above a tool's benchmark seat price."""
    return spend.seat_price_benchmark(open_tables(spark, data_dir).subscriptions)


def top_waste_per_team(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Return each team's top three subscriptions by wasted spend."""
    tables = open_tables(spark, data_dir)
    return waste.top_waste_per_team(subscription_waste(tables, rule), tables.tools)


def waste_concentration(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Compute the share of total waste that comes from the most wasteful subscriptions."""
    return waste.waste_concentration(
        subscription_waste(open_tables(spark, data_dir), rule)
    )


def seat_rightsizing(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Return each subscription's removable seat count, assigned or not, and the saving."""
    return waste.seat_rightsizing(
        subscription_waste(open_tables(spark, data_dir), rule)
    )


def idle_threshold_sweep(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Compare audit results across idle thresholds from two weeks to six months."""
    tables = open_tables(spark, data_dir)
    return waste.idle_threshold_sweep(
        tables.subscriptions, tables.seats, tables.events, rule.as_of
    )


def late_usage_impact(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Find idle counts and flags invalidated by usage events that arrived after the audit."""
    tables = open_tables(spark, data_dir)
    return waste.late_usage_impact(
        tables.subscriptions,
        tables.seats,
        tables.events,
        tables.read("usage_feed"),
        rule,
    )


def review_queue(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Return flagged subscriptions with the details needed to review them."""
    return review.review_queue(open_tables(spark, data_dir), rule)


def review_outcomes(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Report the savings and in-use seats lost from reviews of flagged subscriptions."""
    tables = open_tables(spark, data_dir)
    changes = tables.read("subscription_changes")
    return review.review_outcomes(subscription_waste(tables, rule), changes)


def premature_flags(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Find flags that would not be raised if new seats had a grace period."""
    tables = open_tables(spark, data_dir)
    seat_states = current_seat_states(tables, rule)
    return review.premature_flags(tables.subscriptions, seat_states, rule)


def renewals_due(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """List subscriptions renewing in the next 30 days, so they can be downsized beforehand."""
    tables = open_tables(spark, data_dir)
    return review.renewals_due(
        subscription_waste(tables, rule), tables.tools, rule.as_of
    )


def audit_exceptions(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Find valid but anomalous subscriptions whose audit metrics may be unreliable."""
    tables = open_tables(spark, data_dir)
    return review.audit_exceptions(
        tables.subscriptions, tables.seats, tables.events, rule
    )


def usage_without_seat(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Find unlicensed usage that a vendor could charge for."""
    return people.usage_without_seat(open_tables(spark, data_dir), rule)


def dormant_users(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Find inactive users who have probably left the company but still hold seats."""
    return people.dormant_users(open_tables(spark, data_dir), rule)


def redundant_seats(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Find duplicate seats for the same user and tool."""
    tables = open_tables(spark, data_dir)
    seat_states = current_seat_states(tables, rule)
    return people.redundant_seats(tables.subscriptions, seat_states)


def reassign_idle_seats(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Propose reassignments of idle seats to unlicensed users."""
    return people.reassign_idle_seats(open_tables(spark, data_dir), rule)


def backfill_nightly_flags(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE, months: int = 3
) -> DataFrame:
    """Report when and how often a nightly audit would have found each subscription mostly idle."""
    tables = open_tables(spark, data_dir)
    start_date = add_months(rule.as_of + timedelta(days=1), -months)
    return trends.backfill_nightly_flags(tables.seats, tables.events, start_date, rule)


def monthly_waste_trend(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE, months: int = 10
) -> DataFrame:
    """Compute the month-over-month waste trend for each category."""
    tables = open_tables(spark, data_dir)
    rules = [
        IdleRule(day, rule.idle_days) for day in past_month_ends(rule.as_of, months)
    ]
    return trends.monthly_waste_trend(
        tables.subscriptions, tables.tools, tables.seats, tables.events, rules
    )


def rolling_active_users(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE, months: int = 6
) -> DataFrame:
    """Count daily, weekly and idle-window active users per tool and day for the last ``months``."""
    tables = open_tables(spark, data_dir)
    start_date = add_months(rule.as_of + timedelta(days=1), -months)
    return trends.rolling_active_users(
        tables.events, tables.subscriptions, start_date, rule
    )


def idle_return_rates(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Compute the reactivation rate of idle seats for each tool."""
    tables = open_tables(spark, data_dir)
    return trends.idle_return_rates(
        tables.subscriptions, tables.seats, tables.events, rule.as_of
    )


def seat_cohort_retention(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Compute cohort retention for seats assigned in the last year."""
    tables = open_tables(spark, data_dir)
    return trends.seat_cohort_retention(tables.seats, tables.events, rule.as_of)


def overlap_consolidation(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Compute each team's savings from consolidating to one tool per category."""
    tables = open_tables(spark, data_dir)
    seat_states = current_seat_states(tables, rule)
    return consolidation.overlap_consolidation(
        tables.subscriptions, tables.tools, seat_states
    )


def overlap_shared_users(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Count users with seats on two overlapping tools, split by which ones they use."""
    tables = open_tables(spark, data_dir)
    seat_states = current_seat_states(tables, rule)
    return consolidation.overlap_shared_users(
        tables.subscriptions, tables.tools, seat_states
    )


def standard_tool_shortlist(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Select a small set of tools per category that covers 80% of its users."""
    tables = open_tables(spark, data_dir)
    tool_users = tool_audiences(
        tables.events_between(rule.cutoff), tables.subscriptions, rule
    )
    return shortlist.standard_tool_shortlist(tool_users, tables.tools)


def cheapest_consolidation_plan(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Decide which subscriptions to keep, pool or cancel if teams share seats within a category."""
    return pooling.cheapest_consolidation_plan(
        open_tables(spark, data_dir), rule
    ).decisions
