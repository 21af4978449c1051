"""Named queries that run the audit's reports and checks against a table directory or a store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seatsweep.operators import (
    activity,
    imports,
    integrity,
    pings,
    provisioning,
    report_lines,
    reports,
)
from seatsweep.policy import SNAPSHOT_RULE, SNAPSHOT_TIME, IdleRule
from seatsweep.scratch import scratch_folder
from seatsweep.sources.store import open_tables


def seat_last_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last usage date of each assigned seat."""
    tables = open_tables(spark, data_dir)
    return activity.seat_last_used(tables.seats, tables.events)


def seat_utilization(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Count assigned and idle seats per subscription."""
    tables = open_tables(spark, data_dir)
    return activity.seat_utilization(
        tables.seats, tables.events_between(rule.cutoff), rule
    )


def idle_subscriptions(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Return subscriptions with idle seats, ordered by wasted spend descending."""
    tables = open_tables(spark, data_dir)
    return reports.idle_subscriptions(
        activity.subscription_waste(tables, rule), tables.tools
    )


def active_idle_subscriptions(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Register the SQL views and query the active subscriptions with idle seats."""
    reports.register_views(open_tables(spark, data_dir), rule)
    return spark.sql("SELECT * FROM vw_idle_subscriptions")


def total_wasted_spend(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Return the total monthly cost of all idle seats."""
    waste = activity.subscription_waste(open_tables(spark, data_dir), rule)
    return reports.total_wasted_spend(waste)


def spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly bill, and how much of it is under review."""
    return reports.spend_summary(open_tables(spark, data_dir).subscriptions)


def flagged_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscriptions currently under review, ordered by cost descending."""
    tables = open_tables(spark, data_dir)
    return reports.flagged_subscriptions(tables.subscriptions, tables.tools)


def export_idle_report(
    spark: SparkSession,
    data_dir: str,
    rule: IdleRule = SNAPSHOT_RULE,
    target: str | None = None,
) -> DataFrame:
    """Write the idle report and its total as text files, and return the lines."""
    lines = report_lines.idle_lines(idle_subscriptions(spark, data_dir, rule))
    return report_lines.export_report(
        lines, target or scratch_folder(spark, "idle-report")
    )


def export_flagged_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the spend summary and the flagged report as text files, and return the lines."""
    tables = open_tables(spark, data_dir)
    lines = report_lines.flagged_lines(
        reports.spend_summary(tables.subscriptions),
        reports.flagged_subscriptions(tables.subscriptions, tables.tools),
    )
    return report_lines.export_report(
        lines, target or scratch_folder(spark, "flagged-report")
    )


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive event ids to the feed's pings, continuing from the usage log's max id."""
    tables = open_tables(spark, data_dir)
    return pings.assign_event_ids(tables.read("usage_feed"), tables.events)


def apply_defaults(
    spark: SparkSession, data_dir: str, loaded_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Apply column defaults to an import batch, reporting each value as supplied or defaulted."""
    return imports.apply_column_defaults(
        open_tables(spark, data_dir).read("import_rows"), loaded_at
    )


def check_columns(
    spark: SparkSession, data_dir: str, loaded_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find values in an import batch that violate column constraints."""
    return imports.find_column_errors(
        open_tables(spark, data_dir).read("import_rows"), loaded_at
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would be duplicated if an import batch were loaded as is."""
    tables = open_tables(spark, data_dir)
    combined = imports.with_incoming_keys(tables.stored(), tables.read("import_rows"))
    return integrity.check_unique(combined)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that would have no parent row if an import batch were loaded as is."""
    tables = open_tables(spark, data_dir)
    combined = imports.with_incoming_ids(tables.stored(), tables.read("import_rows"))
    return integrity.check_foreign_keys(combined)


def provision_seats(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Generate a seat for every team member on each team subscription, with updated costs."""
    tables = open_tables(spark, data_dir)
    assigned_at = provisioning.backdated_start(rule.as_of)
    return provisioning.provision_seats(tables.subscriptions, tables.users, assigned_at)


def add_baseline_tools(
    spark: SparkSession,
    data_dir: str,
    tool_names: Sequence[str] = provisioning.COMPANY_WIDE_TOOLS,
) -> DataFrame:
    """Return each team's tools after adding the company-wide tools."""
    tables = open_tables(spark, data_dir)
    return provisioning.add_baseline_tools(
        tables.subscriptions, tables.teams, tables.tools, tool_names
    )


def derive_user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive names and emails for roster members and flag duplicate emails."""
    return provisioning.derive_user_identities(
        open_tables(spark, data_dir).read("team_roster")
    )
