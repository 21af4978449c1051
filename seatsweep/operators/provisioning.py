"""Provision user identities, company-wide tools and seats for teams."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.dates import add_months
from seatsweep.functions.frames import skew_join_aggregate, union_by_name
from seatsweep.functions.money import cost_of_seats
from seatsweep.schema import INT, SEAT_KEY, TEAM_TOOL_KEY, TEXT

EMAIL_DOMAIN = "company.example"
COMPANY_WIDE_TOOLS = ("Ombrivex Chat",)
BACKDATED_MONTHS = 6


def backdated_start(as_of: date) -> date:
    """Return the backdated start date for provisioned subscriptions and seats."""
    return add_months(as_of, -BACKDATED_MONTHS)


def with_name_and_email(members: DataFrame, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Add ``full_name`` and ``email``, built from ``team_name`` and ``member_no``."""
    team_prefix = F.replace("team_name", F.lit(" "), F.lit(""))
    full_name = F.concat(team_prefix, F.lit("_user"), F.col("member_no").cast(TEXT))
    email = F.concat(F.lower(full_name), F.lit(f"@{domain}"))
    return members.withColumns({"full_name": full_name, "email": email})


def derive_user_identities(roster: DataFrame, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Derive a name and email for each distinct, complete roster row and flag duplicate emails."""
    members = with_name_and_email(
        roster.select("team_name", "member_no").dropna().distinct(), domain
    )
    duplicate_emails = members.groupBy("email").count().where(F.col("count") > 1)
    return skew_join_aggregate(members, duplicate_emails, "email", "left").select(
        *members.columns, F.col("count").isNotNull().alias("email_shared")
    )


def baseline_pairs(
    teams: DataFrame, tools: DataFrame, tool_names: Sequence[str]
) -> DataFrame:
    """Pair every ``team_id`` with the ``tool_id`` of each named tool found in the catalog."""
    # Tool names are unique, so this collects at most one row per name.
    tool_rows = (
        tools.where(F.col("tool_name").isin(list(tool_names)))
        .select("tool_id")
        .collect()
    )
    tool_ids = F.lit([row.tool_id for row in tool_rows]).cast("array<bigint>")
    return teams.select("team_id", F.explode(tool_ids).alias("tool_id"))


def add_baseline_tools(
    team_tools: DataFrame,
    teams: DataFrame,
    tools: DataFrame,
    tool_names: Sequence[str] = COMPANY_WIDE_TOOLS,
) -> DataFrame:
    """Add the named tools to every team and return all pairs, flagging new ones as ``added``."""
    existing = team_tools.select(*TEAM_TOOL_KEY, F.lit(False).alias("added"))
    baseline = baseline_pairs(teams, tools, tool_names).withColumn("added", F.lit(True))
    return (
        union_by_name([existing, baseline])
        .groupBy(TEAM_TOOL_KEY)
        .agg(F.bool_and("added").alias("added"))
    )


def provision_seats(
    subscriptions: DataFrame, users: DataFrame, assigned_at: date
) -> DataFrame:
    """Generate a seat for every team member on each of the team's subscriptions.

    Each row also includes the subscription's new seat count (the team size) and its new cost at
    the existing price per seat.
    """
    team_sizes = users.groupBy("team_id").agg(F.count("*").alias("members"))
    resized = subscriptions.join(team_sizes, "team_id").select(
        "team_id",
        "subscription_id",
        F.col("members").cast(INT).alias("seats_purchased"),
        cost_of_seats(F.col("members")).alias("monthly_cost"),
    )
    return skew_join_aggregate(users, resized, "team_id").select(
        *SEAT_KEY,
        F.lit(assigned_at).alias("assigned_at"),
        "seats_purchased",
        "monthly_cost",
    )
