"""Build new teams, users, subscriptions and seats from a roster and the teams' tool picks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import (
    first_matching_label,
    skew_join_aggregate,
    anti_join_stored,
    union_by_name,
)
from seatsweep.functions.ordering import (
    sort_within_groups,
    group_row_number,
    running_sum,
)
from seatsweep.operators.integrity import assign_keys
from seatsweep.operators.provisioning import (
    COMPANY_WIDE_TOOLS,
    EMAIL_DOMAIN,
    baseline_pairs,
    with_name_and_email,
)
from seatsweep.policy import ACTIVE
from seatsweep.schema import (
    COST,
    INT,
    SEATS,
    SUBSCRIPTIONS,
    TEAM_TOOL_KEY,
    TEAMS,
    USERS,
    Table,
)
from seatsweep.scratch import materialize
from seatsweep.sources.tables import Tables

ONBOARDED_TABLES = (TEAMS, USERS, SUBSCRIPTIONS, SEATS)


@dataclass(frozen=True)
class Terms:
    """Settings applied to every new team."""

    created_at: datetime
    start_date: date
    plan_name: str = "Team plan"
    email_domain: str = EMAIL_DOMAIN
    company_wide_tools: tuple[str, ...] = COMPANY_WIDE_TOOLS
    company_wide_seat_price: Decimal = Decimal("300.00")


@dataclass(frozen=True)
class OnboardingPlan:
    """The rows to insert per table, plus rejected roster rows and picks with their reasons."""

    new_rows: dict[str, DataFrame]
    refused_members: DataFrame
    refused_picks: DataFrame


def plan_onboarding(
    tables: Tables,
    roster: DataFrame,
    picks: DataFrame,
    terms: Terms,
    max_ids: Mapping[Table, int],
) -> OnboardingPlan:
    """Compute the rows that onboarding inserts and rejects. New ids start after ``max_ids``."""
    rejection_reason = first_matching_label(
        {
            "INCOMPLETE": F.isnull("team_name") | F.isnull("member_no"),
            "NAME_TOO_LONG": F.length("team_name") > TEAMS["team_name"].max_length,
        }
    )
    validated_roster = roster.distinct().withColumn("reason", rejection_reason)
    members = validated_roster.where(F.col("reason").isNull()).drop("reason")

    team_names = members.select("team_name").distinct()
    teams = assign_keys(team_names, "team_id", ["team_name"], after=max_ids[TEAMS])
    accepted = _resolve_email_conflicts(
        members.join(teams, "team_name"), tables.users, terms
    )
    users = assign_keys(
        accepted, "user_id", ["team_id", "member_no"], after=max_ids[USERS]
    )

    validated_picks = _validate_picks(picks, teams, tables.tools)
    offers = materialize(
        _build_offers(validated_picks, teams, tables.tools, users, terms)
    )
    subscriptions = _allocate_ids(offers.where(F.col("reason").isNull()), max_ids)
    # User ids are consecutive within a team, so seat ids can be derived without a sort.
    seats = skew_join_aggregate(
        users.select("team_id", "user_id"), subscriptions, "team_id"
    ).withColumn(
        "seat_id", F.col("first_seat_id") + (F.col("user_id") - F.col("first_user_id"))
    )

    constant_columns = {
        "created_at": F.lit(terms.created_at),
        "plan_name": F.lit(terms.plan_name),
        "status": F.lit(ACTIVE),
        "start_date": F.lit(terms.start_date),
        "assigned_at": F.lit(terms.start_date),
    }
    rejected_members = validated_roster.join(
        users, ["team_name", "member_no"], "left_anti"
    )
    return OnboardingPlan(
        new_rows={
            table.name: df.withColumns(constant_columns).select(table.columns)
            for table, df in zip(ONBOARDED_TABLES, (teams, users, subscriptions, seats))
        },
        refused_members=rejected_members.fillna({"reason": "EMAIL_TAKEN"}),
        refused_picks=_get_rejected_picks(validated_picks, offers),
    )


def _resolve_email_conflicts(
    members: DataFrame, stored_users: DataFrame, terms: Terms
) -> DataFrame:
    """Deduplicate members by email, preferring the lowest team id, and exclude stored emails."""
    candidate = F.struct("team_id", "team_name", "member_no", "full_name")
    deduplicated = (
        with_name_and_email(members, terms.email_domain)
        .groupBy("email")
        .agg(F.min(candidate).alias("claim"))
        .select("email", "claim.*")
    )
    return anti_join_stored(deduplicated, stored_users, ["email"])


def _validate_picks(picks: DataFrame, teams: DataFrame, tools: DataFrame) -> DataFrame:
    reason = first_matching_label(
        {
            "UNKNOWN_TEAM": F.isnull("team_id"),
            "UNKNOWN_TOOL": F.isnull("tool_id"),
            "NO_PRICE": F.isnull("seat_price"),
        }
    )
    return (
        picks.join(teams, "team_name", "left")
        .join(tools, "tool_name", "left")
        .select(*picks.columns, *TEAM_TOOL_KEY, reason.alias("reason"))
    )


def _build_offers(
    validated_picks: DataFrame,
    teams: DataFrame,
    tools: DataFrame,
    users: DataFrame,
    terms: Terms,
) -> DataFrame:
    """Price each team-tool pair from its first valid pick, or else at the company-wide price."""
    company_wide = baseline_pairs(teams, tools, terms.company_wide_tools)
    price = F.coalesce(
        F.min_by("seat_price", "pick_id"), F.lit(terms.company_wide_seat_price)
    )
    priced_pairs = (
        union_by_name([validated_picks.where(F.col("reason").isNull()), company_wide])
        .groupBy(TEAM_TOOL_KEY)
        .agg(F.min("pick_id").alias("pick_id"), price.cast(COST).alias("seat_price"))
    )
    team_sizes = users.groupBy("team_id").agg(
        F.count("*").cast(INT).alias("seats_purchased"),
        F.min("user_id").alias("first_user_id"),
    )
    reason = first_matching_label(
        {
            "NO_MEMBERS": F.isnull("seats_purchased"),
            "COST_TOO_LARGE": F.isnull("monthly_cost"),
        }
    )
    return (
        priced_pairs.join(team_sizes, "team_id", "left")
        .withColumn(
            "monthly_cost",
            (F.col("seat_price") * F.col("seats_purchased")).try_cast(COST),
        )
        .withColumn("reason", reason)
    )


def _allocate_ids(offers: DataFrame, max_ids: Mapping[Table, int]) -> DataFrame:
    """Assign an id to each new subscription and reserve a contiguous range of seat ids for it."""
    seat_count = F.col("seats_purchased")
    ordered = sort_within_groups(offers, TEAM_TOOL_KEY)
    return ordered.scan(
        place=group_row_number(), seats_so_far=running_sum(seat_count)
    ).rows.withColumns(
        {
            "subscription_id": F.col("place") + max_ids[SUBSCRIPTIONS],
            "first_seat_id": F.col("seats_so_far") - seat_count + max_ids[SEATS] + 1,
        }
    )


def _get_rejected_picks(validated: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the picks and company-wide tools that produced no subscription, with the reason."""
    pick_offers = offers.dropna(subset=["pick_id"]).select(
        "pick_id", F.struct("reason").alias("offer")
    )
    reason = F.coalesce(
        "reason", F.when(F.isnull("offer"), "REPEATED_PICK"), "offer.reason"
    )
    outcomes = validated.join(pick_offers, "pick_id", "left").withColumn(
        "reason", reason
    )
    company_wide = offers.where(F.isnull("pick_id"))
    return (
        union_by_name([outcomes, company_wide])
        .dropna(subset=["reason"])
        .select(validated.columns)
    )
