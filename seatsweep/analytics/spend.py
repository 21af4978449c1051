"""Spend and pricing analytics. ``waste`` is the output of `activity.subscription_waste`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import skew_join_aggregate, union_by_name
from seatsweep.functions.money import cost_of_seats, total_money
from seatsweep.functions.ordering import (
    sort_within_groups,
    group_row_number,
    running_sum,
)
from seatsweep.operators.overlaps import OVERLAP_GROUP, active_with_tools, pairs_among
from seatsweep.operators.reports import spend_with_status
from seatsweep.policy import ACTIVE, UNDER_REVIEW, has_status
from seatsweep.schema import MONEY
from seatsweep.scratch import materialize

# Labels for the cube's grouping sets, indexed by grouping id.
_GROUPINGS = ["CATEGORY_VENDOR", "CATEGORY", "VENDOR", "TOTAL"]


def team_scorecard(
    waste: DataFrame, teams: DataFrame, users: DataFrame, tools: DataFrame
) -> DataFrame:
    """Aggregate audit metrics for every team over the subscriptions it pays for."""
    member_counts = users.groupBy("team_id").agg(F.count("*").alias("members"))
    team_spend = waste.groupBy("team_id").agg(
        F.count("*").alias("subscription_count"),
        total_money("monthly_cost").alias("monthly_spend"),
        spend_with_status(UNDER_REVIEW).alias("flagged_spend"),
        F.sum("total_seats").alias("total_seats"),
        F.sum("idle_seats").alias("idle_seats"),
        total_money("wasted_spend").alias("wasted_spend"),
    )
    overlap_counts = (
        active_with_tools(waste, tools)
        .groupBy(OVERLAP_GROUP)
        .count()
        .groupBy("team_id")
        .agg(F.sum(pairs_among(F.col("count"))).alias("overlap_pairs"))
    )
    return (
        teams.select("team_id", "team_name")
        .join(member_counts, "team_id", "left")
        .join(team_spend, "team_id", "left")
        .join(overlap_counts, "team_id", "left")
        .fillna(0)
    )


def spend_rollup(waste: DataFrame, tools: DataFrame) -> DataFrame:
    """Aggregate spend and waste by category and vendor, with subtotals and a grand total.

    ``grouped_by`` distinguishes a null vendor from a subtotal across all vendors.
    """
    return (
        waste.join(tools, "tool_id")
        .cube("category", "vendor")
        .agg(
            F.grouping_id().cast("int").alias("grouping"),
            F.count("*").alias("subscription_count"),
            F.count_distinct("team_id").alias("team_count"),
            total_money("monthly_cost").alias("monthly_spend"),
            F.sum("idle_seats").alias("idle_seats"),
            total_money("wasted_spend").alias("wasted_spend"),
        )
        .select(F.lit(_GROUPINGS)[F.col("grouping")].alias("grouped_by"), "*")
        .drop("grouping")
    )


def team_chargeback(
    subscriptions: DataFrame, seats: DataFrame, users: DataFrame
) -> DataFrame:
    """Allocate each subscription's cost to teams by seat count, exactly to the cent.

    Shares are truncated to whole cents, and leftover cents go to the largest remainders. A
    subscription without seats is charged in full to the paying team.
    """
    team_seats = (
        seats.join(users, "user_id")
        .groupBy("subscription_id", F.col("team_id").alias("charged_team_id"))
        .agg(F.count("*").alias("seats"))
    )
    seat_totals = seats.groupBy("subscription_id").agg(F.count("*").alias("all_seats"))
    costs = subscriptions.withColumnRenamed("team_id", "paying_team_id")
    base_cols = ["subscription_id", "charged_team_id", "paying_team_id", "seats"]

    weighted_cents = (F.abs("monthly_cost") * 100).cast("decimal(10,0)") * F.col(
        "seats"
    )
    shares = skew_join_aggregate(
        team_seats, costs.join(seat_totals, "subscription_id"), "subscription_id"
    ).select(
        *base_cols,
        "all_seats",
        F.signum("monthly_cost").cast("int").alias("sign"),
        F.call_function("div", weighted_cents, F.col("all_seats")).alias("whole_cents"),
        (weighted_cents % F.col("all_seats")).alias("remainder"),
    )
    sorted_shares = sort_within_groups(
        shares, [F.desc("remainder"), "charged_team_id"], ["subscription_id"]
    )
    leftover_cents = sorted_shares.rows.groupBy("subscription_id").agg(
        F.call_function("div", F.sum("remainder"), F.max("all_seats")).alias("leftover")
    )
    charge_cents = F.col("whole_cents") + (F.col("place") <= F.col("leftover")).cast(
        "int"
    )
    allocated = skew_join_aggregate(
        sorted_shares.scan(place=group_row_number()).rows,
        leftover_cents,
        "subscription_id",
    ).select(
        *base_cols, ((F.col("sign") * charge_cents).cast(MONEY) / 100).alias("charge")
    )
    unallocated = costs.join(seat_totals, "subscription_id", "left_anti").withColumns(
        {
            "charged_team_id": F.col("paying_team_id"),
            "seats": F.lit(0),
            "charge": F.col("monthly_cost"),
        }
    )
    return union_by_name([allocated, unallocated]).select(
        *base_cols, F.col("charge").cast(MONEY)
    )


def seat_price_benchmark(subscriptions: DataFrame) -> DataFrame:
    """Compare each active subscription's seat price with the exact lower median for its tool.

    The median comes from cumulative counts over distinct prices, so a widely purchased tool's
    rows never have to be collected in one partition.
    """
    seat_prices = subscriptions.where(
        has_status(ACTIVE)
        & (F.col("monthly_cost") > 0)
        & (F.col("seats_purchased") > 0)
    ).withColumn("seat_price", cost_of_seats(F.lit(1)))
    price_counts = sort_within_groups(
        seat_prices.groupBy("tool_id", "seat_price").count(),
        ["seat_price"],
        ["tool_id"],
    )
    peer_counts = price_counts.rows.groupBy("tool_id").agg(
        F.sum("count").alias("peers")
    )
    medians = (
        price_counts.scan(up_to=running_sum(F.col("count")))
        .rows.join(peer_counts, "tool_id")
        .where(2 * F.col("up_to") >= F.col("peers"))
        .groupBy("tool_id", "peers")
        .agg(F.min("seat_price").alias("median_price"))
    )
    premium = (F.col("seat_price") - F.col("median_price")) * F.col("seats_purchased")
    return seat_prices.join(materialize(medians), "tool_id").select(
        "subscription_id",
        "tool_id",
        "seat_price",
        "peers",
        "median_price",
        F.greatest(premium, F.lit(0)).cast(MONEY).alias("monthly_premium"),
    )
