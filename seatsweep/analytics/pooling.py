"""Find the cheapest set of subscriptions that covers every active user in each category.

A user needs one seat in every category in which they currently use one, and any team's uncancelled
subscription in that category can provide it. Subscriptions cannot be bought fractionally. Capacity
is the greater of seats purchased and seats in use.

This is a knapsack problem per category, solved exactly. Greedy selection by price per seat is
optimal for the fractional relaxation, so its optimality gap is at most the marginal price of its
spare seats. Spark fixes every decision whose reversal would cost more than that bound, and counts
the remaining subscriptions by offer type (cost and capacity). Only those counts are passed to
`knapsack`, so its input is bounded by the range of costs and capacities, not by the row count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatsweep.analytics.knapsack import decide_category
from seatsweep.functions.frames import union_by_name
from seatsweep.functions.ordering import (
    sort_within_groups,
    next_value,
    previous_value,
    running_sum,
)
from seatsweep.operators.activity import get_recent_usage
from seatsweep.policy import CANCELLED, IdleRule, has_status
from seatsweep.schema import MONEY, SEAT_KEY, TEAM_TOOL_KEY
from seatsweep.scratch import materialize
from seatsweep.sources.tables import Tables

_OFFER_TYPE_KEY = ["category", "cents", "capacity"]


@dataclass(frozen=True)
class ConsolidationPlan:
    """The action for each subscription and the resulting seat assignment for each active user.

    ``action`` is CANCEL, POOL (retained and receives users from other teams) or KEEP.
    ``category_cost_floor`` is a lower bound on category cost, even with fractional subscriptions.
    ``needs`` holds each user's retained subscription per category, or null if they must migrate.
    """

    decisions: DataFrame
    needs: DataFrame
    spare_seats: DataFrame

    @cached_property
    def placements(self) -> DataFrame:
        """One seat per active user and category: their own if retained, otherwise a spare."""
        must_migrate = F.isnull("subscription_id")
        seat_requests = self.needs.where(must_migrate).withColumn("seats", F.lit(1))
        migrated = _allocate_spare_seats(
            self.spare_seats, seat_requests, party=["user_team_id", "user_id"]
        )
        unchanged = self.needs.withColumn("moves", must_migrate).where(~must_migrate)
        return union_by_name(
            [unchanged, migrated.withColumn("moves", F.lit(True))]
        ).select(unchanged.columns)


def cheapest_consolidation_plan(tables: Tables, rule: IdleRule) -> ConsolidationPlan:
    """Select the subscriptions to retain across all teams and reassign users from the rest."""
    uncancelled = tables.subscriptions.where(~has_status(CANCELLED)).join(
        tables.tools, "tool_id"
    )
    active_seats = materialize(
        tables.seats.join(
            get_recent_usage(tables.events_between(rule.cutoff), rule), SEAT_KEY
        )
        .join(uncancelled, "subscription_id")
        .select(*SEAT_KEY, "category")
    )
    in_use_counts = active_seats.groupBy("subscription_id").count()
    offers = uncancelled.join(in_use_counts, "subscription_id", "left").select(
        "subscription_id",
        *TEAM_TOOL_KEY,
        "category",
        "monthly_cost",
        F.zeroifnull("count").alias("active_users"),
        F.greatest("seats_purchased", F.zeroifnull("count")).alias("capacity"),
    )
    demand = active_seats.groupBy("category").agg(
        F.count_distinct("user_id").alias("demand")
    )
    selection = materialize(
        _select_offers_to_keep(offers.join(demand, "category", "left"))
    )
    user_demand, spare_seats = _get_demand_and_spare_seats(
        active_seats, selection.where("keep"), tables.users
    )

    requests_by_team = user_demand.where(F.isnull("subscription_id")).groupBy(
        "category", "user_team_id"
    )
    inbound_migrations = (
        _allocate_spare_seats(
            spare_seats,
            requests_by_team.agg(F.count("*").alias("seats")),
            party=["user_team_id"],
        )
        .groupBy("subscription_id")
        .agg(
            F.sum("seats").alias("arrived"),
            F.min("user_team_id").alias("lowest_team"),
            F.max("user_team_id").alias("highest_team"),
        )
    )
    is_pooled = (F.col("lowest_team") != F.col("team_id")) | (
        F.col("highest_team") != F.col("team_id")
    )
    action = F.when(~F.col("keep"), "CANCEL").when(is_pooled, "POOL").otherwise("KEEP")
    saving = F.when(~F.col("keep"), F.col("monthly_cost")).otherwise(0)
    unchanged_count = F.zeroifnull(F.col("capacity") - F.col("seats"))
    inbound_count = F.zeroifnull("arrived")
    decisions = (
        selection.join(spare_seats.drop("category"), "subscription_id", "left")
        .join(inbound_migrations, "subscription_id", "left")
        .select(
            *offers.columns,
            action.alias("action"),
            (unchanged_count + inbound_count).alias("users_after"),
            inbound_count.alias("users_moved_in"),
            saving.cast(MONEY).alias("monthly_saving"),
            F.zeroifnull("cost_floor").cast(MONEY).alias("category_cost_floor"),
        )
    )
    return ConsolidationPlan(decisions, user_demand, spare_seats)


def _select_offers_to_keep(offers: DataFrame) -> DataFrame:
    """Add ``keep`` and ``cost_floor``. Offers with zero or negative cost are always retained."""
    cents = F.col("cents")
    capacity = F.col("capacity")
    cumulative_seats = F.col("seats_so_far")
    seat_price = F.when(cents <= 0, 0.0).otherwise(F.try_divide(cents, capacity))
    sort_keys = [seat_price.asc_nulls_last(), capacity, cents, "subscription_id"]
    offers = offers.withColumn("cents", (F.col("monthly_cost") * 100).cast("bigint"))
    greedy_plan = (
        sort_within_groups(offers, sort_keys, within=["category"])
        .scan(seats_so_far=running_sum(capacity))
        .rows.withColumn(
            "keep",
            (cents <= 0) | (cumulative_seats - capacity < F.zeroifnull("demand")),
        )
    )
    spare_seats = F.sum(capacity) - F.zeroifnull(F.max("demand"))
    cost_floor = (
        F.floor(F.sum(cents) - spare_seats * F.max(seat_price)).cast(MONEY) / 100
    )
    category_bounds = materialize(
        greedy_plan.where("keep")
        .groupBy("category")
        .agg(
            F.max(seat_price).alias("last_price"),
            spare_seats.alias("spare"),
            cost_floor.alias("cost_floor"),
        )
    )
    greedy_plan = greedy_plan.join(category_bounds, "category", "left")
    # Offers of the same type are contiguous in sort order, and the retained ones come first.
    last_kept_seat = F.col("seats_before") + F.col("best_kept") * capacity
    cutoffs = _optimize_core_offer_types(greedy_plan).select(
        *_OFFER_TYPE_KEY, last_kept_seat.alias("last_kept_seat")
    )
    within_cutoff = cumulative_seats <= F.col("last_kept_seat")
    return greedy_plan.join(cutoffs, _OFFER_TYPE_KEY, "left").withColumn(
        "keep", F.coalesce(within_cutoff, "keep")
    )


def _optimize_core_offer_types(greedy_plan: DataFrame) -> DataFrame:
    """Compute ``best_kept`` for offer types whose greedy count could change in a cheaper plan."""
    cents = F.col("cents")
    capacity = F.col("capacity")
    marginal_price = F.col("last_price")
    reduced_cost = cents - marginal_price * capacity
    penalty = F.abs(reduced_cost)
    gap_bound = F.col("spare") * marginal_price
    # At equal capacity, a plan adds the cheapest offers first and drops the most expensive first.
    penalty_window = Window.partitionBy(
        "category", "capacity", reduced_cost > 0
    ).orderBy(penalty)
    total_penalty = F.col("offered") * penalty
    offer_types = (
        greedy_plan.where((cents > 0) & (capacity > 0) & (penalty < gap_bound))
        .groupBy(*_OFFER_TYPE_KEY, "last_price", "spare")
        .agg(
            F.count("*").alias("offered"),
            F.count_if("keep").alias("kept"),
            F.min(F.col("seats_so_far") - capacity).alias("seats_before"),
        )
        .withColumn(
            "least_penalty",
            F.sum(total_penalty).over(penalty_window) - total_penalty + penalty,
        )
        .where(F.col("least_penalty") < gap_bound)
    )
    schema = f"{offer_types.schema.toNullable().toDDL()}, best_kept bigint"
    return offer_types.groupBy("category").applyInPandas(decide_category, schema)


def _get_demand_and_spare_seats(
    active_seats: DataFrame, retained_offers: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return demand per user and category (with any retained subscription) and spare seats."""
    retained_ids = retained_offers.select(
        "subscription_id", F.col("subscription_id").alias("home")
    )
    user_demand = materialize(
        active_seats.join(retained_ids, "subscription_id", "left")
        .groupBy("category", "user_id")
        .agg(F.min("home").alias("subscription_id"))
        .join(
            users.select("user_id", F.col("team_id").alias("user_team_id")), "user_id"
        )
    )
    occupancy = user_demand.groupBy("subscription_id").count()
    spare_seats = (F.col("capacity") - F.zeroifnull("count")).alias("seats")
    with_occupancy = retained_offers.join(occupancy, "subscription_id", "left")
    return user_demand, with_occupancy.select(
        "category", "subscription_id", spare_seats
    )


def _allocate_spare_seats(
    spare_seats: DataFrame, seat_requests: DataFrame, party: list[str]
) -> DataFrame:
    """Return the ``seats`` allocated per subscription to each requester, keyed by ``party``.

    Requests are sorted by team to keep teammates together. The running totals of requested and
    spare seats are then merged: each interval between consecutive totals maps one requester to one
    subscription.
    """
    demand = seat_requests.select("category", F.struct(*party).alias("party"), "seats")
    demand_and_supply = union_by_name([demand, spare_seats.where(F.col("seats") > 0)])
    running_totals = sort_within_groups(
        demand_and_supply.withColumn("moves", F.isnotnull("party")),
        ["party", F.desc("seats"), "subscription_id"],
        within=["category", "moves"],
    ).scan(place=running_sum(F.col("seats")))
    intervals = sort_within_groups(
        running_totals.rows, ["place", "moves"], within=["category"]
    ).scan(
        guest=next_value("party"),
        host=next_value("subscription_id"),
        start=previous_value("place"),
    )
    allocations = intervals.rows.select(
        "category",
        F.coalesce("party", "guest").alias("party"),
        F.coalesce("subscription_id", "host").alias("subscription_id"),
        (F.col("place") - F.zeroifnull("start")).alias("seats"),
    )
    return allocations.where(F.isnotnull("party") & (F.col("seats") > 0)).select(
        "category", "party.*", "subscription_id", "seats"
    )
