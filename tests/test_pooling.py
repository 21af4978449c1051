"""The consolidation plan must give every active user a seat and match the brute-force optimum."""

from collections import Counter
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatsweep.analytics.knapsack import solve_min_cost_counts
from seatsweep.analytics.pooling import cheapest_consolidation_plan
from seatsweep.operators.activity import seat_states
from seatsweep.policy import SNAPSHOT_RULE as RULE
from seatsweep.sources.tables import FrameTables
from tests.builders import records, sorted_values, values


def min_cost_cents(costs, capacities, demand):
    """Return the minimum cost in cents to cover `demand` seats, using the 0/1 knapsack DP."""
    min_costs = np.full(demand + 1, np.inf)
    min_costs[0] = 0
    for cost, capacity in zip(costs, capacities):
        shift = min(capacity, demand)
        prev_costs = np.concatenate(
            [np.full(shift, min_costs[0]), min_costs[: demand + 1 - shift]]
        )
        min_costs = np.minimum(min_costs, prev_costs + int(cost))
    return int(min_costs[demand])


def test_solver_refines_greedy_solution_to_optimum():
    rng = np.random.default_rng(0)
    for _ in range(500):
        capacities = rng.integers(1, 30, 8)
        supply = rng.integers(1, 6, 8)
        costs = 10 * capacities + rng.integers(0, rng.choice([1, 4, 200]), 8)
        demand = unmet = rng.integers(1, capacities @ supply + 1)
        greedy_counts = np.zeros(8, int)
        for i in np.argsort(costs / capacities):
            if unmet > 0:
                greedy_counts[i] = min(supply[i], -(-unmet // capacities[i]))
                unmet = unmet - greedy_counts[i] * capacities[i]
                price = (costs / capacities)[i]
        best = solve_min_cost_counts(
            costs, capacities, supply, greedy_counts, -unmet, price
        )
        assert ((0 <= best) & (best <= supply)).all() and best @ capacities >= demand
        assert best @ costs == min_cost_cents(
            costs.repeat(supply), capacities.repeat(supply), demand
        )


def test_large_categories_are_solved_exactly(spark, make_tables):
    def make_similarly_priced_offers(count, sizes):
        return [(1000 * n + rng.randrange(40), n) for n in rng.choices(sizes, k=count)]

    # Each category is (active user count, [(cost in cents, seats) per subscription]).
    rng = Random(0)
    categories = [
        (11, [(10_000, 10)] * 256 + [(1500, 1)]),
        (20_003, make_similarly_priced_offers(3000, range(7, 60))),
        (120_001, make_similarly_priced_offers(500, [1, 2, *range(300, 900, 50)])),
    ]
    offers = [
        (tool, *offer)
        for tool, (_, group) in enumerate(categories, 1)
        for offer in group
    ]
    unassigned = [n_users for n_users, _ in categories]
    subscriptions = []
    for team, (tool, cents, seats) in enumerate(offers):
        n_assigned = min(seats, unassigned[tool - 1])
        unassigned[tool - 1] -= n_assigned
        subscriptions.append((team, tool, Decimal(cents) / 100, seats, str(n_assigned)))
    columns = "team_id tool_id monthly_cost seats_purchased plan_name"
    tables = make_tables(tools=[{}] * 3, subscriptions=records(columns, *subscriptions))
    holders = F.explode(F.sequence(F.lit(1), F.col("plan_name").cast("int"))).alias(
        "holder"
    )
    seats = (
        tables.subscriptions.where("plan_name <> '0'")
        .select("subscription_id", "team_id", holders)
        .withColumn("user_id", F.col("subscription_id") * 1000 + F.col("holder"))
    )
    frames = {
        "users": seats.select("user_id", "team_id"),
        "subscription_seats": seats.select("subscription_id", "user_id"),
        "usage_events": seats.withColumn("event_date", F.lit(RULE.as_of)),
    }
    plan = cheapest_consolidation_plan(
        FrameTables(spark, tables.stored() | frames), RULE
    )
    retained = plan.decisions.where("action <> 'CANCEL'").groupBy("tool_id")
    totals = retained.agg(
        F.sum("users_after"), (100 * F.sum("monthly_cost")).cast("bigint")
    )
    expected = [
        (n_users, min_cost_cents(*zip(*group), n_users))
        for n_users, group in categories
    ]
    assert [row[1:] for row in sorted_values(totals)] == expected and expected[0] == (
        11,
        11_500,
    )


def test_oversized_subscription_is_cancelled_despite_lowest_seat_price(make_tables):
    seats = records("subscription_id user_id", (1, 1), (2, 2), (3, 3))
    tables = make_tables(
        users=records("team_id", (1,), (2,), (3,)),
        tools=[{"category": "chat"}] * 3,
        subscriptions=records(
            "team_id monthly_cost seats_purchased",
            (1, "100", 100),
            (2, "30", 3),
            (3, "20", 1),
        ),
        subscription_seats=seats,
        usage_events=[{**seat, "event_date": "2024-06-01"} for seat in seats],
    )
    decisions = cheapest_consolidation_plan(tables, RULE).decisions
    assert sorted_values(
        decisions, "subscription_id action users_moved_in monthly_saving"
    ) == [
        (1, "CANCEL", 0, "100.00"),
        (2, "POOL", 2, "0.00"),
        (3, "CANCEL", 0, "20.00"),
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("company", ["large", "messy"])
def test_plan_assigns_every_active_user_at_minimum_cost(request, company):
    tables = request.getfixturevalue(company)
    plan = cheapest_consolidation_plan(tables, RULE)
    decisions = plan.decisions.toPandas().set_index("subscription_id")
    retained = decisions[decisions.action != "CANCEL"]
    in_use = seat_states(tables.seats, tables.events, RULE).where("in_use")
    required_seats = {
        (decisions.category[subscription_id], user_id)
        for subscription_id, user_id in values(in_use, "subscription_id user_id")
        if subscription_id in decisions.index
    }

    placements = values(plan.placements, "category user_id subscription_id")
    assert sorted(row[:2] for row in placements) == sorted(required_seats)
    assert all(
        retained.category[target_id] == category
        for category, _, target_id in placements
    )
    for target_id, n_users in Counter(row[2] for row in placements).items():
        assert (
            n_users == retained.users_after[target_id] <= retained.capacity[target_id]
        )

    demand = Counter(category for category, _ in required_seats)
    for category, offers in decisions.groupby("category"):
        min_cost = min_cost_cents(
            100 * offers.monthly_cost, offers.capacity, demand[category]
        )
        assert (100 * offers.category_cost_floor <= min_cost).all()
        assert 100 * offers.monthly_cost[offers.action != "CANCEL"].sum() == min_cost
