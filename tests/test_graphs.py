"""Test the graph jobs against brute-force reference implementations."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatsweep.functions.frames import salted_block_join
from seatsweep.graphs import queries
from seatsweep.graphs.clusters import with_connected_components
from seatsweep.graphs.similar_teams import similar_teams
from tests.builders import make_df, sorted_values, values


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    ids = Random(0).sample(range(-(2**40), 2**40), 700)
    chain = sorted(ids[:400])
    star = ids[400:690]
    pair = ids[690:692]
    isolated_nodes = ids[692:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star), pair, pair[::-1]]
    nodes_df = make_df(spark, "id bigint", [(node,) for node in ids])
    components_df = with_connected_components(
        nodes_df, "id", make_df(spark, "a bigint, b bigint", edges)
    )
    nodes_by_component = defaultdict(list)
    for node, component in values(components_df):
        nodes_by_component[component].append(node)
    expected = [chain, star, pair, *([node_id] for node_id in isolated_nodes)]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("company", ["medium", "messy"])
def test_switch_rank_solves_pagerank_equations(spark, request, company):
    tables = request.getfixturevalue(company)
    category_by_tool = dict(sorted_values(tables.tools, "tool_id category"))
    tool_by_subscription = dict(values(tables.subscriptions, "subscription_id tool_id"))
    usage_dates = defaultdict(lambda: defaultdict(list))
    for _, subscription_id, user_id, event_date, _ in values(tables.events):
        usage_dates[user_id][tool_by_subscription[subscription_id]].append(event_date)
    switch_counts = Counter(
        (a, b)
        for dates_by_tool in usage_dates.values()
        for a, b in permutations(dates_by_tool, 2)
        if category_by_tool[a] == category_by_tool[b]
        and max(dates_by_tool[a]) < min(dates_by_tool[b])
    )
    weights = np.array(
        [[switch_counts[a, b] for b in category_by_tool] for a in category_by_tool]
    )
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix = transition_matrix / transition_matrix.sum(axis=1, keepdims=True)
    tool_count = len(category_by_tool)
    scores = np.linalg.solve(
        np.eye(tool_count) - 0.85 * transition_matrix.T,
        np.full(tool_count, 0.15 / tool_count),
    )

    ranked_rows = sorted_values(queries.tool_switch_rank(spark, tables.root))
    assert switch_counts
    assert [row[:3] for row in ranked_rows] == list(
        zip(category_by_tool, weights.sum(0), weights.sum(1))
    )
    assert [row[3] for row in ranked_rows] == pytest.approx(scores, rel=1e-9)


@pytest.mark.parametrize(
    ("similarity", "min_tools"), [(Fraction(3, 5), 5), (Fraction(1, 2), 2)]
)
def test_similar_teams_matches_brute_force_across_tool_set_sizes(
    spark, monkeypatch, similarity, min_tools
):
    monkeypatch.setattr("seatsweep.graphs.similar_teams.TEAMS_PER_SALT", 2)
    monkeypatch.setattr("seatsweep.functions.frames.ROWS_PER_BLOCK", 2)
    rng, tool_sets = Random(0), []
    for size in (3, 5, 6, 8, 12, 26, 34, 48, 60, 140, 190):
        base_tools = rng.sample(range(1, 400), size)
        for _ in range(12):
            sampled_tools = rng.sample(base_tools, rng.randint(size * 3 // 5, size))
            tool_sets.append(
                {0, *sampled_tools, *rng.sample(range(400), rng.randint(0, size // 6))}
            )
    tool_sets += [tool_sets[30]] * 3
    active_rows = [
        (team, tool, "ACTIVE")
        for team, tool_set in enumerate(tool_sets)
        for tool in tool_set
    ]
    subscriptions_df = make_df(
        spark, "team_id long, tool_id long, status string", [*active_rows, (30, -1, "")]
    )

    expected = [
        (team_a, team_b, len(a & b), len(a & b) / len(a | b))
        for (team_a, a), (team_b, b) in combinations(enumerate(tool_sets), 2)
        if min(len(a), len(b)) >= min_tools
        and Fraction(len(a & b), len(a | b)) >= similarity
    ]
    assert (
        sorted_values(similar_teams(subscriptions_df, similarity, min_tools))
        == expected
    )


def test_salted_block_join_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 16)
    left_df, right_df = (
        spark.range(3000)
        .select(F.floor(F.col("id") / 3000), "id")
        .toDF("signature", side)
        for side in "ab"
    )
    joined_df = salted_block_join(left_df, right_df, "signature").withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [count for _, count in values(joined_df.groupBy("task").count())]
    assert (
        sum(partition_sizes) == 3000**2
        and max(partition_sizes) < sum(partition_sizes) / 5
    )
