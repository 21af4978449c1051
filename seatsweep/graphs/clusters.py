"""Cluster teams into the connected components of the seat-sharing graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import skew_join_aggregate
from seatsweep.functions.money import total_money
from seatsweep.scratch import materialize
from seatsweep.sources.tables import Tables


def team_sharing_clusters(tables: Tables) -> DataFrame:
    """Return each team with its cluster's id (the lowest team id), size and total spend."""
    spend = tables.subscriptions.groupBy("team_id").agg(
        F.sum("monthly_cost").alias("spend")
    )
    teams = tables.teams.select("team_id").join(spend, "team_id", "left")
    members = materialize(
        with_connected_components(teams, "team_id", build_sharing_edges(tables))
    )
    clusters = members.groupBy("component").agg(
        F.min("team_id").alias("cluster_id"),
        F.count("*").alias("cluster_teams"),
        total_money("spend").alias("cluster_spend"),
    )
    return skew_join_aggregate(members, clusters, "component").drop(
        "component", "spend"
    )


def build_sharing_edges(tables: Tables) -> DataFrame:
    """Build edges from each paying team ``a`` to the teams ``b`` with seats on its subscriptions.

    Subscriptions with seat holders in more than half of all teams are excluded as company-wide.
    """
    seats = tables.seats.join(tables.users, "user_id")
    holders = seats.select("subscription_id", "team_id").distinct()
    payers = (
        holders.groupBy("subscription_id")
        .count()
        .where(2 * F.col("count") <= tables.teams.count())
        .join(tables.subscriptions, "subscription_id")
        .select("subscription_id", F.col("team_id").alias("a"))
    )
    return skew_join_aggregate(holders, payers, "subscription_id").select(
        "a", F.col("team_id").alias("b")
    )


def with_connected_components(
    nodes: DataFrame, id_column: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``, a representative node id shared by all nodes connected via ``a``-``b``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration relabels every
    node with the lowest-hashing id among itself and its neighbours, then drops self-loops. The
    graph shrinks by a constant factor per iteration, so even a path graph needs only O(log n)
    iterations, and a high-degree node costs no more than a partial aggregate.
    """
    label_mappings: list[DataFrame] = []
    edges = materialize(_deduplicate_edges(edges))
    while not edges.isEmpty():
        labels = _find_min_hash_neighbours(edges, seed=len(label_mappings))
        label_mappings.append(labels)
        edges = materialize(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)
            )
        )

    members = nodes.withColumn("component", F.col(id_column))
    if not label_mappings:
        return members
    final_labels = label_mappings.pop()
    while label_mappings:
        final_labels = _relabel_nodes(label_mappings.pop(), "name", final_labels)
    return _relabel_nodes(members, "component", final_labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.where(F.col("a") != F.col("b")).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    min_hash_endpoint = F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b"))
    return (
        edges.withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(F.min_by(min_hash_endpoint, F.least(hash_a, hash_b)).alias("name"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their labels, leaving unmatched ids unchanged."""
    lookup = labels.select(F.col("node").alias(column), F.col("name").alias("new_name"))
    return (
        skew_join_aggregate(df, lookup, column, "left")
        .withColumn(column, F.coalesce("new_name", column))
        .select(df.columns)
    )
