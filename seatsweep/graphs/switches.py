"""Rank tools with PageRank based on user switches between competing tools.

The expensive step is aggregating the event log into a tool graph. That graph is bounded by the
catalog size and has no edges between categories, so each category is iterated within a single row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import build_catalog_pairs
from seatsweep.operators.overlaps import with_category_slots
from seatsweep.schema import SEAT_KEY
from seatsweep.scratch import materialize

DAMPING = 0.85
TOLERANCE = 1e-14


def tool_switches(
    events: DataFrame, subscriptions: DataFrame, tools: DataFrame
) -> DataFrame:
    """Count the ``users`` who last used ``source`` before first using a competing ``target``."""
    usage_periods = (
        events.groupBy(SEAT_KEY)
        .agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
        .join(subscriptions.join(tools, "tool_id"), "subscription_id")
        .groupBy("user_id", "category", "tool_id")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return (
        build_catalog_pairs(
            materialize(usage_periods), ["user_id", "category"], "first"
        )
        .where(F.col("last_a") < F.col("first_b"))
        .groupBy(F.col("tool_id_a").alias("source"), F.col("tool_id_b").alias("target"))
        .agg(F.count("*").alias("users"))
    )


def rank_tools(
    switches: DataFrame, tools: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Return each tool's inbound and outbound switch counts and its weighted PageRank score.

    Scores sum to 1. Teleportation and dangling nodes both distribute rank uniformly, so the scores
    are proportional to the solution of ``x = 1 + damping * inflow(x)``, which needs no global sum
    until the final normalization.
    """
    switches = materialize(switches)
    outgoing = switches.groupBy(F.col("source").alias("tool_id")).agg(
        F.sum("users").alias("out")
    )
    nodes = with_category_slots(tools).join(outgoing, "tool_id", "left")
    edge = F.struct("slot", (F.col("users") / F.col("out")).alias("share"))
    incoming = (
        switches.join(nodes, F.col("source") == F.col("tool_id"))
        .groupBy(F.col("target").alias("tool_id"))
        .agg(
            F.sum("users").alias("in"),
            F.sort_array(F.collect_list(edge)).alias("links"),
        )
    )
    node = F.struct(
        "tool_id",
        F.zeroifnull("in").alias("switches_in"),
        F.zeroifnull("out").alias("switches_out"),
        F.coalesce("links", F.array()).alias("links"),
    )
    weights = materialize(
        nodes.join(incoming, "tool_id", "left")
        .groupBy("category")
        .agg(F.sort_array(F.collect_list(node)).alias("node"))
        .withColumn("weight", _run_power_iteration(F.col("node.links"), damping))
        .select(F.inline(F.arrays_zip("node", "weight")))
        .select("node.tool_id", "node.switches_in", "node.switches_out", "weight")
    )
    total_weight = weights.agg(F.sum("weight")).first()[0]
    return weights.withColumn("score", F.col("weight") / F.lit(total_weight)).drop(
        "weight"
    )


def _run_power_iteration(edges_by_tool: Column, damping: float) -> Column:
    """Iterate until the error, which decays by ``damping`` per iteration, is below `TOLERANCE`."""

    def compute_inflow(edges: Column, weights: Column) -> Column:
        return F.aggregate(
            edges,
            F.lit(0.0),
            lambda acc, edge: acc + weights[edge["slot"]] * edge["share"],
        )

    def update_weights(weights: Column, _: Column) -> Column:
        return F.transform(
            edges_by_tool, lambda edges: 1 + damping * compute_inflow(edges, weights)
        )

    iterations = F.sequence(F.lit(1), F.lit(math.ceil(math.log(TOLERANCE, damping))))
    initial_weights = F.array_repeat(F.lit(1.0), F.size(edges_by_tool)).cast(
        "array<double>"
    )
    return F.aggregate(iterations, initial_weights, update_weights)
