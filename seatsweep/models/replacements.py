"""Recommend replacements for tools under review using item-based collaborative filtering.

The model is a co-occurrence matrix of user counts per pair of tools. Its size is bounded by the
catalog, it is computed in one pass, and it makes every recommendation explainable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import mark_matches
from seatsweep.operators.activity import tool_audiences
from seatsweep.policy import UNDER_REVIEW, IdleRule, has_status
from seatsweep.schema import SEAT_KEY
from seatsweep.scratch import materialize
from seatsweep.sources.tables import Tables

# Smooth each tool's user count with this many average users, so rare tools carry little weight.
PRIOR_USERS = 20


def recommend_replacement_tools(tables: Tables, rule: IdleRule) -> DataFrame:
    """Recommend the best same-category alternative for each seat on a subscription under review.

    Tools on which the user has a seat under review are excluded. The recommendation is null if no
    alternative has any users. ``already_uses`` is true if the user has used it since the cutoff.
    """
    flagged = tables.subscriptions.where(has_status(UNDER_REVIEW))
    seats = tables.seats.join(flagged, "subscription_id").select(*SEAT_KEY, "tool_id")
    toolkits = user_toolkits(tables.events, tables.subscriptions)
    best = find_best_alternatives(
        seats.select("user_id", "tool_id"), toolkits, tables.tools
    )
    join_keys = ["recommended_tool_id", "user_id"]
    recent_usage = tool_audiences(
        tables.events_between(rule.cutoff), tables.subscriptions, rule
    )
    best = mark_matches(
        best, recent_usage.toDF(*join_keys).distinct(), join_keys, "already_uses"
    )
    return seats.join(best, ["user_id", "tool_id"], "left").select(
        *seats.columns,
        "recommended_tool_id",
        "recommended_tool_name",
        "score",
        "already_uses",
    )


def user_toolkits(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return each user's ``toolkit``: the set of tools they have ever used."""
    return (
        events.select(SEAT_KEY)
        .distinct()
        .join(subscriptions, "subscription_id")
        .groupBy("user_id")
        .agg(F.collect_set("tool_id").alias("toolkit"))
    )


def find_best_alternatives(
    requests: DataFrame, toolkits: DataFrame, tools: DataFrame
) -> DataFrame:
    """Return the top candidate per ``user_id`` and ``tool_id``, excluding tools the user is losing.

    The score is the share of a tool's users who also use the candidate, averaged over the user's
    toolkit. Users with no history fall back to the candidate's share of all users. All candidates
    in a category are scored as one array, so a request expands to one row per tool in the toolkit.
    """
    toolkits = materialize(toolkits)
    co_usage = materialize(
        toolkits.withColumn("own", F.explode("toolkit"))
        .withColumn("tool_id", F.explode("toolkit"))
        .groupBy("own", "tool_id")
        .agg(F.count("*").alias("both"))
        .join(tools, "tool_id")
    )
    user_counts = co_usage.where(F.col("own") == F.col("tool_id"))
    candidate = F.struct(
        "tool_id", "tool_name", (F.col("both") / toolkits.count()).alias("popularity")
    )
    candidates = F.sort_array(F.collect_list(candidate)).alias("rivals")
    candidates_by_category = user_counts.groupBy("category").agg(candidates)
    tool_weights = user_counts.select(
        "own", (1 / (F.col("both") + PRIOR_USERS)).alias("weight")
    )
    co_usage_shares = (
        co_usage.groupBy("own", "category")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("tool_id", "both"))).alias(
                "both"
            )
        )
        .join(candidates_by_category, "category")
        .join(tool_weights, "own")
        .select(
            "own", "category", F.transform("rivals", _weighted_co_usage).alias("shares")
        )
    )
    tools_to_replace = (
        requests.join(tools, "tool_id")
        .groupBy("user_id", "category")
        .agg(F.collect_set("tool_id").alias("leaving"))
    )
    score_inputs = (
        tools_to_replace.join(toolkits, "user_id")
        .select("user_id", "category", F.explode("toolkit").alias("own"))
        .join(tool_weights, "own")
        .join(materialize(co_usage_shares), ["own", "category"], "left")
        .groupBy("user_id", "category")
        .agg(
            F.collect_list("shares").alias("shares"),
            F.count("*").alias("own_tools"),
            F.avg(PRIOR_USERS * F.col("weight")).alias("prior"),
        )
    )
    return (
        tools_to_replace.join(score_inputs, ["user_id", "category"], "left")
        .join(candidates_by_category, "category")
        .withColumn("best", F.array_min(F.transform("rivals", _candidate_sort_key)))
        .select(
            "user_id",
            F.explode(F.when(F.isnotnull("best"), F.col("leaving"))).alias("tool_id"),
            F.col("best.rival.tool_id").alias("recommended_tool_id"),
            F.col("best.rival.tool_name").alias("recommended_tool_name"),
            (-F.col("best.rank")).alias("score"),
        )
    )


def _weighted_co_usage(rival: Column) -> Column:
    return F.zeroifnull(F.col("both")[rival["tool_id"]]) * F.col("weight")


def _candidate_sort_key(rival: Column, place: Column) -> Column:
    """Return (negated score, candidate) so the best sorts first, or null if it is being replaced."""
    share_sum = F.aggregate(
        "shares", F.lit(0.0), lambda acc, shares: acc + shares[place]
    )
    prior = F.coalesce("prior", F.lit(1.0)) * rival["popularity"]
    # Floating-point sums are order-dependent, so round the score to preserve ties.
    score = F.round(F.zeroifnull(share_sum / F.col("own_tools")) + prior, 9)
    is_eligible = ~F.array_contains("leaving", rival["tool_id"])
    return F.when(is_eligible, F.struct((-score).alias("rank"), rival.alias("rival")))
