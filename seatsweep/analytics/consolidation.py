"""Consolidation analyses for a team's overlapping tools.

``seat_states`` is the output of `activity.seat_states`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatsweep.functions.frames import build_catalog_pairs, skew_join_aggregate
from seatsweep.functions.money import total_money
from seatsweep.operators.overlaps import OVERLAP_GROUP, active_with_tools
from seatsweep.schema import MONEY
from seatsweep.scratch import materialize


def overlap_consolidation(
    subscriptions: DataFrame, tools: DataFrame, seat_states: DataFrame
) -> DataFrame:
    """Return each overlap group's subscription to keep, saving and number of users to migrate.

    Keeps the most used subscription, breaking ties by lowest cost. Unlike in the pairwise overlap
    report, each cost is counted once.
    """
    overlapping = _find_overlapping_subscriptions(subscriptions, tools)
    seats = materialize(_get_member_seats(overlapping, seat_states))
    in_use_counts = seats.groupBy("subscription_id").agg(
        F.count_if("in_use").alias("in_use")
    )
    retained = F.min(
        F.struct(-F.zeroifnull("in_use"), "monthly_cost", "subscription_id")
    )
    groups = (
        overlapping.join(in_use_counts, "subscription_id", "left")
        .groupBy(OVERLAP_GROUP)
        .agg(
            F.count("*").alias("subscription_count"),
            total_money("monthly_cost").alias("group_cost"),
            retained["subscription_id"].alias("keep_subscription_id"),
            (F.sum("monthly_cost") - retained["monthly_cost"])
            .cast(MONEY)
            .alias("monthly_saving"),
        )
    )
    is_retained = F.col("subscription_id") == F.col("keep_subscription_id")
    migration_counts = (
        skew_join_aggregate(seats, groups, OVERLAP_GROUP)
        .groupBy(*OVERLAP_GROUP, "user_id")
        .agg((F.bool_or("in_use") & ~F.bool_or(is_retained)).alias("moves"))
        .groupBy(OVERLAP_GROUP)
        .agg(F.count_if("moves").alias("users_to_move"))
    )
    return groups.join(migration_counts, OVERLAP_GROUP, "left").fillna(
        0, ["users_to_move"]
    )


def overlap_shared_users(
    subscriptions: DataFrame, tools: DataFrame, seat_states: DataFrame
) -> DataFrame:
    """For each overlapping pair, count users with seats on both, split by which ones they use.

    Seats are paired per user, so the pairing is unaffected by subscription size.
    """
    overlapping = _find_overlapping_subscriptions(subscriptions, tools)
    pair_key = ["subscription_id_a", "subscription_id_b"]
    uses_a = F.col("in_use_a")
    uses_b = F.col("in_use_b")
    shared_user_counts = (
        build_catalog_pairs(
            _get_member_seats(overlapping, seat_states),
            [*OVERLAP_GROUP, "user_id"],
            "subscription_id",
        )
        .groupBy(pair_key)
        .agg(
            F.count("*").alias("seated_on_both"),
            F.count_if(uses_a & uses_b).alias("using_both"),
            F.count_if(uses_a & ~uses_b).alias("using_only_a"),
            F.count_if(~uses_a & uses_b).alias("using_only_b"),
            F.count_if(~uses_a & ~uses_b).alias("using_neither"),
        )
    )
    return (
        build_catalog_pairs(overlapping, OVERLAP_GROUP, "subscription_id")
        .select(pair_key)
        .join(shared_user_counts, pair_key, "left")
        .fillna(0)
        .withColumnsRenamed(dict(zip(pair_key, ["subscription_a", "subscription_b"])))
    )


def _find_overlapping_subscriptions(
    subscriptions: DataFrame, tools: DataFrame
) -> DataFrame:
    """Return active subscriptions that overlap with another in the same team.

    Window partition size is bounded by the size of the tool catalog.
    """
    return (
        active_with_tools(subscriptions, tools)
        .withColumn("group_size", F.count("*").over(Window.partitionBy(OVERLAP_GROUP)))
        .where(F.col("group_size") > 1)
        .select("subscription_id", *OVERLAP_GROUP, "monthly_cost")
    )


def _get_member_seats(overlapping: DataFrame, seat_states: DataFrame) -> DataFrame:
    return seat_states.join(overlapping, "subscription_id").select(
        *OVERLAP_GROUP, "subscription_id", "user_id", "in_use"
    )
