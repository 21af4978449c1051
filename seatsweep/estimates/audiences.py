"""Approximate distinct user counts per tool, using fixed-size mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import build_catalog_pairs

# 2**14 HyperLogLog registers use 8 KB, with a relative error of about 0.8%.
HLL_PRECISION = 14
# 2**13 theta entries use 64 KB. Counts are exact up to that many, with about 1.1% error beyond.
THETA_PRECISION = 13

PERIODS = ("MONTH", "QUARTER", "YEAR")


def monthly_user_sketches(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of users per tool and ``month_start``."""
    month_start = F.trunc("event_date", "month").alias("month_start")
    return (
        events.select("subscription_id", "user_id", month_start)
        .distinct()
        .join(subscriptions, "subscription_id")
        .groupBy("tool_id", "month_start")
        .agg(F.hll_sketch_agg("user_id", HLL_PRECISION).alias("sketch"))
    )


def active_users_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate each tool's active users by month, quarter and year."""
    periods = [
        F.struct(
            F.lit(unit).alias("period"),
            F.trunc("month_start", unit).alias("period_start"),
        )
        for unit in PERIODS
    ]
    return (
        sketches.select("tool_id", "sketch", F.inline(F.array(*periods)))
        .groupBy("tool_id", "period", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_users"))
    )


def tool_audience_overlap(audiences: DataFrame, tools: DataFrame) -> DataFrame:
    """Estimate user union and intersection sizes for each pair of used tools in a category.

    ``audiences`` is `activity.tool_audiences`. The self-join is on per-tool sketches, not users.
    """
    sketches = (
        audiences.groupBy("tool_id")
        .agg(F.theta_sketch_agg("user_id", THETA_PRECISION).alias("sketch"))
        .join(tools.select("tool_id", "category"), "tool_id")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", THETA_PRECISION)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return build_catalog_pairs(sketches, ["category"], "tool_id").select(
        "tool_id_a",
        "tool_id_b",
        "category",
        union_size.alias("either_users"),
        F.least(intersection_size, union_size).alias("shared_users"),
    )
