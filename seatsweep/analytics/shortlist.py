"""Greedy set cover to shortlist standard tools that cover most users in each category.

Selecting one tool per pass over the users would take as many passes as the longest shortlist has
tools. Instead, each pass evaluates a full candidate order. It groups each tool's users by the first
tool in that order to cover them, giving every tool's exact marginal gain after every prefix. This
confirms the order up to its first error and corrects that position, so it converges in a few
passes. Each category's order is refined from these counts alone, at most one per pair of tools.
"""

from __future__ import annotations

import sys
from collections import Counter
from fractions import Fraction

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatsweep.functions.frames import union_by_name
from seatsweep.operators.overlaps import with_category_slots
from seatsweep.scratch import materialize

COVERAGE = Fraction(4, 5)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def standard_tool_shortlist(
    tool_users: DataFrame, tools: DataFrame, coverage: Fraction = COVERAGE
) -> DataFrame:
    """Select tools per category by most newly covered users until ``coverage`` is reached.

    ``tool_users`` is the output of `activity.tool_audiences`. Ties are broken by lowest tool id.
    """
    catalog = with_category_slots(tools)
    tool_sets = materialize(
        tool_users.join(catalog, "tool_id")
        .groupBy("category", "user_id")
        .agg(F.sort_array(F.collect_set("slot")).alias("slots"))
        .groupBy("category", "slots")
        .agg(F.count("*").alias("users"))
    )
    category_window = Window.partitionBy("category")
    covered_before = F.col("covered_users") - F.col("new_users")
    return (
        _with_first_covering_slot(
            tool_sets, _compute_greedy_orders(tool_sets, catalog, coverage)
        )
        .groupBy("category", "pick_no", F.col("first_slot").alias("slot"))
        .agg(F.sum("users").alias("new_users"))
        .withColumn(
            "covered_users", F.sum("new_users").over(category_window.orderBy("pick_no"))
        )
        .withColumn("category_users", F.sum("new_users").over(category_window))
        .where(
            covered_before * coverage.denominator
            < F.col("category_users") * coverage.numerator
        )
        .join(catalog, ["category", "slot"])
        .select(
            "category",
            "pick_no",
            "tool_id",
            "new_users",
            "covered_users",
            "category_users",
        )
    )


def _compute_greedy_orders(
    tool_sets: DataFrame, catalog: DataFrame, coverage: Fraction
) -> DataFrame:
    """Compute each category's greedy slot ``order``. Each pass skips converged categories."""
    is_final = F.col("is_final")
    orders = catalog.groupBy("category").agg(
        F.sequence(F.lit(0), F.max("slot")).alias("order"),
        F.lit(False).alias("is_final"),
    )
    while True:
        refined_orders = (
            _with_first_covering_slot(tool_sets, orders.where(~is_final))
            .withColumn("slot", F.explode("slots"))
            .groupBy("category", "pick_no", "first_slot", "slot")
            .agg(F.sum("users").alias("users"))
            .groupBy("category")
            .applyInPandas(
                lambda counts: _refine_greedy_order(counts, coverage),
                "category string, order array<int>, is_final boolean",
            )
        )
        orders = materialize(union_by_name([orders.where(is_final), refined_orders]))
        if orders.where(~is_final).isEmpty():
            return orders


def _with_first_covering_slot(tool_sets: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each tool set's ``first_slot`` in its category's order, and that slot's ``pick_no``."""
    positions = F.transform(
        "slots", lambda slot: F.array_position("order", slot).cast("int")
    )
    return (
        tool_sets.join(orders, "category")
        .withColumn("pick_no", F.array_min(positions))
        .withColumn("first_slot", F.element_at("order", F.col("pick_no")))
    )


def _refine_greedy_order(counts: pd.DataFrame, coverage: Fraction) -> pd.DataFrame:
    """Return the greedy order implied by one pass, and whether it is exact up to ``coverage``."""
    candidate_order = counts.sort_values("pick_no").first_slot.unique().tolist()
    shared_user_counts = Counter(
        counts.set_index(["first_slot", "slot"]).users.to_dict()
    )
    marginal_gains = counts.groupby("slot").users.sum().to_dict()
    remaining_to_cover = coverage * sum(
        shared_user_counts[slot, slot] for slot in marginal_gains
    )
    order, is_final = [], True
    while marginal_gains:
        if remaining_to_cover > 0 and set(order) != set(candidate_order[: len(order)]):
            is_final = False
        best_slot = min(marginal_gains, key=lambda slot: (-marginal_gains[slot], slot))
        order.append(best_slot)
        remaining_to_cover -= marginal_gains.pop(best_slot)
        for slot in marginal_gains:
            marginal_gains[slot] -= shared_user_counts[best_slot, slot]
    category = counts.category.iloc[0]
    return pd.DataFrame([{"category": category, "order": order, "is_final": is_final}])
