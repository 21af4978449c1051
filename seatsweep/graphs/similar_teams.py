"""Find teams with similar stacks (sets of active tools) using a set similarity join.

Comparing all teams that share a tool does not scale, because some tools appear in every stack.
Instead, this module uses prefix filtering. Each distinct stack is sorted by ascending tool
frequency. Similar stacks can differ by only a bounded number of tools, so their first few shared
tools must fall within a short prefix of both. Each combination of prefix tools forms a signature,
and only stacks that share a signature (several of their rarest tools) are compared. The filter
produces no false negatives.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import salted_block_join, union_by_name
from seatsweep.policy import ACTIVE, has_status
from seatsweep.scratch import materialize

MIN_TOOLS = 5
MIN_SIMILARITY = Fraction(3, 5)
TEAMS_PER_SALT = 200

# Maximum tools per signature. Large stacks use fewer to keep their signature count within budget.
_MAX_SIGNATURE_WIDTH = 4
_SIGNATURE_BUDGET = 2000


def similar_teams(
    subscriptions: DataFrame,
    min_similarity: Fraction = MIN_SIMILARITY,
    min_tools: int = MIN_TOOLS,
) -> DataFrame:
    """Return team pairs that meet the Jaccard threshold and have at least ``min_tools`` each."""
    team_tools = subscriptions.where(has_status(ACTIVE)).select("team_id", "tool_id")
    tool_counts = materialize(team_tools.groupBy("tool_id").count())
    tools_by_frequency = F.sort_array(F.collect_list(F.struct("count", "tool_id")))[
        "tool_id"
    ]
    teams = materialize(
        team_tools.join(tool_counts, "tool_id")
        .groupBy("team_id")
        .agg(tools_by_frequency.alias("tools"))
        .where(F.size("tools") >= min_tools)
    )
    stacks = materialize(teams.groupBy("tools").count())

    overlap = F.size(F.array_intersect("tools_a", "tools_b"))
    union_size = F.size("tools_a") + F.size("tools_b") - overlap
    similar_pairs = (
        _candidates(stacks, min_similarity, min_tools)
        .where(
            overlap
            >= _min_overlap(min_similarity, F.size("tools_a"), F.size("tools_b"))
        )
        .distinct()
    )
    identical_pairs = (
        stacks.where(F.col("count") > 1)
        .select("tools", "tools")
        .toDF(*similar_pairs.columns)
    )
    stack_pairs = union_by_name([similar_pairs, identical_pairs]).withColumns(
        {"shared_tools": overlap.cast("bigint"), "similarity": overlap / union_size}
    )
    return _expand_to_team_pairs(stack_pairs, teams, stacks)


def _expand_to_team_pairs(
    stack_pairs: DataFrame, teams: DataFrame, stacks: DataFrame
) -> DataFrame:
    """Expand stack pairs into team pairs using a salted join.

    A stack shared by many teams has a small input size but a large join fan-out, so Spark would
    not split it as skewed. The other side is therefore salted, and the stack's teams are
    replicated for each salt.
    """
    team_a, team_b = F.col("team_a"), F.col("team_b")
    salt_counts = stacks.select("tools", F.ceil(F.col("count") / TEAMS_PER_SALT)).toDF(
        "tools_b", "salts"
    )
    teams_b = (
        teams.toDF("team_b", "tools_b")
        .join(salt_counts, "tools_b")
        .select(
            "team_b", "tools_b", F.explode(F.sequence(F.lit(1), "salts")).alias("salt")
        )
    )
    num_partitions = int(teams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        stack_pairs.join(salt_counts, "tools_b")
        .join(teams.toDF("team_a", "tools_a"), "tools_a")
        .withColumn("salt", F.pmod(F.xxhash64(team_a), "salts") + 1)
        .repartition(num_partitions, "tools_b", "salt")
        .join(teams_b.hint("merge"), ["tools_b", "salt"])
        .where((F.col("similarity") < 1) | (team_a < team_b))
        .select(
            F.least(team_a, team_b).alias("team_a"),
            F.greatest(team_a, team_b).alias("team_b"),
            "shared_tools",
            "similarity",
        )
    )


def _candidates(stacks: DataFrame, threshold: Fraction, min_tools: int) -> DataFrame:
    """Return stack pairs that share a signature, with ``tools_b`` no larger than ``tools_a``.

    The larger stack determines the signature width, so the smaller side generates signatures for
    every width that a matching stack could use.
    """
    size = F.size("tools")
    min_match_size = F.greatest(_ceil_fraction(threshold, size), F.lit(min_tools))
    max_match_size = F.floor(size * threshold.denominator / threshold.numerator)
    max_width = min(
        _MAX_SIGNATURE_WIDTH, math.ceil(2 * min_tools * threshold / (1 + threshold))
    )

    def build_signatures(
        tools_alias: str, widths: Column, match_size: Column
    ) -> DataFrame:
        max_unshared = size - _min_overlap(threshold, size, match_size)
        df = stacks.select(
            "tools", max_unshared.alias("unshared"), widths.alias("width")
        )
        return _with_signatures(df, max_width).select(
            "signature", F.col("tools").alias(tools_alias)
        )

    stack_width, min_width = (
        _signature_width(n, threshold, max_width) for n in (size, max_match_size)
    )
    larger = build_signatures("tools_a", stack_width, min_match_size)
    smaller = build_signatures(
        "tools_b", F.explode(F.sequence(min_width, stack_width)), size
    )
    size_a = F.size("tools_a")
    size_b = F.size("tools_b")
    return (
        salted_block_join(larger, smaller, "signature")
        .where(
            (size_b < size_a)
            | ((size_b == size_a) & (F.col("tools_b") < F.col("tools_a")))
        )
        .where(size_b >= _ceil_fraction(threshold, size_a))
        .drop("signature")
    )


def _with_signatures(stacks: DataFrame, max_width: int) -> DataFrame:
    """Emit one row per combination of ``width`` tools from the first ``width + unshared``."""
    df = stacks.withColumns(
        {"at": F.lit(-1), "signature": F.col("width").cast("bigint")}
    )
    for num_selected in range(max_width):
        next_indices = F.sequence(F.col("at") + 1, F.col("unshared") + num_selected)
        indices = F.when(F.col("width") > num_selected, next_indices).otherwise(
            F.array("at")
        )
        df = df.withColumn("at", F.explode(indices)).withColumn(
            "signature", F.xxhash64("signature", F.col("tools")[F.col("at")])
        )
    return df


def _signature_width(size: Column, threshold: Fraction, max_width: int) -> Column:
    """Return the largest width that keeps a stack of this size within the signature budget."""

    def find_max_stack_size(width: int) -> int:
        def is_within_budget(num_tools: int) -> bool:
            max_unshared = num_tools - math.ceil(threshold * num_tools)
            return math.comb(max_unshared + width, width) <= _SIGNATURE_BUDGET

        return max(takewhile(is_within_budget, range(_SIGNATURE_BUDGET)))

    increments = (
        (size <= find_max_stack_size(width)).cast("int")
        for width in range(2, max_width + 1)
    )
    return sum(increments, F.lit(1))


def _min_overlap(threshold: Fraction, size: Column, other_size: Column) -> Column:
    """Return the minimum overlap two stacks of these sizes need to meet the Jaccard threshold."""
    return _ceil_fraction(threshold / (1 + threshold), size + other_size)


def _ceil_fraction(fraction: Fraction, count: Column) -> Column:
    """Return ``ceil(fraction * count)`` as an integer."""
    return F.ceil(count * fraction.numerator / fraction.denominator).cast("int")
