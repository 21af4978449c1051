"""Join, union and conditional expression helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.scratch import materialize

ROWS_PER_BLOCK = 100


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if there is none."""
    return F.coalesce(*(F.when(cond, label) for label, cond in conditions.items()))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in conditions.items()))
    )


def bit_mask(position: Column) -> Column:
    """Aggregate integers from 0 to 63 into a 64-bit mask, setting one bit per distinct value."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
    return F.zeroifnull(F.bit_or(bit))


def mark_matches(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking matches in ``other``, which must be unique by ``keys``."""
    match_flags = other.select(*keys, F.lit(True).alias(flag_col))
    return df.join(match_flags, list(keys), "left").select(
        *df.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def anti_join_stored(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose join key is missing from the much larger ``stored``.

    A plain anti-join has to shuffle all of ``stored``. Semi-joining it to the batch's keys first
    lets Spark broadcast those keys, when they are small enough, and only scan the large side.
    """
    existing_keys = stored.select(*keys).join(
        batch.select(*keys), list(keys), "left_semi"
    )
    return batch.join(existing_keys, list(keys), "left_anti").select(*batch.columns)


def skew_join_aggregate(
    df: DataFrame, aggregated: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a DataFrame already grouped or joined on ``keys``.

    Adaptive query execution splits skewed partitions only when both sides come directly from a
    shuffle. ``aggregated`` is already partitioned by the join key, so a rebalance forces one.
    """
    return df.join(aggregated.hint("rebalance"), keys, how)


def skew_semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left semi-join ``df`` to ``other``, handling join keys that are skewed on both sides."""
    distinct_keys = other.select(*keys).distinct()
    return skew_join_aggregate(df, distinct_keys, list(keys), "left_semi").select(
        *df.columns
    )


def salted_block_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join with salting to spread many-to-many hot keys across tasks.

    Such keys have small input but quadratic output, so Spark would not treat them as skewed. Left
    rows are salted by hash, and right rows are replicated for each salt value.
    """
    hot_keys = materialize(
        left.groupBy(key)
        .agg(F.ceil(F.count("*") / ROWS_PER_BLOCK).alias("_blocks"))
        .where(F.col("_blocks") > 1)
    )
    num_salts = F.coalesce("_blocks", F.lit(1))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(hot_keys, key, "left").select(
            *df.columns, salt.alias("_block")
        )
        return salted.repartition(num_partitions, key, "_block")

    salted_left = salt_and_repartition(
        left, F.pmod(F.xxhash64(*left.columns), num_salts) + 1
    )
    replicated_right = salt_and_repartition(
        right, F.explode(F.sequence(F.lit(1), num_salts))
    )
    # Force a sort-merge join, as a broadcast join would keep the other side's partitioning.
    return salted_left.join(replicated_right.hint("merge"), [key, "_block"]).drop(
        "_block"
    )


def build_catalog_pairs(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Self-join each group into unordered pairs, with columns suffixed ``_a`` and ``_b``.

    The ``_a`` side has the smaller ``order_col``. Use only for groups with at most one row per
    tool, so the catalog bounds their size regardless of the number of teams, seats and events.
    """

    def add_suffix(suffix: str) -> DataFrame:
        return df.toDF(
            *(col if col in group_cols else col + suffix for col in df.columns)
        )

    is_ordered = F.col(f"{order_col}_a") < F.col(f"{order_col}_b")
    return add_suffix("_a").join(add_suffix("_b"), list(group_cols)).where(is_ordered)
