"""Partitioned scans must match window functions without sending a skewed group to one task."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seatsweep.definitions import load_sql_definitions
from seatsweep.functions import ordering
from seatsweep.queries import named_queries
from tests.builders import make_df, sorted_values, values
from tests.comparison import assert_matches_sql

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Build a DataFrame skewed toward key 5, with runs of nulls that span whole partitions."""
    rng = Random(0)
    data = [
        (
            rng.choice([5, 5, rng.randrange(12)]),
            step,
            None if 100 < step < 400 else rng.choice([None, -3, 8]),
        )
        for step in rng.sample(range(500), 500)
    ]
    return make_df(spark, "key int, step int, value int", data)


@pytest.mark.parametrize("within", [["key"], []])
def test_scans_match_window_functions(rows, within):
    window = Window.partitionBy(within).orderBy("step")
    amount = F.zeroifnull("value")
    preceding = window.rowsBetween(-500, -1)
    following = window.rowsBetween(1, 500)
    scanned = ordering.sort_within_groups(rows, ["step"], within).scan(
        place=ordering.group_row_number(),
        total=ordering.running_sum(amount),
        before=ordering.previous_value("value"),
        after=ordering.next_value("value"),
    )
    expected = rows.select(
        "*",
        F.row_number().over(window),
        F.sum(amount).over(window),
        F.last("value", ignorenulls=True).over(preceding),
        F.first("value", ignorenulls=True).over(following),
    )
    assert scanned.slices == 7
    assert sorted_values(scanned.rows) == sorted_values(expected)


def test_skewed_group_is_split_across_partitions(rows):
    scanned = (
        ordering.sort_within_groups(rows, ["step"], ["key"])
        .scan(place=ordering.group_row_number())
        .rows
    )
    partition_sizes = scanned.groupBy(F.spark_partition_id()).agg(F.count("place"))
    assert max(size for _, size in values(partition_sizes)) < 500 / 5


def test_row_numbers_are_consecutive_regardless_of_partitioning(rows):
    numbered = ordering.with_row_number(
        rows.repartition(3), "id", [F.desc("step")], start=2**40
    )
    assert values(numbered, "id step") == [(2**40 + n, 499 - n) for n in range(500)]


def test_with_row_number_handles_empty_input(rows):
    assert ordering.with_row_number(rows.where("step < 0"), "id", ["step"]).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "apply_seat_changes",
        "onboard_teams",
        "reassign_idle_seats",
        "seat_price_benchmark",
        "subscription_history",
        "team_chargeback",
        "waste_concentration",
    ],
)
def test_scan_queries_match_sql_across_partitions(spark, messy, name):
    result = named_queries()[name](spark, messy.root)
    assert_matches_sql(result.toArrow(), load_sql_definitions()[name], messy.root)
