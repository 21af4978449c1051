"""Test audit reports and status rules against hand-calculated expected values."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from seatsweep.operators import activity, lifecycle, queries, reports
from seatsweep.policy import SNAPSHOT_RULE as RULE
from seatsweep.policy import IdleRule
from tests.builders import AS_OF, sorted_values, values


def changed_ids(subscriptions_df):
    changed_df = subscriptions_df.where(lifecycle.status_changed())
    return [row[0] for row in sorted_values(changed_df, "subscription_id")]


def flag(tables, subscriptions_df):
    utilization_df = activity.seat_utilization(tables.seats, tables.events, RULE)
    base_df = subscriptions_df.select(tables.subscriptions.columns)
    return lifecycle.flag_idle_subscriptions(
        activity.with_waste(base_df, utilization_df)
    )


def test_sample_company_waste(spark, sample):
    report = values(queries.idle_subscriptions(spark, sample.root))
    assert report[:3] == [
        (12, 4, "Graphorn", "12054.00", 6, 6, "12054.00"),
        (4, 2, "Duely", "12150.00", 6, 5, "10125.00"),
        (8, 3, "Posterly", "10432.00", 8, 6, "7824.00"),
    ]
    assert values(queries.total_wasted_spend(spark, sample.root)) == [("66520.00",)]


def test_sample_company_flags(sample):
    flagged_df = flag(sample, sample.subscriptions)
    report_df = reports.flagged_subscriptions(flagged_df, sample.tools)
    assert values(report_df, "subscription_id") == [(13,), (4,), (12,), (8,), (5,)]
    assert values(reports.spend_summary(flagged_df)) == [("158264.00", "53074.00")]


def test_utilization_counts_cutoff_and_future_events_but_ignores_events_without_seats(
    spark, edge
):
    assert sorted_values(queries.seat_utilization(spark, edge.root)) == [
        (1, 4, 2),
        (2, 3, 1),
        (3, 3, 3),
        (4, 1, 1),
        (6, 2, 2),
        (7, 1, 1),
        (8, 2, 0),
    ]


@pytest.mark.parametrize(
    ("rule", "idle_seats"),
    [
        (IdleRule(AS_OF, 61), 1),
        (IdleRule(AS_OF, 59), 3),
        (IdleRule(date(2024, 7, 1)), 3),
    ],
)
def test_idle_rule_determines_cutoff(spark, edge, rule, idle_seats):
    assert sorted_values(queries.seat_utilization(spark, edge.root, rule))[0] == (
        1,
        4,
        idle_seats,
    )


def test_negative_threshold_is_rejected():
    with pytest.raises(ValueError, match="idle_days"):
        IdleRule(AS_OF, -1)


def test_waste_is_priced_by_seats_purchased_for_any_status(spark, edge):
    report_df = queries.idle_subscriptions(spark, edge.root)
    assert values(report_df, "subscription_id estimated_wasted_spend") == [
        (1, "200.00"),
        (6, "160.00"),
        (4, "90.00"),
        (3, "50.01"),
        (2, "33.33"),
        (7, None),
    ]


def test_registered_views_are_queryable_with_sql(spark, edge):
    reports.register_views(edge, RULE)
    counts_df = spark.sql(
        "SELECT count(*), count(last_used_date) FROM vw_seat_last_used"
    )
    idle_df = spark.sql(
        "SELECT subscription_id, seats_with_no_recent_use FROM vw_idle_subscriptions"
    )
    assert values(counts_df) == [(16, 8)]
    assert sorted_values(idle_df) == [(1, 2), (2, 1), (3, 3), (7, 1)]


def test_flagging_requires_half_of_assigned_seats_idle_and_is_idempotent(edge):
    flagged_df = flag(
        edge, edge.subscriptions.withColumn("seats_purchased", F.lit(100))
    )
    assert changed_ids(flagged_df) == [1, 3, 7]
    assert changed_ids(flag(edge, flagged_df)) == []
    assert values(reports.spend_summary(flagged_df)) == [("910.01", "630.01")]


def test_reset_supports_optional_status_filter(edge):
    assert changed_ids(lifecycle.reset_status(edge.subscriptions)) == [4, 6]
    assert changed_ids(lifecycle.reset_status(edge.subscriptions, "UNDER_REVIEW")) == [
        6
    ]


def read_lines(directory):
    part_files = sorted(Path(directory).glob("part-*"))
    return "".join(path.read_text(encoding="utf-8") for path in part_files).splitlines()


def test_export_preserves_line_order_across_part_files(
    spark, sample, many_partitions, tmp_path
):
    lines_df = queries.export_idle_report(
        spark, sample.root, target=str(tmp_path / "idle")
    )
    written_lines = read_lines(tmp_path / "idle")
    assert len(list(tmp_path.glob("idle/part-*"))) > 3
    assert list(enumerate(written_lines, start=1)) == sorted_values(lines_df)
    assert written_lines[1] == (
        "[Sub #4  ] Duely            team=2  cost=₹12150.00 seats=6 idle=5 wasted=₹10125.00/mo"
    )
    assert written_lines[-1] == "--> Estimated total wasted spend: ₹66520.00/mo"


def test_flagged_export_starts_with_summary(spark, edge, many_partitions, tmp_path):
    queries.export_flagged_report(spark, edge.root, target=str(tmp_path / "flagged"))
    assert read_lines(tmp_path / "flagged") == [
        "Total monthly SaaS spend:   ₹910.01",
        "Already flagged for review: ₹80.00",
        "[Sub #6  ] DrawA            team=2  cost=₹80.00",
    ]
