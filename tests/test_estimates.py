"""Test sketch-based and sample-based estimates against exact results."""

import math

import pytest
from pyspark.sql import functions as F

from seatsweep.estimates import audiences, queries
from seatsweep.estimates.sampling import sampled_waste_estimate
from seatsweep.operators.activity import subscription_waste
from seatsweep.policy import SNAPSHOT_RULE as RULE
from seatsweep.sources.store import Replace, working_copy
from tests.builders import make_df, values
from tests.comparison import connect


@pytest.mark.parametrize("company", ["large", "messy"])
def test_approx_active_users_is_within_tolerance_for_every_period(
    spark, request, company
):
    tables = request.getfixturevalue(company)
    with connect(tables.root) as connection:
        exact = connection.sql(
            """SELECT tool_id, period, date_trunc(period, event_date)::DATE, count(DISTINCT user_id)
               FROM usage_events JOIN subscriptions USING (subscription_id),
                    (SELECT unnest(['MONTH', 'QUARTER', 'YEAR']) AS period)
               GROUP BY ALL"""
        ).fetchall()
    estimated = {
        row[:3]: row[3]
        for row in values(queries.approx_active_users(spark, tables.root))
    }
    assert estimated == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )


def test_audience_overlap_is_within_tolerance_beyond_sketch_size(spark):
    user_id_ranges = {
        1: range(200_000),
        2: range(150_000, 300_000),
        3: range(-2, 1),
        4: range(9),
    }
    users_df = make_df(spark, "tool_id bigint, user_id bigint", [])
    for tool_id, id_range in user_id_ranges.items():
        users_df = users_df.union(
            spark.range(id_range.start, id_range.stop).select(F.lit(tool_id), "id")
        )
    categories = [(1, "chat"), (2, "chat"), (3, "chat"), (4, "Chat"), (5, "chat")]
    tools_df = make_df(spark, "tool_id bigint, category string", categories)

    pairs = values(audiences.tool_audience_overlap(users_df.union(users_df), tools_df))
    assert sorted(pair[:2] for pair in pairs) == [(1, 2), (1, 3), (2, 3)]
    for a, b, _, estimated_union, estimated_overlap in pairs:
        union = len({*user_id_ranges[a], *user_id_ranges[b]})
        overlap = len(set(user_id_ranges[a]) & set(user_id_ranges[b]))
        assert estimated_union == pytest.approx(union, rel=0.05)
        assert abs(estimated_overlap - overlap) <= 0.05 * math.sqrt(overlap * union) + 1


def test_full_sample_estimate_is_exact(edge):
    (estimate,) = values(sampled_waste_estimate(edge, RULE, share=1))
    assert estimate == (15, 15, pytest.approx(200 + 100 / 3 + 50.005 + 90 + 160), 0)


def test_sampling_is_deterministic_and_reports_accurate_standard_error(large):
    waste_pdf = subscription_waste(large, RULE).where("seats_purchased <> 0").toPandas()
    seat_price = waste_pdf.monthly_cost.astype(float) / waste_pdf.seats_purchased
    true_std_error = math.sqrt(9 * (waste_pdf.idle_seats * seat_price**2).sum())

    (estimate,) = values(sampled_waste_estimate(large, RULE))
    seat_count, sample_size, estimated_waste, reported_std_error = estimate
    assert seat_count == waste_pdf.total_seats.sum()
    assert abs(sample_size - seat_count / 10) < 1.2 * math.sqrt(seat_count)
    assert (
        abs(estimated_waste - (waste_pdf.idle_seats * seat_price).sum())
        < 4 * true_std_error
    )
    assert reported_std_error == pytest.approx(true_std_error, rel=0.25)

    repartitioned_store = working_copy(large)
    repartitioned_store.commit(
        {"subscription_seats": Replace(large.seats.repartition(5))}
    )
    assert values(sampled_waste_estimate(repartitioned_store, RULE)) == [
        pytest.approx(estimate)
    ]
