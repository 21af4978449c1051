"""Property-based tests of audit invariants over arbitrary seats and events."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from seatsweep.analytics.waste import idle_threshold_sweep
from seatsweep.operators import activity
from seatsweep.policy import IdleRule
from tests.builders import AS_OF, days_ago, make_df, sorted_values

SEAT_SCHEMA = "subscription_id bigint, user_id bigint"

ids = st.integers(1, 4)
seat_sets = st.sets(st.tuples(ids, ids), min_size=4)
event_lists = st.lists(
    st.tuples(ids, ids, st.integers(-2, 8).map(days_ago)), min_size=8
)
property_test_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


@property_test_settings
@given(seat_sets, event_lists, st.integers(0, 8))
def test_idle_counts_are_invariant_to_duplicates_partitioning_and_compaction(
    spark, seats, events, idle_days
):
    rule = IdleRule(AS_OF, idle_days)
    active_keys = {event[:2] for event in events if event[2] >= rule.cutoff}
    total = Counter(seat[0] for seat in seats)
    idle = Counter(seat[0] for seat in seats - active_keys)
    expected = sorted((key, total[key], idle[key]) for key in total)

    events_df = make_df(
        spark, f"{SEAT_SCHEMA}, event_date date", events * 2
    ).repartition(3)
    compacted_df = activity.monthly_usage(events_df).withColumnRenamed(
        "last_date", "event_date"
    )
    for usage_df in (events_df, compacted_df):
        utilization_df = activity.seat_utilization(
            make_df(spark, SEAT_SCHEMA, seats), usage_df, rule
        )
        assert sorted_values(utilization_df) == expected


@property_test_settings
@given(seat_sets, event_lists)
def test_idle_counts_never_increase_with_threshold(spark, edge, seats, events):
    events_df = make_df(spark, f"{SEAT_SCHEMA}, event_date date", events)
    seats_df = make_df(spark, SEAT_SCHEMA, seats)
    sweep_df = idle_threshold_sweep(
        edge.subscriptions, seats_df, events_df, AS_OF, thresholds=(0, 3, 6)
    )
    rows = sorted_values(sweep_df, "idle_days idle_seats idle_subscriptions would_flag")
    _, *metrics = zip(*rows)
    assert all(list(counts) == sorted(counts, reverse=True) for counts in metrics)
