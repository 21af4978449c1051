"""Check named queries against hand-computed results for boundary conditions and tie-breaking."""

from datetime import date

import pytest

from seatsweep.queries import named_queries
from tests.builders import records, sorted_values, utc

QUERIES = named_queries()
day = date.fromisoformat

# In the edge-case dataset, waste for subscriptions 1 to 8 is 200.00, 33.33, 50.01, 90.00, zero,
# 160.00, unknown and zero. Team 1 owns five of the subscriptions and team 2 owns three.
EDGE_CASE_RESULTS = {
    "team_scorecard": [
        (1, "team_name-1", 4, 5, "750.01", "0.00", 11, 7, "373.34", 3),
        (2, "team_name-2", 2, 3, "160.00", "80.00", 5, 3, "160.00", 0),
    ],
    "top_waste_per_team": [
        (1, 1, 1, "PlanA", "200.00"),
        (1, 2, 4, "DrawA", "90.00"),
        (1, 3, 3, "PlanC", "50.01"),
        (2, 1, 6, "DrawA", "160.00"),
    ],
    "seat_rightsizing": [
        (1, 4, 4, 2, 0, 0, 2, "200.00"),
        (2, 3, 3, 2, 0, 0, 1, "33.33"),
        (3, 6, 3, 0, 3, 0, 6, "100.01"),
        (5, 2, 0, 0, 2, 0, 2, "60.00"),
        (6, 1, 2, 0, 0, 1, 1, "80.00"),
        (8, 2, 2, 2, 0, 0, 0, "0.00"),
    ],
    "review_queue": [
        (1, "team_name-1", "PlanA", True, 4, 2, day("2024-06-29"), "200.00", 1),
        (3, "team_name-1", "PlanC", True, 3, 3, None, "50.01", 1),
        (6, "team_name-2", "DrawA", False, 2, 2, day("2024-02-01"), "160.00", 0),
        (7, "team_name-2", "DrawB", True, 1, 1, None, None, 0),
    ],
    "audit_exceptions": [
        (5, "ACTIVE_WITHOUT_SEATS", 1, "60.00"),
        (6, "IDLE_ABOVE_PURCHASED", 2, "80.00"),
        (7, "IDLE_ABOVE_PURCHASED", 2, "50.00"),
        (7, "NOTHING_PURCHASED", 2, "50.00"),
    ],
    "usage_without_seat": [(2, 4, 1, day("2024-06-20"), day("2024-06-20"), True, True)],
    # User 3 was last active the day before the cutoff; usage without a seat keeps user 4 active.
    "dormant_users": [(3, 1, "email-3", 3, day("2024-04-30"), "150.00")],
    "reassign_idle_seats": [(2, 3, 4, 1)],
    # Subscriptions 1 and 2 tie on active seats, so the cheaper one is retained.
    "overlap_consolidation": [(1, "pm", 3, "600.01", 2, "500.01", 0)],
    "overlap_shared_users": [
        (1, 2, 3, 2, 0, 0, 1),
        (1, 3, 3, 0, 2, 0, 1),
        (2, 3, 3, 0, 2, 0, 1),
    ],
}


@pytest.mark.parametrize("name", EDGE_CASE_RESULTS)
def test_query_matches_expected_edge_case_results(spark, edge, name):
    assert sorted_values(QUERIES[name](spark, edge.root)) == EDGE_CASE_RESULTS[name]


@pytest.fixture
def run(spark, make_tables):
    """Return a function that runs a named query on only the given tables and sorts the result."""
    return lambda name, **tables: sorted_values(
        QUERIES[name](spark, make_tables(**tables).root)
    )


def seats(*rows):
    return records("subscription_id user_id", *rows)


def dated_seats(*rows):
    return records("subscription_id user_id assigned_at", *rows)


def events(*rows):
    return records("subscription_id user_id event_date", *rows)


def test_reflag_clears_subscriptions_under_half_idle_or_without_seats(run):
    statuses = ["UNDER_REVIEW", "UNDER_REVIEW", "UNDER_REVIEW", "ACTIVE", "active"]
    assert run(
        "reset_and_reflag",
        tools=[{}] * 5,
        subscriptions=[{"status": status} for status in statuses],
        subscription_seats=seats(
            (1, 1), (1, 2), (1, 3), (3, 1), (3, 2), (4, 1), (5, 1)
        ),
        usage_events=events(
            (1, 1, "2024-05-01"),
            (1, 2, "2024-05-01"),
            (3, 1, "2024-05-01"),
            (4, 1, "2024-04-30"),
        ),
    ) == [
        (1, 3, 1, "ACTIVE", "CLEARED"),
        (2, 0, 0, "ACTIVE", "CLEARED"),
        (3, 2, 1, "UNDER_REVIEW", "KEPT"),
        (4, 1, 1, "UNDER_REVIEW", "NEW"),
    ]


def test_provisioning_rounds_half_cents_away_from_zero(run):
    subscription_rows = [
        (1, "0.05", 2),
        (1, "-0.05", 2),
        (1, "9.00", 0),
        (2, "9.00", 1),
    ]
    assert run(
        "provision_seats",
        users=[{"team_id": 1}],
        subscriptions=records(
            "team_id monthly_cost seats_purchased", *subscription_rows
        ),
    ) == [
        (n, 1, day("2023-12-30"), 1, cost)
        for n, cost in [(1, "0.03"), (2, "-0.03"), (3, None)]
    ]


def test_baseline_tool_is_matched_case_sensitively_and_not_duplicated(run):
    assert run(
        "add_baseline_tools",
        teams=[{}] * 3,
        tools=records("tool_name", ("Ombrivex Chat",), ("ombrivex chat",)),
        subscriptions=records(
            "team_id tool_id status", (1, 1, "CANCELLED"), (2, 2, "ACTIVE")
        ),
    ) == [(1, 1, False), (2, 1, True), (2, 2, False), (3, 1, True)]


def test_emails_collide_when_team_names_differ_only_in_case_or_spaces(run):
    roster = [("É x", 0), ("É x", 0), ("éX", 0), ("éX", 10), (None, 1), ("éX", None)]
    assert run(
        "derive_user_identities", team_roster=records("team_name member_no", *roster)
    ) == [
        ("É x", 0, "Éx_user0", "éx_user0@company.example", True),
        ("éX", 0, "éX_user0", "éx_user0@company.example", True),
        ("éX", 10, "éX_user10", "éx_user10@company.example", False),
    ]


def test_history_keeps_zero_duration_versions_and_skips_noop_changes(run):
    changelog = [
        (2, "7.00", "2024-07-02"),
        (1, "5.00", "2024-07-02"),
        (3, "7.00", "2024-07-03"),
    ]
    changes = records("change_id monthly_cost changed_at", *changelog, changelog[1])
    changed_at = utc("2024-07-02")
    assert run(
        "subscription_history",
        subscriptions=[{}],
        subscription_changes=[
            {**change, "team_id": 1, "tool_id": 1} for change in changes
        ],
    ) == [
        (1, 1, "100.00", 1, "ACTIVE", None, changed_at),
        (1, 2, "5.00", 1, "ACTIVE", changed_at, changed_at),
        (1, 3, "7.00", 1, "ACTIVE", changed_at, None),
    ]


def test_shortlist_counts_only_new_users_and_stops_at_exactly_80_percent_coverage(run):
    tool_users = {1: [1, 2, 3], 2: [1, 2, 3], 3: [4], 4: [5]}
    usage = [
        (tool, user, "2024-05-01")
        for tool, users in tool_users.items()
        for user in users
    ]
    assert run(
        "standard_tool_shortlist",
        tools=[{"category": "chat"}] * 4,
        subscriptions=[{}] * 4,
        usage_events=events(*usage, (4, 6, "2024-04-30")),
    ) == [("chat", 1, 1, 3, 3, 5), ("chat", 2, 3, 1, 4, 5)]


def test_chargeback_allocates_leftover_cents_by_largest_remainder_then_lowest_team_id(
    run,
):
    assert run(
        "team_chargeback",
        users=records("team_id", (1,), (2,), (3,), (3,)),
        subscriptions=records("monthly_cost", ("1.00",), ("-1.00",), ("5.00",)),
        subscription_seats=seats((1, 1), (1, 2), (1, 3), (2, 1), (2, 3), (2, 4)),
    ) == [
        (1, 1, 1, 1, "0.34"),
        (1, 2, 1, 1, "0.33"),
        (1, 3, 1, 1, "0.33"),
        (2, 1, 1, 1, "-0.33"),
        (2, 3, 1, 2, "-0.67"),
        (3, 1, 1, 0, "5.00"),
    ]


def test_backfill_treats_seat_as_active_on_event_date_and_next_60_days(run):
    assert run(
        "backfill_nightly_flags",
        subscription_seats=dated_seats((1, 1, "2024-01-01"), (2, 1, "2024-06-30")),
        usage_events=events((1, 1, "2024-04-03"), (2, 1, "2024-07-01")),
    ) == [
        (1, day("2024-04-01"), day("2024-06-30"), 91 - 61),
        (2, day("2024-06-30"), day("2024-06-30"), 1),
    ]


def test_waste_trend_counts_seat_from_end_of_assignment_month(run):
    assert run(
        "monthly_waste_trend",
        tools=[{"category": "chat"}],
        subscriptions=[{"seats_purchased": 3}],
        subscription_seats=dated_seats((1, 1, "2024-04-30")),
        usage_events=events((1, 1, "2024-02-29"), (1, 1, "2024-05-01")),
    ) == [
        (day("2024-04-30"), "chat", 1, 1, "33.33"),
        (day("2024-05-31"), "chat", 1, 0, "0.00"),
        (day("2024-06-30"), "chat", 1, 0, "0.00"),
    ]


def test_rolling_active_user_windows_span_7_and_61_days(run):
    rows = run(
        "rolling_active_users",
        subscriptions=records("team_id tool_id", (1, 1), (2, 1)),
        usage_events=events((1, 1, "2024-03-01"), (2, 1, "2024-03-01")),
    )
    assert (rows[0][1], rows[-1][1]) == (day("2024-03-01"), day("2024-04-30"))
    assert [row[2:] for row in rows] == [(1, 1, 1)] + [(0, 1, 1)] * 6 + [(0, 0, 1)] * 54


def test_usage_on_the_day_an_idle_period_would_start_prevents_it(run):
    event_dates = ["2024-03-28", "2024-04-28", "2024-05-30", "2024-07-05"]
    assert run(
        "idle_return_rates",
        subscriptions=[{}],
        subscription_seats=seats((1, 1)),
        usage_events=events(*((1, 1, event_date) for event_date in event_dates)),
    ) == [(1, 30, 2, 1, 0.5)]


def test_cohort_retention_ignores_usage_before_assignment(run):
    assert run(
        "seat_cohort_retention",
        subscription_seats=dated_seats((1, 1, "2024-05-10"), (1, 2, "2024-05-31")),
        usage_events=events((1, 1, "2024-05-09"), (1, 2, "2024-05-31")),
    ) == [(day("2024-05-01"), 0, 2, 1, 0.5), (day("2024-05-01"), 1, 2, 0, 0.0)]


def test_rollup_distinguishes_null_vendor_from_empty_string(run):
    assert run(
        "spend_rollup",
        tools=records("category vendor", ("chat", None), ("chat", "")),
        subscriptions=[{}, {"monthly_cost": "1.00"}],
        subscription_seats=seats((2, 1)),
    ) == [
        ("CATEGORY", "chat", None, 2, 1, "101.00", 1, "1.00"),
        ("CATEGORY_VENDOR", "chat", None, 1, 1, "100.00", 0, "0.00"),
        ("CATEGORY_VENDOR", "chat", "", 1, 1, "1.00", 1, "1.00"),
        ("TOTAL", None, None, 2, 1, "101.00", 1, "1.00"),
        ("VENDOR", None, None, 1, 1, "100.00", 0, "0.00"),
        ("VENDOR", None, "", 1, 1, "1.00", 1, "1.00"),
    ]


def test_price_benchmark_uses_lower_median_for_even_count(run):
    costs = ["10.00", "10.00", "30.00", "80.00", "0.00"]
    subscriptions = [
        {"tool_id": 1, "monthly_cost": cost, "seats_purchased": 2} for cost in costs
    ]
    assert run("seat_price_benchmark", subscriptions=subscriptions) == [
        (1, 1, "5.00", 4, "5.00", "0.00"),
        (2, 1, "5.00", 4, "5.00", "0.00"),
        (3, 1, "15.00", 4, "5.00", "20.00"),
        (4, 1, "40.00", 4, "5.00", "70.00"),
    ]


def test_waste_ranking_breaks_ties_by_id_and_excludes_credits(run):
    assert run(
        "waste_concentration",
        subscriptions=records(
            "monthly_cost", ("1.00",), ("2.00",), ("1.00",), ("-9.00",)
        ),
        subscription_seats=seats((1, 1), (2, 1), (3, 1), (4, 1)),
    ) == [
        (1, "1.00", 2, "3.00", 0.75),
        (2, "2.00", 1, "2.00", 0.5),
        (3, "1.00", 3, "4.00", 1.0),
    ]


def test_only_valid_pings_on_or_before_as_of_date_reactivate_a_seat(run):
    assert run(
        "late_usage_impact",
        subscriptions=[{}] * 3,
        subscription_seats=seats((1, 1), (2, 1), (2, 2), (3, 1)),
        usage_feed=events(
            (1, 1, "2024-06-30"),
            (2, 1, "2024-05-01"),
            (2, 2, "2024-07-01"),
            (3, 1, "2024-6-1"),
        ),
    ) == [(1, 1, 1, 0, True), (2, 2, 2, 1, False)]


def test_renewal_notice_window_is_inclusive_and_excludes_initial_start_date(run):
    starts = ["2023-06-29", "2021-06-30", "2023-07-30", "2023-07-31", "2024-07-01"]
    rows = run(
        "renewals_due",
        tools=[{}] * 5,
        subscriptions=[{"start_date": d} for d in starts],
    )
    assert [(row[0], *row[4:6]) for row in rows] == [
        (2, day("2024-06-30"), 0),
        (3, day("2024-07-30"), 30),
    ]


def test_redundant_seats_prefers_to_keep_recently_used_then_cheaper_seat(run):
    rows = [
        (1, 1, "9.00", "ACTIVE"),
        (2, 1, "4.00", "ACTIVE"),
        (3, 1, "1.00", "CANCELLED"),
    ]
    assert run(
        "redundant_seats",
        subscriptions=records("team_id tool_id monthly_cost status", *rows),
        subscription_seats=seats((1, 1), (2, 1), (1, 2), (2, 2), (2, 3), (3, 3)),
        usage_events=events((1, 1, "2024-05-01"), (1, 2, "2024-04-30")),
    ) == [(1, 1, 2, False, "4.00", 1), (2, 1, 1, False, "9.00", 2)]


def test_seat_assigned_on_cutoff_date_is_not_new(run):
    assert run(
        "premature_flags",
        subscriptions=[{}] * 2,
        subscription_seats=dated_seats((1, 1, "2024-05-01"), (2, 1, "2024-05-02")),
    ) == [(2, 1, 1, 1, 1, "100.00")]


def test_price_curves_fit_square_root_pricing_and_are_flat_for_equal_seat_counts(run):
    prices = [
        (1, "10.00", 1),
        (1, "20.00", 4),
        (1, "30.00", 9),
        (2, "2.00", 5),
        (2, "8.00", 5),
    ]
    rows = run(
        "fit_price_curves",
        subscriptions=records(
            "tool_id monthly_cost seats_purchased", *prices, (2, "0.00", 1)
        ),
    )
    expected = [(3, 10, 1), (3, 20, 1), (3, 30, 1), (2, 4, 0.5), (2, 4, 2)]
    assert [row[2:] for row in rows] == [pytest.approx(row) for row in expected]


def test_idle_day_quantiles_clamp_future_usage_to_zero_and_exclude_unused_seats(run):
    assert run(
        "approx_idle_day_quantiles",
        tools=[{"category": "chat"}],
        subscriptions=[{}],
        subscription_seats=seats((1, 1), (1, 2), (1, 3), (1, 4)),
        usage_events=events(
            (1, 1, "2024-08-01"), (1, 2, "2024-06-20"), (1, 3, "2024-05-31")
        ),
    ) == [
        ("chat", pct, 3, days)
        for pct, days in zip((25, 50, 75, 90, 99), (0, 10, 30, 30, 30))
    ]


def test_heavy_hitter_threshold_is_inclusive_at_one_thousandth_of_events(run):
    rows = (
        [{"subscription_id": 1}] * 2996
        + [{"subscription_id": 2}] * 3
        + [{"subscription_id": 3}]
    )
    assert run("approx_heavy_subscriptions", usage_events=rows) == [
        (1, 2996, 3000),
        (2, 3, 3000),
    ]


def test_duplicate_ping_extends_alert_without_double_counting(run):
    first, last = "2024-07-01", "2024-07-09"
    pings = [
        (1, 1, 1, first),
        (2, 1, 9, first),
        (2, 1, 9, last),
        (8, 1, 9, first),
        (9, 2, 1, last),
    ]
    assert run(
        "stream_unseated_usage",
        subscriptions=[{}, {"status": "CANCELLED"}],
        subscription_seats=seats((1, 1), (2, 1)),
        usage_feed=records(
            "ping_id subscription_id user_id received_at", *pings, (5, 7, 1, last)
        ),
    ) == [
        (1, 9, "NO_SEAT", 2, utc(first), utc(last)),
        (2, 1, "CANCELLED", 1, utc(last), utc(last)),
    ]


def test_seat_is_reactivated_once_and_only_by_ping_on_or_after_cutoff(run):
    assert run(
        "stream_idle_waste",
        subscriptions=[{"seats_purchased": 3}],
        subscription_seats=seats((1, 1), (1, 2)),
        usage_feed=events(
            (1, 1, "2024-05-29"), (1, 2, "2024-05-28"), (1, 1, "2024-07-20")
        ),
    ) == [(1, 2, 1, "33.33", True)]
