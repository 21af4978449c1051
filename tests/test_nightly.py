"""Compare scheduled, backfilled and interrupted nightly runs with a pure-Python simulation."""

import re
from collections import Counter
from contextlib import suppress
from datetime import date, timedelta
from decimal import Decimal

from seatsweep.plans import nightly, seats, subscriptions
from seatsweep.plans.drills import run_until
from seatsweep.policy import IdleRule
from seatsweep.sources.store import Append, Store, working_copy
from tests.builders import records, sorted_values, values

FIRST_NIGHT = date(2024, 7, 1)


def simulate_nights(tables, n_nights, idle_days):
    """Return the nightly results, final seats and final (subscription, cost, status) rows."""
    user_ids = {user_id for (user_id,) in values(tables.users, "user_id")}
    sub_rows = values(
        tables.subscriptions, "subscription_id team_id tool_id monthly_cost status"
    )
    id_by_key = {row[1:3]: row[0] for row in sub_rows}
    costs, statuses = ({row[0]: row[index] for row in sub_rows} for index in (3, 4))
    assigned = set(values(tables.seats, "subscription_id user_id"))
    usage = [
        (date.min, *row)
        for row in values(tables.events, "subscription_id user_id event_date")
    ]
    feed = values(
        tables.read("usage_feed"), "received_at subscription_id user_id event_date"
    )
    for received_at, *seat, raw_date in feed:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw_date or ""):
            with suppress(ValueError):
                usage.append((received_at.date(), *seat, date.fromisoformat(raw_date)))

    def read_change_log(name, columns):
        return sorted(set(values(tables.read(name), f"changed_at change_id {columns}")))

    seat_log = read_change_log("seat_changes", "subscription_id user_id change_type")
    subscription_log = read_change_log(
        "subscription_changes", "team_id tool_id monthly_cost status"
    )
    results = []
    for night in (FIRST_NIGHT + timedelta(offset) for offset in range(n_nights)):
        for changed_at, _, subscription, user, change_type in seat_log:
            if (
                changed_at.date() != night
                or subscription not in costs
                or user not in user_ids
            ):
                continue
            if change_type == "ASSIGN":
                assigned.add((subscription, user))
            elif change_type == "REMOVE" and (subscription, user) in assigned:
                assigned.remove((subscription, user))
                if all(other != subscription for other, _ in assigned):
                    statuses[subscription] = "UNDER_REVIEW"
        for changed_at, _, team, tool, cost, status in subscription_log:
            if (
                changed_at.date() == night
                and (team, tool) in id_by_key
                and len(status or "") <= 20
            ):
                for current, new_value in ((costs, cost), (statuses, status)):
                    if new_value is not None:
                        current[id_by_key[team, tool]] = new_value
        cutoff = night - timedelta(idle_days)
        idle = assigned - {
            event[1:3] for event in usage if event[0] <= night and event[3] >= cutoff
        }
        seat_counts = Counter(subscription for subscription, _ in assigned)
        flagged = [
            subscription
            for subscription, n_idle in Counter(
                subscription for subscription, _ in idle
            ).items()
            if statuses[subscription] == "ACTIVE"
            and 2 * n_idle >= seat_counts[subscription]
        ]
        statuses.update(dict.fromkeys(flagged, "UNDER_REVIEW"))
        spend = [
            Decimal(costs[n])
            for n, status in statuses.items()
            if status == "UNDER_REVIEW"
        ]
        results.append(
            (
                night,
                len(assigned),
                len(idle),
                len(flagged),
                len(spend),
                f"{sum(spend):.2f}",
            )
        )
    return results, sorted(assigned), sorted((n, costs[n], statuses[n]) for n in costs)


def state(store):
    return (
        sorted_values(store.read(nightly.RESULTS)),
        sorted_values(store.seats, "subscription_id user_id"),
        sorted_values(store.subscriptions, "subscription_id monthly_cost status"),
    )


def test_five_week_backfill_matches_simulation(medium):
    store = working_copy(medium)
    nightly.run_nights(
        store, medium, IdleRule(FIRST_NIGHT + timedelta(34)), FIRST_NIGHT
    )
    assert state(store) == simulate_nights(medium, 35, idle_days=60)
    assert store.seats.select("seat_id").distinct().count() == store.seats.count()


def test_incremental_interrupted_and_repeated_runs_match_simulation(messy):
    def run(last_day, **options):
        rule = IdleRule(FIRST_NIGHT.replace(day=last_day), idle_days=20)
        nightly.run_nights(
            Store(messy.spark, root), messy, rule, FIRST_NIGHT, **options
        )

    root = working_copy(messy).root
    run(1)
    run_until(
        "Night 2024-07-03 stored", lambda on_progress: run(28, progress=on_progress)
    )
    assert state(Store(messy.spark, root)) == simulate_nights(messy, 3, idle_days=20)
    run(28)
    run(28)
    assert state(Store(messy.spark, root)) == simulate_nights(messy, 28, idle_days=20)


def test_status_change_overrides_last_seat_flag_and_rejected_changes_are_stored(
    make_tables, store
):
    change_logs = make_tables(
        seat_changes=records(
            "subscription_id user_id change_type", (4, 1, "REMOVE"), (4, 99, "ASSIGN")
        ),
        subscription_changes=records(
            "team_id tool_id status",
            (1, 4, "ACTIVE"),
            (2, 6, "x" * 21),
            (None, 1, "CANCELLED"),
        ),
    )
    results = nightly.run_nights(store, change_logs, IdleRule(FIRST_NIGHT), FIRST_NIGHT)
    assert values(results) == [(FIRST_NIGHT, 15, 10, 3, 4, "630.01")]
    assert values(store.read(seats.REJECTED_CHANGES), "change_id reason") == [
        (2, "UNKNOWN_USER")
    ]
    assert sorted_values(
        store.read(subscriptions.REJECTED_CHANGES), "change_id reason"
    ) == [
        (2, "STATUS_TOO_LONG"),
        (3, "UNKNOWN_SUBSCRIPTION"),
    ]
    additions = make_tables(subscription_seats=[{"seat_id": 50, "subscription_id": 4}])
    store.commit({"subscription_seats": Append(additions.seats)})
    assert values(store.seats.where("subscription_id = 4"), "seat_id") == [(50,)]
