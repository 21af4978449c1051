"""Test streaming jobs per micro-batch, covering late data, replayed batches and crash recovery."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from seatsweep.plans.subscriptions import flag_idle_subscriptions
from seatsweep.policy import SNAPSHOT_RULE as RULE
from seatsweep.policy import IdleRule
from seatsweep.sources.store import Append, Replace, Store, Upsert
from seatsweep.streaming import base, change_logs, feed, idleness
from seatsweep.streaming.replay import split_by_arrival
from tests.builders import records, sorted_values, utc, values, write_rows

SEAT_CHANGE_COLUMNS = "change_id subscription_id user_id change_type changed_at"


@pytest.fixture
def deliver(store, tmp_path):
    """Return a function that writes one new file per input and restarts the job from disk."""

    def run(job_type, rule=RULE, **inputs):
        for name in job_type.inputs:
            n_files = len(list(tmp_path.glob(f"{name}/*")))
            write_rows(
                tmp_path / name / f"{n_files}.parquet", name, inputs.get(name, [])
            )
        job = job_type(Store(store.spark, store.root), rule)
        job.start(str(tmp_path)).awaitTermination()
        return job

    return run


def events(*days):
    return [{"subscription_id": 1, "user_id": 4, "event_date": day} for day in days]


@pytest.mark.parametrize("stops_after_commit", [False, True])
def test_interrupted_batch_is_applied_exactly_once(
    deliver, monkeypatch, stops_after_commit
):
    def failing_commit(store, changes, marks):
        is_initial_load = not isinstance(changes[idleness.SeatLastUsed.table], Upsert)
        if is_initial_load or stops_after_commit:
            original_commit(store, changes, marks)
        if not is_initial_load:
            raise OSError("power cut")

    original_commit = Store.commit
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Store, "commit", failing_commit)
        deliver(idleness.SeatLastUsed, usage_events=events("2024-06-01"))
    job = deliver(idleness.SeatLastUsed, usage_events=events("2024-06-02"))
    assert values(job.result().where("event_count > 0")) == [
        (1, 4, date(2024, 6, 2), 2)
    ]
    assert len(job.store.files(job.table).folders) == 3


def test_stream_cannot_resume_with_different_rule(deliver):
    deliver(idleness.IdleWaste)
    with pytest.raises(ValueError, match="2024-06-30"):
        deliver(idleness.IdleWaste, rule=IdleRule(date(2024, 7, 1)))


def test_late_event_is_counted_without_changing_last_used_date(deliver, monkeypatch):
    monkeypatch.setattr(base, "MERGED_AT_ONCE", 2)
    deliver(idleness.SeatLastUsed, usage_events=events("2024-06-01"))
    job = deliver(idleness.SeatLastUsed, usage_events=events("2024-01-01"))
    assert values(job.result().where("event_count > 0")) == [
        (1, 4, date(2024, 6, 1), 2)
    ]
    assert job.result().count() == 16 and len(job.store.files(job.table).folders) == 1


def test_alerts_are_raised_closed_corrected_and_retracted(deliver):
    def run_batch(*days):
        job = deliver(idleness.IdleAlerts, usage_events=events(*days))
        return values(job.result(), "last_used_date idle_from resumed_on")

    assert run_batch("2024-02-01") == [(date(2024, 2, 1), date(2024, 4, 2), None)]
    assert run_batch("2024-06-01", "2024-03-01") == [
        (date(2024, 3, 1), date(2024, 5, 1), date(2024, 6, 1))
    ]
    assert run_batch("2024-05-01") == []


def test_late_assignment_retracts_last_seat_flag(deliver):
    def run_batch(*changes):
        rows = records(SEAT_CHANGE_COLUMNS, *changes)
        job = deliver(change_logs.LastSeatFlags, seat_changes=rows)
        statuses = dict(values(job.store.subscriptions, "subscription_id status"))
        return sorted_values(job.result(), "change_id"), [
            statuses[n] for n in (4, 7, 8)
        ]

    seats = [(4, 1), (7, 5), (8, 5)]
    removals = [(n, *seat, "REMOVE", "2024-07-02") for n, seat in enumerate(seats)]
    assert run_batch(*removals) == (
        [(0,), (1,)],
        ["UNDER_REVIEW", "UNDER_REVIEW", "ACTIVE"],
    )
    assignments = [(3, 4, 2, "ASSIGN", "2024-07-01"), (4, 7, 6, "ASSIGN", "2024-07-03")]
    assert run_batch(*assignments) == ([(1,)], ["CANCELLED", "UNDER_REVIEW", "ACTIVE"])


def test_flag_retraction_preserves_external_status_changes(deliver, store):
    def set_status(subscription_id, status):
        store.refresh()
        new_status = F.when(F.col("subscription_id") == subscription_id, status)
        updated_df = store.subscriptions.withColumn(
            "status", new_status.otherwise(F.col("status"))
        )
        store.commit({"subscriptions": Replace(updated_df)})

    def run_batch(*changes):
        job = deliver(
            change_logs.LastSeatFlags,
            seat_changes=records(SEAT_CHANGE_COLUMNS, *changes),
        )
        statuses = dict(values(job.store.subscriptions, "subscription_id status"))
        return statuses[4], statuses[7]

    assert run_batch() == ("CANCELLED", "ACTIVE")
    set_status(4, "ACTIVE")
    flagged = run_batch(
        (1, 4, 1, "REMOVE", "2024-07-02"), (2, 7, 5, "REMOVE", "2024-07-02")
    )
    assert flagged == ("UNDER_REVIEW", "UNDER_REVIEW")
    set_status(7, "CANCELLED")
    retracted = run_batch(
        (3, 4, 2, "ASSIGN", "2024-07-01"), (4, 7, 6, "ASSIGN", "2024-07-01")
    )
    assert retracted == ("ACTIVE", "CANCELLED")


def test_running_ingest_picks_up_new_users_and_feeds_idle_audit(
    make_tables, store, tmp_path
):
    def ingest_file(name, seat):
        pings = records("subscription_id user_id event_date", (*seat, "2024-06-30"))
        write_rows(tmp_path / name, "usage_feed", pings)
        (tmp_path / name).rename(tmp_path / "usage_feed" / name)
        query.processAllAvailable()
        store.refresh()

    (tmp_path / "usage_feed").mkdir()
    job = feed.UsageIngest(Store(store.spark, store.root))
    query = job.start(str(tmp_path), every="100 milliseconds")
    try:
        ingest_file("first.parquet", (7, 5))
        assert flag_idle_subscriptions(store, RULE).changed == 2
        store.commit({"users": Append(make_tables(users=[{"user_id": 50}]).users)})
        ingest_file("second.parquet", (8, 50))
    finally:
        query.stop()
    new_events = store.events.where("event_id > 11")
    assert sorted_values(new_events, "event_id user_id") == [(12, 5), (13, 50)]
    under_review = store.subscriptions.where("status = 'UNDER_REVIEW'")
    assert sorted_values(under_review, "subscription_id") == [(1,), (3,), (6,)]


def test_batch_is_recomputed_after_write_conflict(
    make_tables, deliver, store, monkeypatch
):
    def changes_with_conflict(job, batch):
        changes = original(job, batch)
        if conflicts:
            Store(store.spark, store.root).commit(
                {"usage_events": Append(conflicts.pop().events)}
            )
        return changes

    original = feed.UsageIngest.changes
    conflicts = [make_tables(usage_events=[{"event_id": 12}])]
    monkeypatch.setattr(feed.UsageIngest, "changes", changes_with_conflict)
    job = deliver(feed.UsageIngest, usage_feed=events("2024-07-01"))
    assert sorted_values(job.store.events, "event_id user_id")[-2:] == [
        (12, 1),
        (13, 4),
    ]


def test_late_change_corrects_spend_from_its_date_onward(deliver):
    def run_batch(*changes):
        rows = records(
            "change_id team_id tool_id monthly_cost status changed_at", *changes
        )
        return sorted_values(
            deliver(change_logs.SpendSummary, subscription_changes=rows).result()
        )

    assert run_batch((1, 1, 1, None, "CANCELLED", "2024-07-05")) == [
        (date(2024, 7, 5), "910.01", "80.00", "490.00")
    ]
    assert run_batch((2, 1, 1, "500.00", "UNDER_REVIEW", "2024-07-02")) == [
        (date(2024, 7, 2), "1010.01", "580.00", "90.00"),
        (date(2024, 7, 5), "1010.01", "80.00", "590.00"),
    ]


def test_pings_and_assignments_join_regardless_of_arrival_order(deliver):
    def run_batch(assigned_user, pinging_user, pinged_at):
        assignment = (assigned_user, 5, assigned_user, "ASSIGN", "2024-07-01")
        job = deliver(
            change_logs.SeatActivation,
            seat_changes=records(SEAT_CHANGE_COLUMNS, assignment),
            usage_feed=records(
                "subscription_id user_id received_at", (5, pinging_user, pinged_at)
            ),
        )
        return sorted_values(job.result(), "user_id first_ping_at")

    assert run_batch(1, 2, "2024-07-01") == [(1, None)]
    assert run_batch(2, 1, "2024-07-08") == [
        (1, utc("2024-07-08")),
        (2, utc("2024-07-01")),
    ]


def test_ingest_deduplicates_across_batches_and_quarantines_invalid_rows(
    deliver, monkeypatch
):
    monkeypatch.setattr(base, "MERGED_AT_ONCE", 2)
    ping = {
        "ping_id": 1,
        "subscription_id": 1,
        "user_id": 1,
        "event_date": "2024-07-01",
    }
    deliver(feed.UsageIngest, usage_feed=[ping, {**ping, "user_id": 999}])
    duplicate = {**ping, "event_type": "LOGIN", "received_at": "2025-01-01"}
    job = deliver(feed.UsageIngest, usage_feed=[duplicate])
    assert values(job.result()) == [(1, 1, 1, date(2024, 7, 1), "LOGIN")]
    assert values(job.store.read(job.quarantine), "user_id reason") == [
        (999, "UNKNOWN_USER")
    ]


def test_pings_outside_seven_day_window_are_quarantined(deliver):
    job = deliver(
        feed.DailyToolUsage, usage_feed=events("2024-06-23", "2024-06-24", "2024-07-02")
    )
    assert values(job.result()) == [(1, date(2024, 6, 24), 1, 1)]
    assert sorted_values(job.store.read(job.set_aside), "event_date reason") == [
        (date(2024, 6, 23), "TOO_LATE"),
        (date(2024, 7, 2), "FUTURE"),
    ]


def test_running_stream_reads_files_regardless_of_modification_time(store, tmp_path):
    def ingest_file(name, received_at, mtime):
        write_rows(tmp_path / name, "usage_feed", [{"received_at": received_at}])
        os.utime(tmp_path / name, (mtime, mtime))
        (tmp_path / name).rename(tmp_path / "usage_feed" / name)
        query.processAllAvailable()
        return [
            row[1]
            for row in sorted_values(job.result(), "hour_start silent_hours_before")
        ]

    (tmp_path / "usage_feed").mkdir()
    job = feed.FeedHealth(store)
    query = job.start(str(tmp_path), every="100 milliseconds")
    try:
        assert ingest_file("first.parquet", "2024-07-01 09:59", mtime=10**9) == [0]
        assert ingest_file("second.parquet", "2024-07-01 03:00", mtime=10**8) == [0, 5]
    finally:
        query.stop()


def test_replay_delivers_every_row_exactly_once(messy):
    batches = [values(batch) for batch in split_by_arrival(messy.read("usage_feed"), 3)]
    assert all(batches)
    assert sorted(sum(batches, []), key=repr) == sorted(
        values(messy.read("usage_feed")), key=repr
    )
