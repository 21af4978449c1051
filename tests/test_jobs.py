"""Test the state that jobs persist to the store, and that jobs are safe to interrupt or rerun."""

from datetime import date

from pyspark.sql import functions as F

from seatsweep.operators.integrity import find_violations
from seatsweep.operators.onboarding import Terms
from seatsweep.plans import intake, seats, subscriptions, usage
from seatsweep.policy import SNAPSHOT_RULE as RULE
from seatsweep.policy import SNAPSHOT_TIME
from seatsweep.sources.store import Append, Replace, Store, working_copy
from seatsweep.sources.tables import TableFiles
from tests.builders import make_df, records, sorted_values, values


def under_review(store):
    flagged_df = Store(store.spark, store.root).subscriptions.where(
        "status = 'UNDER_REVIEW'"
    )
    return [row[0] for row in sorted_values(flagged_df, "subscription_id")]


def test_flagging_updates_only_status_and_is_idempotent(edge, store):
    assert subscriptions.flag_idle_subscriptions(store, RULE).changed == 3
    assert subscriptions.flag_idle_subscriptions(store, RULE).changed == 0
    assert subscriptions.reset_status(store, "UNDER_REVIEW").changed == 4
    after_df = store.subscriptions.drop("status")
    before_df = edge.subscriptions.drop("status")
    assert sorted_values(after_df) == sorted_values(before_df)


def test_removing_last_seat_flags_subscription_even_if_cancelled(spark, store):
    seat_keys = [(4, 1), (4, 1), (8, 5), (5, 1), (None, 1)]
    removals_df = make_df(spark, "subscription_id bigint, user_id bigint", seat_keys)
    for expected_removed in (2, 0):
        result_df = seats.remove_seats(store, removals_df)
        assert values(result_df.agg(F.sum("seats_removed"))) == [(expected_removed,)]
        assert (store.seats.count(), under_review(store)) == (14, [4, 6])


def test_reclaiming_seats_preserves_events_and_is_idempotent(store):
    assert seats.reclaim_idle_seats(store, RULE).count() == 7
    assert seats.reclaim_idle_seats(store, RULE).isEmpty()
    assert (store.seats.count(), store.events.count(), under_review(store)) == (
        9,
        11,
        [3, 6, 7],
    )


def test_seat_changes_flag_subscriptions_temporarily_without_seats(make_tables, store):
    changes_df = make_tables(
        seat_changes=records(
            "subscription_id user_id change_type changed_at",
            (7, 5, "ASSIGN", "2024-07-03"),
            (7, 5, "REMOVE", "2024-07-02"),
            (4, 2, "ASSIGN", "2024-07-02"),
            (4, 1, "REMOVE", "2024-07-02"),
            (8, 5, "ASSIGN", "2024-07-02"),
            (8, 999, "ASSIGN", "2024-07-02"),
        )
    ).read("seat_changes")
    for _ in range(2):
        seats_df = seats.apply_seat_changes(store, changes_df, "july")
        assert sorted_values(seats_df.where("subscription_id IN (4, 7, 8)")) == [
            (15, 8, 5, date(2023, 12, 30), False),
            (16, 8, 6, date(2023, 12, 30), False),
            (17, 4, 2, date(2024, 7, 2), True),
            (18, 7, 5, date(2024, 7, 3), True),
        ]
        assert under_review(store) == [6, 7]
        assert values(store.read(seats.REJECTED_CHANGES), "reason") == [
            ("UNKNOWN_USER",)
        ]


def test_one_invalid_row_rejects_entire_seat_batch(make_tables, store):
    assignments = [
        (5, 1, "ASSIGN"),
        (5, 2, "ASSIGN"),
        (4, 2, "ASSIGN"),
        (4, 1, "ASSIGN"),
    ]
    inputs = make_tables(
        seat_changes=records("subscription_id user_id change_type", *assignments)
    )
    seats.append_seat_batches(store, inputs.read("seat_changes"))
    inserted_rows = sorted_values(store.seats.where("seat_id > 16"))
    assert inserted_rows == [(17, 5, 1, date(2024, 7, 1)), (18, 5, 2, date(2024, 7, 1))]
    violations_df = store.read(seats.BATCH_VIOLATIONS)
    assert values(violations_df, "subscription_id user_id reason") == [
        (4, 1, "ALREADY_SEATED")
    ]


def test_merging_subscription_changes_is_idempotent(messy):
    store = working_copy(messy)
    changes_df = messy.read("subscription_changes")
    first_run_rows = sorted_values(
        subscriptions.merge_subscription_changes(store, changes_df).drop("outcome")
    )
    quarantined = sorted_values(
        store.read(subscriptions.REJECTED_CHANGES), "change_id reason"
    )
    second_run_df = subscriptions.merge_subscription_changes(store, changes_df)
    assert set(values(second_run_df, "outcome")) == {("UNCHANGED",)}
    assert sorted_values(store.subscriptions) == first_run_rows
    assert store.read(subscriptions.REJECTED_CHANGES).count() == len(quarantined)
    assert {"UNKNOWN_TEAM", "UNKNOWN_TOOL", "NO_COST"} <= {
        reason for _, reason in quarantined
    }


def test_import_preserves_integrity_and_is_idempotent(messy):
    store = working_copy(messy)
    batch_df = messy.read("import_rows")
    for _ in range(2):
        outcomes = values(
            intake.load_import_batch(store, batch_df, "unit", SNAPSHOT_TIME)
        )
    for name, table_df in store.stored().items():
        loaded_count = sum(row[1:] == (name, "LOADED") for row in outcomes)
        assert table_df.count() - messy.read(name).count() == loaded_count > 0
    assert find_violations(store.stored()).isEmpty()
    rejected_df = batch_df.where(
        F.col("row_id").isin([row[0] for row in outcomes if row[2] != "LOADED"])
    )
    quarantine_df = store.read(intake.REJECTED_IMPORT_ROWS).select(batch_df.columns)
    assert sorted_values(quarantine_df) == sorted_values(rejected_df)


def test_import_casts_values_and_cascades_rejections_to_child_rows(make_tables, store):
    subscription_payload = '{"monthly_cost": 12.345, "start_date": "2024-01-31"}'
    batch_df = make_tables(
        import_rows=records(
            "target_table team_id tool_id subscription_id payload",
            ("subscriptions", 10, 1, 20, subscription_payload),
            ("subscriptions", 11, 1, 21, subscription_payload),
            ("teams", 10, None, None, '{"team_name": "Sound"}'),
            ("teams", 11, None, None, '{"team_name": null}'),
        )
    ).read("import_rows")
    outcomes = sorted_values(
        intake.load_import_batch(store, batch_df, "unit", SNAPSHOT_TIME)
    )
    assert [row[2] for row in outcomes] == ["LOADED", "ORPHAN", "LOADED", "BAD_COLUMN"]
    assert values(store.teams.where("team_id > 2")) == [(10, "Sound", SNAPSHOT_TIME)]
    assert values(store.subscriptions.where("team_id > 2")) == [
        (20, 10, 1, None, "12.35", 1, date(2024, 1, 31), "ACTIVE")
    ]


def test_onboarding_preserves_integrity_and_is_idempotent(messy):
    store = working_copy(messy)
    terms = Terms(SNAPSHOT_TIME, date(2023, 12, 30))
    roster_df = messy.read("team_roster")
    picks_df = messy.read("tool_picks")
    for _ in range(2):
        inserted_df = intake.onboard_teams(store, roster_df, picks_df, "spring", terms)
    assert (
        store.subscriptions.where("plan_name = 'Team plan'").count()
        == inserted_df.count()
        > 0
    )
    assert find_violations(store.stored()).isEmpty()

    new_users_df = store.users.exceptAll(messy.users)
    expected_seats_df = new_users_df.join(store.subscriptions, "team_id")
    key_cols = "subscription_id user_id"
    assert sorted_values(store.seats.exceptAll(messy.seats), key_cols) == sorted_values(
        expected_seats_df, key_cols
    )
    rejected_df = store.read(intake.REJECTED_MEMBERS)
    assert rejected_df.count() + new_users_df.count() == roster_df.distinct().count()


def test_rerunning_onboarding_batch_returns_only_its_own_subscriptions(
    make_tables, store
):
    def onboard(team):
        inputs = make_tables(
            team_roster=[{"team_name": team, "member_no": 0}],
            tool_picks=[
                {"team_name": team, "tool_name": "PlanA", "seat_price": "5.00"}
            ],
        )
        roster_df = inputs.read("team_roster")
        picks_df = inputs.read("tool_picks")
        inserted_df = intake.onboard_teams(
            store, roster_df, picks_df, team, Terms(SNAPSHOT_TIME, RULE.as_of)
        )
        return values(inserted_df, "team_name")

    for team in ("Spring", "Autumn", "Spring"):
        assert onboard(team) == [(team,)]


def test_onboarding_records_reason_for_every_rejected_row(make_tables, store):
    members = [("A B", 0), ("A B", 1), ("ab", 0), ("A B", None), ("x" * 101, 2)]
    inputs = make_tables(
        team_roster=records("team_name member_no", *members),
        tool_picks=records(
            "team_name tool_name seat_price",
            ("A B", "PlanA", None),
            ("A B", "PlanA", "5.00"),
            ("A B", "PlanA", "4.00"),
            ("A B", "PlanB", "50000000.00"),
            ("A B", "plana", "5.00"),
            ("a b", "PlanA", "5.00"),
            ("ab", "PlanA", "5.00"),
        ),
    )
    roster_df = inputs.read("team_roster")
    picks_df = inputs.read("tool_picks")
    inserted_df = intake.onboard_teams(
        store, roster_df, picks_df, "spring", Terms(SNAPSHOT_TIME, RULE.as_of)
    )
    assert values(inserted_df) == [(3, "A B", 1, 2, "10.00", 2, RULE.as_of, "ACTIVE")]
    assert sorted_values(store.read(intake.REJECTED_MEMBERS), "member_no reason") == [
        (None, "INCOMPLETE"),
        (0, "EMAIL_TAKEN"),
        (2, "NAME_TOO_LONG"),
    ]
    assert sorted_values(store.read(intake.REJECTED_PICKS), "pick_id reason") == [
        (1, "NO_PRICE"),
        (3, "REPEATED_PICK"),
        (4, "COST_TOO_LARGE"),
        (5, "UNKNOWN_TOOL"),
        (6, "UNKNOWN_TEAM"),
        (7, "NO_MEMBERS"),
    ]


def pings(make_tables, *rows):
    columns = "ping_id subscription_id user_id event_date received_at"
    return make_tables(usage_feed=records(columns, *rows)).read("usage_feed")


def test_ingestion_skips_processed_directories_and_deduplicates_pings(
    make_tables, store, tmp_path
):
    feed_df = pings(
        make_tables,
        (1, 1, 4, "2024-07-01", "2024-07-01 10:00"),
        (2, 1, 4, "soon", "2024-07-01 11:00"),
        (1, 1, 4, "2024-07-01", "2024-07-02 10:00"),
        (1, 2, 3, "2024-07-02", "2024-07-02 10:00"),
    )
    usage.write_daily_files(feed_df, str(tmp_path / "sent"))
    (tmp_path / "landing").mkdir()
    for partition_dir in sorted(tmp_path.glob("sent/received_day=*")):
        partition_dir.rename(tmp_path / "landing" / partition_dir.name)
        for _ in range(2):
            store = Store(store.spark, store.root)
            metrics_df = usage.ingest_usage_files(store, str(tmp_path / "landing"))
    assert sorted_values(metrics_df) == [
        (date(2024, 7, 1), 2, 1, 1, 0),
        (date(2024, 7, 2), 2, 0, 1, 1),
    ]
    assert sorted_values(store.events.where("event_id > 11")) == [
        (12, 1, 4, date(2024, 7, 1), "LOGIN"),
        (13, 2, 3, date(2024, 7, 2), "LOGIN"),
    ]
    assert values(store.read(usage.REJECTED_PINGS), "event_date reason") == [
        ("soon", "BAD_DATE")
    ]


def test_merge_last_used_is_monotonic_and_does_not_read_event_log(make_tables, store):
    usage.build_last_used(store)
    missing_files = TableFiles(store.events.schema, (f"{store.root}/nowhere",))
    store.commit({"usage_events": Replace(missing_files)})
    feed_df = pings(
        make_tables,
        (1, 1, 1, "2024-01-01", "2024-07-01"),
        (2, 1, 4, "2024-07-01", "2024-07-01"),
    )
    for _ in range(2):
        assert sorted_values(usage.merge_last_used(store, feed_df))[:4] == [
            (1, 1, date(2024, 6, 29), False),
            (1, 2, date(2024, 5, 1), False),
            (1, 3, date(2024, 4, 30), False),
            (1, 4, date(2024, 7, 1), True),
        ]


def test_rebuilding_one_month_preserves_other_partitions(make_tables, store):
    usage.compact_usage_log(store)
    original_dirs = set(store.files(usage.MONTHLY_USAGE).folders)
    late_inputs = make_tables(
        usage_events=[{"event_id": 50, "event_date": "2024-01-31"}]
    )
    store.commit({"usage_events": Append(late_inputs.events)})
    monthly_df = usage.compact_usage_log(store, month=date(2024, 1, 15))
    expected_january = (
        1,
        1,
        date(2024, 1, 1),
        2,
        2,
        date(2024, 1, 10),
        date(2024, 1, 31),
    )
    assert sorted_values(monthly_df)[0] == expected_january
    assert values(monthly_df.agg(F.sum("event_count"))) == [(12,)]
    (replaced_dir,) = original_dirs - set(store.files(usage.MONTHLY_USAGE).folders)
    assert len(original_dirs) == 6 and replaced_dir.endswith("2024-01-01")


def test_rebuilding_month_adds_no_duplicates_after_compaction_merges_partitions(store):
    expected = sorted_values(usage.compact_usage_log(store, month=date(2024, 1, 15)))
    store.compact(usage.MONTHLY_USAGE)
    assert (
        sorted_values(usage.compact_usage_log(store, month=date(2024, 1, 15)))
        == expected
    )
    assert sum(row[3] for row in expected) == 11
