"""Jobs exposed as named queries.

Each query is a dry run: it runs its job on a scratch store in the shared folder and returns the
result. The tables in ``data_dir`` are never modified.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatsweep.functions.frames import union_by_name
from seatsweep.operators import activity
from seatsweep.operators.onboarding import Terms
from seatsweep.operators.provisioning import backdated_start
from seatsweep.operators.seat_log import REMOVE, has_change_type
from seatsweep.plans import intake, nightly, seats, subscriptions, usage
from seatsweep.plans.drills import run_until
from seatsweep.policy import SNAPSHOT_RULE, SNAPSHOT_TIME, IdleRule
from seatsweep.schema import EVENTS, SEATS, STORED_TABLES
from seatsweep.scratch import scratch_folder
from seatsweep.sources.clustered import choose_bucket_count, read_clustered
from seatsweep.sources.store import Store, open_tables, scratch_store, working_copy
from seatsweep.sources.tables import FrameTables


def nightly_audit_cycle(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE, nights: int = 28
) -> DataFrame:
    """Run the first night after the snapshot, backfill the rest, and return nightly totals."""
    tables = open_tables(spark, data_dir)
    root = working_copy(tables).root
    first_night = rule.as_of + timedelta(days=1)
    for last_night in (first_night, rule.as_of + timedelta(days=nights)):
        nightly.run_nights(
            Store(spark, root), tables, replace(rule, as_of=last_night), first_night
        )
    return Store(spark, root).read(nightly.RESULTS)


def flag_idle_subscriptions(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Return each subscription's status after the nightly flagging, and whether it changed."""
    update = subscriptions.flag_idle_subscriptions(
        working_copy(open_tables(spark, data_dir)), rule
    )
    return update.subscriptions.select(
        "subscription_id", "monthly_cost", "status", "changed"
    )


def reset_status(
    spark: SparkSession, data_dir: str, from_status: str | None = None
) -> DataFrame:
    """Return each subscription's status before and after a reset to active."""
    update = subscriptions.reset_status(
        working_copy(open_tables(spark, data_dir)), from_status
    )
    return update.subscriptions.select(
        "subscription_id", "previous_status", "status", "changed"
    )


def reset_and_reflag(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Recompute all review flags and return which are cleared, kept or new."""
    return subscriptions.reset_and_reflag(
        working_copy(open_tables(spark, data_dir)), rule
    )


def merge_subscription_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriptions after merging their change log."""
    tables = open_tables(spark, data_dir)
    changes = tables.read("subscription_changes")
    return subscriptions.merge_subscription_changes(working_copy(tables), changes)


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each subscription's cost, seat count and status."""
    tables = open_tables(spark, data_dir)
    return subscriptions.record_history(
        working_copy(tables), tables.read("subscription_changes")
    )


def remove_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all removals in the seat log and return each subscription's seat counts and status."""
    tables = open_tables(spark, data_dir)
    removals = tables.read("seat_changes").where(has_change_type(REMOVE))
    return seats.remove_seats(working_copy(tables), removals)


def reclaim_idle_seats(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Return the idle seats reclaimed from active subscriptions."""
    return seats.reclaim_idle_seats(working_copy(open_tables(spark, data_dir)), rule)


def apply_seat_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seats that exist after replaying the seat log."""
    tables = open_tables(spark, data_dir)
    result = seats.apply_seat_changes(
        working_copy(tables), tables.read("seat_changes"), "trial"
    )
    return result.drop("seat_id")


def append_seat_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each subscription's logged assignments are accepted as an atomic batch."""
    tables = open_tables(spark, data_dir)
    return seats.append_seat_batches(working_copy(tables), tables.read("seat_changes"))


def load_import_batch(
    spark: SparkSession, data_dir: str, loaded_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the load outcome of each row in the import batch, with any rejection reason."""
    tables = open_tables(spark, data_dir)
    batch = tables.read("import_rows")
    return intake.load_import_batch(working_copy(tables), batch, "trial", loaded_at)


def onboard_teams(
    spark: SparkSession, data_dir: str, loaded_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the initial subscriptions of the teams in the roster."""
    tables = open_tables(spark, data_dir)
    terms = Terms(created_at=loaded_at, start_date=backdated_start(loaded_at.date()))
    roster = tables.read("team_roster")
    picks = tables.read("tool_picks")
    return intake.onboard_teams(working_copy(tables), roster, picks, "trial", terms)


def ingest_usage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into the usage log via daily CSV partitions and return daily metrics."""
    tables = open_tables(spark, data_dir)
    landing_dir = scratch_folder(spark, "landing")
    usage.write_daily_files(tables.read("usage_feed"), landing_dir)
    return usage.ingest_usage_files(working_copy(tables), landing_dir)


def refresh_last_used(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = SNAPSHOT_TIME + timedelta(days=15),
) -> DataFrame:
    """Return each seat's last-used date after merging pings in two batches split at ``split_at``."""
    tables = open_tables(spark, data_dir)
    store = working_copy(tables)
    feed = tables.read("usage_feed")
    is_before_split = F.col("received_at") < F.lit(split_at)
    usage.build_last_used(store)
    usage.merge_last_used(store, feed.where(is_before_split))
    return usage.merge_last_used(store, feed.where(~is_before_split))


def compact_usage_log(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Return usage by seat and month after a full build and a refresh of the current month."""
    store = working_copy(open_tables(spark, data_dir))
    usage.compact_usage_log(store)
    return usage.compact_usage_log(store, month=rule.as_of)
