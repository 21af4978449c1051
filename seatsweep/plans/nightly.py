"""Nightly audit: apply each day's seat changes, subscription changes and pings, then flag.

Each night commits its changed rows and its result atomically, and the next night builds on that
state. Missed nights are backfilled in one batch and then committed one by one, which leaves the
store in the same state as if each had run on schedule.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatsweep.functions.dates import utc_date
from seatsweep.functions.frames import first_matching_label, union_by_name
from seatsweep.operators import pings, reports, seat_log
from seatsweep.operators.integrity import assign_keys, get_max_id
from seatsweep.operators.nights import (
    MAX_NIGHTS,
    NightRange,
    nightly_seat_counts,
    nightly_subscriptions,
)
from seatsweep.plans import seats, subscriptions
from seatsweep.plans.loading import Progress
from seatsweep.policy import UNDER_REVIEW, IdleRule
from seatsweep.schema import SEAT_KEY, SEATS, SUBSCRIPTIONS, TEAM_TOOL_KEY
from seatsweep.scratch import materialize, short_lived_intermediates
from seatsweep.session import map_concurrently
from seatsweep.sources.store import Append, Change, Store, Upsert
from seatsweep.sources.tables import DELETED, REVISION, TableFiles, Tables

log = logging.getLogger(__name__)

RESULTS = "nightly_results"
PINGED_SEATS = "nightly_pinged_seats"

_LAST_NIGHT = "last_night"
_UPSERT_KEYS = {SEATS.name: SEAT_KEY, SUBSCRIPTIONS.name: [SUBSCRIPTIONS.primary_key]}


def run_nights(
    store: Store,
    logs: Tables,
    rule: IdleRule,
    first_night: date,
    progress: Progress = log.info,
) -> DataFrame:
    """Run every unprocessed night through ``rule.as_of`` and return the results of all nights.

    ``logs`` holds ``seat_changes``, ``subscription_changes`` and ``usage_feed``; each night
    processes the rows of its own UTC day. ``first_night`` is only used on a store's first run.
    """
    last_night = store.mark(_LAST_NIGHT)
    night = (
        date.fromisoformat(last_night) + timedelta(days=1)
        if last_night
        else first_night
    )
    while night <= rule.as_of:
        nights = NightRange(night, min((rule.as_of - night).days + 1, MAX_NIGHTS))
        with short_lived_intermediates():
            staged = _stage_changes(
                store, _compute_table_changes(store, logs, nights, rule.idle_days)
            )
        for night_no in range(nights.count):
            changes = {
                name: _get_staged_change(name, files, night_no)
                for name, files in staged.items()
            }
            store.commit(changes, marks={_LAST_NIGHT: night.isoformat()})
            progress(f"Night {night} stored")
            night += timedelta(days=1)
    for name in _UPSERT_KEYS:
        if len(store.files(name).folders) > MAX_NIGHTS:
            store.compact(name)
    return store.read(RESULTS)


def _compute_table_changes(
    store: Store, logs: Tables, nights: NightRange, idle_days: int
) -> dict[str, DataFrame]:
    """Return the rows to write to each table, tagged with ``night_no``."""
    validators = {
        "seat_changes": _validate_seat_changes,
        "subscription_changes": _validate_edits,
    }

    def read_and_validate(name: str) -> DataFrame:
        df = nights.numbered(logs.read(name), "changed_at").where(
            F.col("night_no") >= 0
        )
        return materialize(validators[name](df, store))

    seat_changes, edits = map_concurrently(
        store.spark, read_and_validate, validators
    ).values()
    is_valid = F.isnull("reason")
    effective = seat_log.effective_changes(store.seats, seat_changes.where(is_valid))
    effective = materialize(nights.numbered(effective, "changed_at"))
    emptied = nights.numbered(
        seat_log.last_seat_removals(store.seats, effective), "changed_at"
    )

    latest_pings = _latest_ping_per_seat(
        logs.read("usage_feed"), nights, is_first_run=PINGED_SEATS not in store
    )
    cutoff = nights.first - timedelta(days=idle_days)
    stored_pings = store.read_or_empty(PINGED_SEATS, like=latest_pings.drop("night_no"))
    prior_usage = union_by_name(
        [
            store.events_between(cutoff),
            stored_pings.where(F.col("event_date") >= cutoff),
        ]
    )
    usage = union_by_name([prior_usage.withColumn("night_no", F.lit(0)), latest_pings])
    counts = nightly_seat_counts(store.seats, effective, usage, nights, idle_days)
    states = materialize(
        nightly_subscriptions(
            store.subscriptions, counts, emptied, edits.where(is_valid), nights
        )
    )
    return {
        SEATS.name: _changed_seats(effective, get_max_id(store.seats, "seat_id")),
        SUBSCRIPTIONS.name: states.where("changed").select(
            *SUBSCRIPTIONS.columns, "night_no"
        ),
        PINGED_SEATS: latest_pings,
        seats.REJECTED_CHANGES: seat_changes.where(~is_valid),
        subscriptions.REJECTED_CHANGES: edits.where(~is_valid).drop("subscription_id"),
        RESULTS: _summarize_nights(states, nights),
    }


def _validate_seat_changes(changes: DataFrame, store: Store) -> DataFrame:
    return seat_log.validate_seat_changes(changes, store.subscriptions, store.users)


def _validate_edits(edits: DataFrame, store: Store) -> DataFrame:
    rejection_rules = {
        "UNKNOWN_SUBSCRIPTION": F.isnull("subscription_id"),
        "STATUS_TOO_LONG": F.length("status") > SUBSCRIPTIONS["status"].max_length,
    }
    subscription_keys = store.subscriptions.select("subscription_id", *TEAM_TOOL_KEY)
    edits_with_ids = edits.distinct().join(subscription_keys, TEAM_TOOL_KEY, "left")
    return edits_with_ids.withColumn("reason", first_matching_label(rejection_rules))


def _latest_ping_per_seat(
    feed: DataFrame, nights: NightRange, is_first_run: bool
) -> DataFrame:
    """Return the latest event date per seat and night. The very first night includes older pings."""
    parsed_pings = pings.parse_pings(nights.numbered(feed, "received_at"))
    return (
        parsed_pings.where((F.col("night_no") >= 0) | F.lit(is_first_run))
        .groupBy(*SEAT_KEY, F.greatest("night_no", F.lit(0)).alias("night_no"))
        .agg(F.max("event_date").alias("event_date"))
    )


def _changed_seats(effective_changes: DataFrame, max_id: int) -> DataFrame:
    """Return the seats inserted or deleted each night, with new ids for the inserts."""
    is_removal = seat_log.has_change_type(seat_log.REMOVE)
    sort_key = F.struct(*seat_log.CHANGE_ORDER)
    latest = effective_changes.groupBy("night_no", *SEAT_KEY).agg(
        F.max_by(is_removal, sort_key).alias(DELETED),
        utc_date(F.max("changed_at")).alias("assigned_at"),
    )
    inserts = assign_keys(
        latest.where(~F.col(DELETED)), "seat_id", ["night_no", *SEAT_KEY], max_id
    )
    return union_by_name([inserts, latest.where(F.col(DELETED))]).select(
        *SEATS.columns, DELETED, "night_no"
    )


def _summarize_nights(states: DataFrame, nights: NightRange) -> DataFrame:
    all_nights = states.sparkSession.range(1).select(nights.each())
    night = F.date_add(F.lit(nights.first), "night_no").alias("night")
    return (
        union_by_name([states, all_nights])
        .groupBy("night_no", night)
        .agg(
            F.zeroifnull(F.sum("total_seats")).alias("total_seats"),
            F.zeroifnull(F.sum("idle_seats")).alias("idle_seats"),
            F.count_if("newly_flagged").alias("newly_flagged"),
            F.count_if(F.col("status") == UNDER_REVIEW).alias("under_review"),
            reports.spend_with_status(UNDER_REVIEW).alias("flagged_monthly_spend"),
        )
    )


def _stage_changes(
    store: Store, changes: dict[str, DataFrame]
) -> dict[str, TableFiles]:
    """Stage each table's rows, partitioned by night, without committing them."""
    revision = (store.version + 1 + F.col("night_no")).cast("bigint")

    def stage_table(name: str) -> TableFiles:
        df = (
            changes[name].withColumn(REVISION, revision)
            if name in _UPSERT_KEYS
            else changes[name]
        )
        return store.stage(name, df, folder_per="night_no")

    return map_concurrently(store.spark, stage_table, changes)


def _get_staged_change(name: str, staged: TableFiles, night_no: int) -> Change:
    schema = StructType([field for field in staged.schema if field.name != "night_no"])
    files = replace(
        staged.where(lambda _, partition: partition == str(night_no)), schema=schema
    )
    return Upsert(files, _UPSERT_KEYS[name]) if name in _UPSERT_KEYS else Append(files)
