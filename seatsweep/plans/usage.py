"""Jobs that ingest pings into the usage log and maintain its summary tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.dates import month_end, utc_date
from seatsweep.functions.frames import union_by_name
from seatsweep.operators import activity, pings
from seatsweep.operators.integrity import assign_keys, get_max_id
from seatsweep.schema import EVENTS, SCHEMAS, SEAT_KEY, SUBSCRIPTIONS, USERS
from seatsweep.scratch import materialize
from seatsweep.sources.csv_files import read_csv, write_csv
from seatsweep.sources.folders import Folder
from seatsweep.sources.store import Append, Change, Replace, Store, Upsert

log = logging.getLogger(__name__)

INGESTED_PINGS = "usage_pings"
REJECTED_PINGS = "rejected_pings"
INGEST_LOG = "ingest_log"
LAST_USED = "seat_last_used"
MONTHLY_USAGE = "monthly_usage"

_LOADED_FOLDERS = "usage_folders"
_EVENT_IDS = "largest_event_id"


@dataclass(frozen=True)
class PingBatch:
    """Raw pings with any rejection ``reason``, the new pings, and the changes and marks to commit."""

    screened: DataFrame
    fresh: DataFrame
    changes: dict[str, Change]
    marks: dict[str, Any]


def prepare_ping_batch(store: Store, feed: DataFrame) -> PingBatch:
    """Convert valid pings to usage events, deduplicating against earlier file and stream loads."""
    parents = (
        store.read(parent.name, only=feed.select(parent.primary_key).distinct())
        for parent in (SUBSCRIPTIONS, USERS)
    )
    validated = materialize(pings.validate_pings(feed, *parents))
    ingested = store.read(INGESTED_PINGS) if INGESTED_PINGS in store else None
    max_id, scanned_writes = _get_max_event_id(store)
    order_by = ["first_received_at", *pings.PING_KEY]
    new_pings = assign_keys(
        pings.filter_new_pings(validated, ingested), "event_id", order_by, after=max_id
    )
    changes = {
        EVENTS.name: Append(new_pings.select(EVENTS.columns)),
        INGESTED_PINGS: Append(new_pings.select(pings.PING_KEY)),
    }
    return PingBatch(
        validated, new_pings, changes, {_EVENT_IDS: [max_id, scanned_writes]}
    )


def append_events(store: Store, events: DataFrame, batch_name: str) -> None:
    """Append events that already have ids without rewriting the log. Idempotent per batch name."""
    batch_key = f"events:{batch_name}"
    if not store.mark(batch_key):
        store.commit(
            {EVENTS.name: Append(events.select(EVENTS.columns))},
            marks={batch_key: True},
        )


def write_daily_files(feed: DataFrame, landing_dir: str) -> None:
    """Write raw pings as CSV for `ingest_usage_files`, partitioned by UTC arrival date."""
    dated_feed = feed.withColumn("received_day", utc_date("received_at"))
    write_csv(
        dated_feed.hint("rebalance", "received_day"),
        landing_dir,
        folder_per="received_day",
    )


def ingest_usage_files(store: Store, landing_dir: str) -> DataFrame:
    """Append the pings from all new daily partitions and return ingest metrics for every day.

    A partition must be complete when it appears. Its name is committed with its pings, so it is
    loaded exactly once across restarts. All pending partitions are loaded in a single pass.
    """
    loaded = store.mark(_LOADED_FOLDERS, [])
    pending = sorted(
        set(Folder(store.spark, landing_dir).matching("received_day=*")) - set(loaded)
    )
    log.info("%d new folder(s) of pings", len(pending))
    if pending or INGEST_LOG not in store:
        paths = [f"{landing_dir}/{folder}" for folder in pending]
        feed = materialize(read_csv(store.spark, SCHEMAS["usage_feed"], paths))
        batch = prepare_ping_batch(store, feed)
        store.commit(
            {
                **batch.changes,
                REJECTED_PINGS: Append(batch.screened.dropna(subset=["reason"])),
                INGEST_LOG: Append(_daily_ingest_metrics(batch.screened, batch.fresh)),
            },
            marks={**batch.marks, _LOADED_FOLDERS: loaded + pending},
        )
    return store.read(INGEST_LOG)


def build_last_used(store: Store) -> None:
    """Store each seat's last-used date from the full log, as the baseline for `merge_last_used`."""
    last_used = activity.seat_last_used(store.seats, store.events)
    store.commit({LAST_USED: Replace(last_used.withColumn("advanced", F.lit(False)))})


def merge_last_used(store: Store, feed: DataFrame) -> DataFrame:
    """Upsert last-used dates from raw pings without reading the log, and return the table.

    Only seats with a later date are written, and marked ``advanced``. Out-of-order pings,
    duplicates and replayed batches therefore have no effect.
    """
    latest_pings = materialize(activity.get_last_usage(pings.parse_pings(feed)))
    updates = (
        store.read(LAST_USED, only=latest_pings.select(SEAT_KEY))
        .select(*SEAT_KEY, F.col("last_used_date").alias("known"))
        .join(latest_pings, SEAT_KEY)
        .where(F.col("known").isNull() | (F.col("known") < F.col("last_used_date")))
        .select(*SEAT_KEY, "last_used_date", F.lit(True).alias("advanced"))
    )
    store.commit({LAST_USED: Upsert(updates, SEAT_KEY)})
    return store.read(LAST_USED)


def compact_usage_log(store: Store, month: date | None = None) -> DataFrame:
    """Aggregate the log by seat and month, store it partitioned by month, and return the table.

    If ``month`` is given (as any day in it), only that month is read and overwritten, e.g. after
    late-arriving events. Falls back to a full rebuild unless the table is already partitioned.
    """
    stored = store.files(MONTHLY_USAGE) if MONTHLY_USAGE in store else None
    is_partitioned = (
        stored
        and stored.folders
        and not stored.where(lambda _, partition: not partition).folders
    )
    first_day = month.replace(day=1) if month and is_partitioned else None
    events = (
        store.events_between(first_day, month_end(first_day))
        if first_day
        else store.events
    )
    files = store.stage(
        MONTHLY_USAGE, activity.monthly_usage(events), folder_per="month_start"
    )
    if first_day:
        files = stored.where(
            lambda _, partition: partition != first_day.isoformat()
        ).followed_by(files)
    store.commit(
        {
            MONTHLY_USAGE: Replace(
                files.where(lambda _, partition: partition is not None)
            )
        }
    )
    return store.read(MONTHLY_USAGE)


def _get_max_event_id(store: Store) -> tuple[int, list[str]]:
    """Return the log's max event id and its writes, scanning only writes since the last mark."""
    files = store.files(EVENTS.name)
    cached_max, scanned_writes = store.mark(_EVENT_IDS, [None, []])
    new_events = files.where(lambda write, _: write not in scanned_writes).read(
        store.spark
    )
    new_max = get_max_id(new_events, "event_id")
    return new_max if cached_max is None else max(cached_max, new_max), files.writes


def _daily_ingest_metrics(validated: DataFrame, new_pings: DataFrame) -> DataFrame:
    day = utc_date(F.coalesce("received_at", "first_received_at")).alias("received_day")
    return (
        union_by_name(
            [
                validated.select("received_at", "reason"),
                new_pings.select("first_received_at"),
            ]
        )
        .groupBy(day)
        .agg(
            F.count("received_at").alias("rows_read"),
            F.count("reason").alias("rejected"),
            F.count("first_received_at").alias("appended"),
        )
        .withColumn(
            "repeated", F.col("rows_read") - F.col("rejected") - F.col("appended")
        )
    )
