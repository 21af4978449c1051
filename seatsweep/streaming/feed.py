"""Streaming jobs that consume the raw usage ping feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.dates import SECONDS_PER_HOUR, utc_date, utc_hour
from seatsweep.functions.frames import (
    first_matching_label,
    mark_matches,
    anti_join_stored,
    union_by_name,
)
from seatsweep.functions.ordering import sort_within_groups, previous_value
from seatsweep.operators import pings
from seatsweep.plans.usage import INGESTED_PINGS, prepare_ping_batch
from seatsweep.policy import CANCELLED, has_status
from seatsweep.schema import SEAT_KEY, SEATS, SUBSCRIPTIONS
from seatsweep.scratch import materialize
from seatsweep.sources.store import Append, Change, Replace, Upsert
from seatsweep.streaming.base import StreamJob


class UsageIngest(StreamJob):
    """Appends valid pings to the usage log, dropping duplicates no matter how late they arrive.

    Ingested pings count as usage in the next audit. Rejected rows are quarantined with a reason.
    """

    inputs = ("usage_feed",)
    table = INGESTED_PINGS
    quarantine = "rejected_usage_pings"

    def changes(self, batch: DataFrame) -> Mapping[str, Change]:
        prepared = prepare_ping_batch(self.store, batch)
        self.marks = prepared.marks
        return {
            **prepared.changes,
            self.quarantine: Append(prepared.screened.dropna(subset="reason")),
        }


class DailyToolUsage(StreamJob):
    """Counts distinct pings and users per tool and day, accepting pings up to a week late.

    Lateness is based on each ping's ``received_at``, so the result is independent of processing
    time. Deduplication only looks up previously counted IDs within the batch's date range.
    """

    inputs = ("usage_feed",)
    table = "daily_tool_usage"
    counted = "daily_tool_usage_ids"
    set_aside = "untimely_pings"

    def transform(self, df: DataFrame) -> DataFrame:
        delay = F.datediff(utc_date("received_at"), "event_date")
        reason = first_matching_label(
            {"TOO_LATE": delay > pings.MAX_DELAY_DAYS, "FUTURE": delay < 0}
        )
        return pings.parse_pings(df).withColumn("reason", reason)

    def changes(self, batch: DataFrame) -> Mapping[str, Change]:
        subscriptions = self.rows_for(batch, SUBSCRIPTIONS.name, ["subscription_id"])
        tool_ids = subscriptions.select("subscription_id", "tool_id")
        matched_pings = materialize(batch.join(tool_ids, "subscription_id"))
        group_keys = ["tool_id", "event_date"]
        on_time = matched_pings.where(F.col("reason").isNull())
        new_ids = on_time.unpivot(
            group_keys, ["ping_id", "user_id"], "kind", "id"
        ).distinct()
        if self.counted in self.store:
            date_range = on_time.agg(F.min("event_date"), F.max("event_date")).first()
            counted_ids = self.store.read(self.counted).where(
                F.col("event_date").between(*date_range)
            )
            new_ids = anti_join_stored(new_ids, counted_ids, new_ids.columns)
        new_ids, new_id_files = self.write_now(self.counted, new_ids)
        increments = new_ids.groupBy(group_keys).agg(
            F.count_if(F.col("kind") == "ping_id").alias("pings"),
            F.count_if(F.col("kind") == "user_id").alias("active_users"),
        )
        totals = (
            union_by_name(
                [self.store.read_or_empty(self.table, like=increments), increments]
            )
            .groupBy(group_keys)
            .agg(
                F.sum("pings").alias("pings"),
                F.sum("active_users").alias("active_users"),
            )
        )
        return {
            self.table: Replace(totals),
            self.counted: Append(new_id_files),
            self.set_aside: Append(matched_pings.dropna(subset=["reason"])),
        }


class UnseatedUsage(StreamJob):
    """Upserts an alert per user who pings a cancelled subscription or one they have no seat on."""

    inputs = ("usage_feed",)
    table = "unseated_usage_alerts"
    evidence = "unseated_pings"

    def changes(self, batch: DataFrame) -> Mapping[str, Change]:
        unique_pings = (
            batch.dropna(subset=SEAT_KEY)
            .groupBy(*SEAT_KEY, "ping_id")
            .agg(
                F.min("received_at").alias("first"), F.max("received_at").alias("last")
            )
        )
        reason = first_matching_label(
            {CANCELLED: has_status(CANCELLED), "NO_SEAT": ~F.col("seated")}
        )
        classified = (
            mark_matches(
                unique_pings,
                self.rows_for(batch, SEATS.name, SEAT_KEY),
                SEAT_KEY,
                "seated",
            )
            .join(
                self.rows_for(batch, SUBSCRIPTIONS.name, ["subscription_id"]),
                "subscription_id",
            )
            .select(*unique_pings.columns, reason.alias("reason"))
        )
        flagged, flagged_files = self.write_now(
            self.evidence, classified.dropna(subset=["reason"])
        )
        alerts = (
            union_by_name([self.stored_for(flagged, self.evidence, SEAT_KEY), flagged])
            .groupBy(*SEAT_KEY, "reason")
            .agg(
                F.count_distinct("ping_id").alias("pings"),
                F.min("first").alias("first_received_at"),
                F.max("last").alias("last_received_at"),
            )
        )
        return {
            self.table: Upsert(alerts, SEAT_KEY),
            self.evidence: Append(flagged_files),
        }


class FeedHealth(StreamJob):
    """Counts total and invalid feed rows per hour, and the empty hours preceding each hour."""

    inputs = ("usage_feed",)
    table = "feed_health"
    is_stateful = True
    output_mode = "complete"

    def transform(self, df: DataFrame) -> DataFrame:
        has_ids = F.isnotnull("subscription_id") & F.isnotnull("user_id")
        delay = F.when(has_ids, F.datediff(utc_date("received_at"), pings.ping_date()))
        return (
            df.select(utc_hour("received_at").alias("hour_start"), delay.alias("delay"))
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(F.isnull("delay")).alias("broken_rows"),
                F.count_if(F.col("delay") > pings.MAX_DELAY_DAYS).alias("late_rows"),
                F.count_if(F.col("delay") < 0).alias("future_rows"),
            )
        )

    def changes(self, batch: DataFrame) -> Mapping[str, Change]:
        hourly_counts = (
            sort_within_groups(batch, ["hour_start"])
            .scan(last_heard=previous_value("hour_start"))
            .rows
        )
        seconds_apart = F.unix_seconds("hour_start") - F.unix_seconds("last_heard")
        gap_hours = F.zeroifnull(F.floor(seconds_apart / SECONDS_PER_HOUR) - 1)
        health = hourly_counts.select(
            *batch.columns, gap_hours.alias("silent_hours_before")
        )
        return {self.table: Replace(health)}
