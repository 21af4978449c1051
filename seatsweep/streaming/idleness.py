"""Streaming jobs that track seat usage and idleness."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import union_by_name
from seatsweep.functions.money import cost_of_seats
from seatsweep.operators import activity, pings
from seatsweep.policy import should_flag_for_review
from seatsweep.schema import DATE, SEAT_KEY, SEATS, SUBSCRIPTIONS
from seatsweep.scratch import materialize
from seatsweep.sources.store import Change, Replace, Upsert
from seatsweep.sources.tables import DELETED
from seatsweep.streaming.base import StreamJob


class SeatLastUsed(StreamJob):
    """Tracks each seat's last-used date and event count. Only seats with new events are upserted.

    No deduplication is needed: ``event_id`` is the log's primary key and each file is read once.
    """

    inputs = ("usage_events",)
    table = "live_seat_use"
    is_stateful = True
    output_mode = "update"

    def opening_tables(self) -> Mapping[str, Change]:
        defaults = {
            "last_used_date": F.lit(None).cast(DATE),
            "event_count": F.lit(0).cast("bigint"),
        }
        return {
            self.table: Replace(self.store.seats.select(SEAT_KEY).withColumns(defaults))
        }

    def transform(self, df: DataFrame) -> DataFrame:
        return df.groupBy(SEAT_KEY).agg(
            F.max("event_date").alias("last_used_date"),
            F.count("*").alias("event_count"),
        )

    def changes(self, batch: DataFrame) -> Mapping[str, Change]:
        seats = self.rows_for(batch, SEATS.name, SEAT_KEY)
        return {self.table: Upsert(batch.join(seats, SEAT_KEY, "left_semi"), SEAT_KEY)}


class IdleWaste(StreamJob):
    """Maintains each subscription's idle seats, wasted spend and review flag under a fixed rule.

    The usage log is scanned once to find the initial idle seats. After that, a ping can only
    reactivate a seat, which deletes it from the idle seats table and updates its subscription's row.
    """

    inputs = ("usage_feed",)
    table = "live_idle_waste"
    idle_seats = "live_idle_seats"
    depends_on_rule = True

    def opening_tables(self) -> Mapping[str, Change]:
        states = activity.current_seat_states(self.store, self.rule)
        states = materialize(states.select(*SEAT_KEY, "in_use"))
        return {
            self.table: Replace(
                _build_waste_report(
                    activity.count_seats(states), self.store.subscriptions
                )
            ),
            self.idle_seats: Replace(states.where(~F.col("in_use")).select(SEAT_KEY)),
        }

    def transform(self, df: DataFrame) -> DataFrame:
        return pings.parse_pings(df)

    def changes(self, batch: DataFrame) -> Mapping[str, Change]:
        recent_usage = activity.get_recent_usage(batch, self.rule)
        reactivated = materialize(self.store.read(self.idle_seats, only=recent_usage))
        reactivated_counts = reactivated.groupBy("subscription_id").count()
        still_idle = (F.col("idle_seats") - F.col("count")).alias("idle_seats")
        seat_counts = (
            self.store.read(
                self.table, only=reactivated_counts.select("subscription_id")
            )
            .join(reactivated_counts, "subscription_id")
            .select("subscription_id", "total_seats", still_idle)
        )
        subscriptions = self.rows_for(
            reactivated, SUBSCRIPTIONS.name, ["subscription_id"]
        )
        return {
            self.table: Upsert(
                _build_waste_report(seat_counts, subscriptions), ["subscription_id"]
            ),
            self.idle_seats: Upsert(
                reactivated.withColumn(DELETED, F.lit(True)), SEAT_KEY
            ),
        }


class IdleAlerts(StreamJob):
    """Maintains an alert for every gap in a seat's usage that exceeds the idle threshold.

    State is a table of each seat's sessions from `activity.sessionize_usage`: two dates per
    threshold-length period with usage, and nothing for usage without a seat. A seat's alerts are
    recomputed whenever it has new events, so late events correct or retract them.
    """

    inputs = ("usage_events",)
    table = "idle_alerts"
    stretches = "seat_usage_stretches"
    depends_on_rule = True

    def transform(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("event_date") <= self.rule.as_of).select(
            *SEAT_KEY, "event_date"
        )

    def changes(self, batch: DataFrame) -> Mapping[str, Change]:
        seats = materialize(self.rows_for(batch, SEATS.name, SEAT_KEY).select(SEAT_KEY))
        if self.stretches in self.store:
            boundary_dates = F.explode(F.array("first_date", "last_date")).alias(
                "event_date"
            )
            stored_dates = self.store.read(self.stretches, only=seats).select(
                *SEAT_KEY, boundary_dates
            )
            batch = union_by_name([batch, stored_dates])
        sessions = materialize(
            activity.sessionize_usage(batch, self.rule.idle_days).join(seats, SEAT_KEY)
        )
        idle_from = F.date_add("last_date", self.rule.idle_days + 1)
        gap_end = F.coalesce(F.date_sub("next_date", 1), F.lit(self.rule.as_of))
        alerts = sessions.where(idle_from <= gap_end).select(
            *SEAT_KEY,
            F.col("last_date").alias("last_used_date"),
            idle_from.alias("idle_from"),
            F.col("next_date").alias("resumed_on"),
        )
        tombstones = seats.withColumn(DELETED, F.lit(True))
        return {
            self.table: Upsert(union_by_name([alerts, tombstones]), SEAT_KEY),
            self.stretches: Upsert(sessions.drop("next_date"), SEAT_KEY),
        }


def _build_waste_report(seat_counts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    return seat_counts.join(subscriptions, "subscription_id").select(
        *seat_counts.columns,
        cost_of_seats(F.col("idle_seats")).alias("wasted_spend"),
        should_flag_for_review().alias("would_flag"),
    )
