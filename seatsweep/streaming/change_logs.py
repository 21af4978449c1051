"""Streaming jobs over the change logs, where late data can invalidate earlier results.

Each job stores its input history in a table and recomputes only the seats or subscriptions affected
by a batch. Logs are applied to a snapshot of the tables taken when the job first started.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatsweep.functions.dates import utc_date
from seatsweep.functions.frames import skew_semi_join, union_by_name
from seatsweep.functions.money import total_money
from seatsweep.functions.ordering import sort_within_groups, next_value, running_sum
from seatsweep.operators import seat_log
from seatsweep.operators.subscription_log import latest_value
from seatsweep.policy import CANCELLED, UNDER_REVIEW, has_status
from seatsweep.schema import (
    DATE,
    MONEY,
    SEAT_KEY,
    SEATS,
    SUBSCRIPTIONS,
    TEAM_TOOL_KEY,
    USERS,
)
from seatsweep.scratch import materialize
from seatsweep.sources.store import Append, Change, Replace, Upsert
from seatsweep.sources.tables import DELETED, TableFiles
from seatsweep.streaming.base import StreamJob

ACTIVATION_PERIOD = timedelta(hours=168)

_SUBSCRIPTION_KEY = ["subscription_id"]
# Maps each spend summary column to its status filter (None includes all statuses).
_STATUS_BY_SPEND_COLUMN = {
    "total_monthly_spend": None,
    "flagged_monthly_spend": UNDER_REVIEW,
    "cancelled_monthly_spend": CANCELLED,
}


class LastSeatFlags(StreamJob):
    """Records each removal of a subscription's last seat and flags the subscription for review.

    If a late assignment shows that the subscription was never empty, the record is retracted. The
    previous status is then restored, unless the status has been changed in the meantime.
    """

    inputs = ("seat_changes",)
    table = "last_seat_removals"
    log = "streamed_seat_changes"
    replaced = "statuses_before_last_seat_flags"
    opening_seats = "seats_before_seat_stream"
    opening_subscriptions = "subscriptions_before_seat_stream"

    def opening_tables(self) -> Mapping[str, Change]:
        status_schema = self.store.subscriptions.select(
            "subscription_id", "status"
        ).schema
        return {
            self.replaced: Replace(TableFiles(status_schema)),
            self.opening_seats: Replace(self.store.files(SEATS.name)),
            self.opening_subscriptions: Replace(self.store.files(SUBSCRIPTIONS.name)),
        }

    def changes(self, batch_df: DataFrame) -> Mapping[str, Change]:
        subscriptions = self.rows_for(
            batch_df, self.opening_subscriptions, _SUBSCRIPTION_KEY
        )
        users = self.rows_for(batch_df, USERS.name, ["user_id"])
        validated = seat_log.validate_seat_changes(batch_df, subscriptions, users)
        new_changes, new_files = self.write_now(
            self.log, validated.where(F.isnull("reason")).drop("reason")
        )

        seats = self.rows_for(new_changes, self.opening_seats, _SUBSCRIPTION_KEY)
        change_log = union_by_name(
            [self.stored_for(new_changes, self.log, _SUBSCRIPTION_KEY), new_changes]
        )
        removals = materialize(
            seat_log.last_seat_removals(
                seats, seat_log.effective_changes(seats, change_log)
            )
        )
        affected_keys = new_changes.select(_SUBSCRIPTION_KEY).distinct()
        tombstones = affected_keys.withColumn(DELETED, F.lit(True))
        return {
            self.table: Upsert(
                union_by_name([removals, tombstones]), _SUBSCRIPTION_KEY
            ),
            self.log: Append(new_files),
            **self._status_changes(removals, affected_keys),
        }

    def _status_changes(
        self, removals: DataFrame, affected_keys: DataFrame
    ) -> Mapping[str, Change]:
        """Flag subscriptions with a new removal record, and unflag those with none remaining."""
        records = removals.withColumn("is_current", F.lit(True))
        if self.table in self.store:
            records = union_by_name(
                [records, self.store.read(self.table, only=affected_keys)]
            )
        current_count = F.col("now")
        previous_count = F.col("before")
        is_flagged = has_status(UNDER_REVIEW)
        saved_statuses = self.store.read(self.replaced, only=affected_keys).toDF(
            "subscription_id", "replaced"
        )
        # Don't re-flag a subscription this stream has flagged, so its saved status is preserved.
        should_flag = (current_count > previous_count) & (
            (previous_count == 0) | ~is_flagged
        )
        transitions = materialize(
            records.groupBy(_SUBSCRIPTION_KEY)
            .agg(F.count("is_current"), F.count_if(F.isnull("is_current")))
            .toDF("subscription_id", "now", "before")
            .join(
                self.store.read(SUBSCRIPTIONS.name, only=affected_keys),
                _SUBSCRIPTION_KEY,
            )
            .where(should_flag | ((current_count == 0) & is_flagged))
            .join(saved_statuses, _SUBSCRIPTION_KEY, "left")
        )
        new_status = F.when(should_flag, UNDER_REVIEW).otherwise(F.col("replaced"))
        updated = transitions.withColumn("status", new_status).select(
            SUBSCRIPTIONS.columns
        )
        statuses_to_save = transitions.where(should_flag).select(
            "subscription_id", "status"
        )
        return {
            SUBSCRIPTIONS.name: Upsert(updated, _SUBSCRIPTION_KEY),
            self.replaced: Upsert(statuses_to_save, _SUBSCRIPTION_KEY),
        }


class SeatActivation(StreamJob):
    """Matches each seat assignment with the seat's first ping within the following week.

    Assignments and pings are merged into one timeline per seat, so each assignment checks only the
    next ping; a range join would match every ping in that week. Each batch reprocesses only the
    part of the timeline within a week of its own time range.
    """

    inputs = ("seat_changes", "usage_feed")
    table = "seat_activation"
    timeline = "seat_timeline"

    def transform(self, df: DataFrame) -> DataFrame:
        event_micros = F.unix_micros(F.coalesce("changed_at", "received_at"))
        return (
            df.where(
                seat_log.has_change_type(seat_log.ASSIGN) | F.isnotnull("received_at")
            )
            .dropna(subset=SEAT_KEY)
            .select("change_id", *SEAT_KEY, event_micros.alias("at"))
        )

    def changes(self, batch_df: DataFrame) -> Mapping[str, Change]:
        event_ts = F.col("at")
        is_assignment = F.isnotnull("change_id")
        period_micros = ACTIVATION_PERIOD // timedelta(microseconds=1)
        batch_df, batch_files = self.write_now(self.timeline, batch_df)
        min_ts, max_ts = batch_df.agg(
            F.zeroifnull(F.min(event_ts)), F.zeroifnull(F.max(event_ts))
        ).first()
        history = self.stored_for(batch_df, self.timeline, SEAT_KEY).where(
            event_ts.between(min_ts - period_micros, max_ts + period_micros)
            & ~(is_assignment & (event_ts > max_ts))
        )
        timeline = union_by_name([history, batch_df])
        assigned_seat_events = (
            skew_semi_join(timeline, timeline.where(is_assignment), SEAT_KEY)
            .distinct()
            .withColumn("pinged_at", F.when(~is_assignment, event_ts))
        )
        first_ping = F.when(
            F.col("next_ping") - event_ts <= period_micros,
            F.timestamp_micros("next_ping"),
        )
        activations = (
            sort_within_groups(
                assigned_seat_events,
                [event_ts, F.asc_nulls_last("change_id")],
                within=SEAT_KEY,
            )
            .scan(next_ping=next_value("pinged_at"))
            .rows.where(is_assignment)
            .select(
                "change_id",
                *SEAT_KEY,
                F.timestamp_micros(event_ts).alias("changed_at"),
                first_ping.alias("first_ping_at"),
                first_ping.isNotNull().alias("activated"),
            )
        )
        return {
            self.table: Upsert(activations, ["change_id"]),
            self.timeline: Append(batch_files),
        }


class SpendSummary(StreamJob):
    """Maintains end-of-day total, flagged and cancelled monthly spend for each day with changes.

    The summary is a running sum of daily deltas. Each batch retracts the previous deltas of the
    affected subscriptions and adds the recomputed ones, so a late change corrects its own day and
    all later days without recomputing other subscriptions.
    """

    inputs = ("subscription_changes",)
    table = "daily_spend"
    log = "streamed_subscription_changes"
    movements = "daily_spend_movements"
    opening_subscriptions = "subscriptions_before_spend_stream"

    def opening_tables(self) -> Mapping[str, Change]:
        snapshot = self.store.subscriptions.withColumn(
            "change_day", F.lit(None).cast(DATE)
        )
        return {
            self.opening_subscriptions: Replace(self.store.files(SUBSCRIPTIONS.name)),
            self.movements: Replace(_sum_by_day(_with_spend_columns(snapshot))),
        }

    def changes(self, batch_df: DataFrame) -> Mapping[str, Change]:
        state_cols = ["subscription_id", "monthly_cost", "status"]
        snapshot = self.store.read(self.opening_subscriptions)
        keyed_changes = batch_df.join(
            snapshot.select("subscription_id", *TEAM_TOOL_KEY), TEAM_TOOL_KEY
        )
        new_changes, new_files = self.write_now(
            self.log, keyed_changes.select(*state_cols, *seat_log.CHANGE_ORDER)
        )

        history = union_by_name(
            [
                snapshot.select(state_cols),
                self.store.read_or_empty(self.log, like=new_changes),
            ]
        )
        affected_history = skew_semi_join(history, new_changes, _SUBSCRIPTION_KEY)
        signed_logs = union_by_name(
            [
                affected_history.withColumn("sign", F.explode(F.lit([-1, 1]))),
                new_changes,
            ]
        ).fillna({"sign": 1})
        merged_deltas = _sum_by_day(
            union_by_name(
                [self.store.read(self.movements), _daily_spend_deltas(signed_logs)]
            )
        )
        deltas, delta_files = self.write_now(self.movements, merged_deltas)

        # The initial spend has a null change_day, so it sorts first.
        running_sums = {
            f"{name}_so_far": running_sum(F.col(name))
            for name in _STATUS_BY_SPEND_COLUMN
        }
        daily_totals = (
            sort_within_groups(deltas, ["change_day"]).scan(**running_sums).rows
        )
        summary = daily_totals.select(
            "change_day",
            *(
                F.col(f"{name}_so_far").cast(MONEY).alias(name)
                for name in _STATUS_BY_SPEND_COLUMN
            ),
        )
        return {
            self.table: Replace(summary.dropna(subset=["change_day"])),
            self.movements: Replace(delta_files),
            self.log: Append(new_files),
        }


def _daily_spend_deltas(signed_logs: DataFrame) -> DataFrame:
    """Compute each subscription's daily spend deltas, multiplied by the ``sign`` of its log."""
    day_window = Window.partitionBy("subscription_id", "sign").orderBy("change_day")
    value_cols = ("monthly_cost", "status")
    end_of_day_state = (
        signed_logs.groupBy(
            "subscription_id", "sign", utc_date("changed_at").alias("change_day")
        )
        .agg(*(latest_value(name).alias(name) for name in value_cols))
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(day_window)
                for name in value_cols
            }
        )
    )
    return _with_spend_columns(end_of_day_state).withColumns(
        {
            name: F.col("sign")
            * (F.col(name) - F.zeroifnull(F.lag(name).over(day_window)))
            for name in _STATUS_BY_SPEND_COLUMN
        }
    )


def _with_spend_columns(subscriptions: DataFrame) -> DataFrame:
    cost = F.col("monthly_cost")
    return subscriptions.withColumns(
        {
            name: F.when(has_status(status), cost).otherwise(0) if status else cost
            for name, status in _STATUS_BY_SPEND_COLUMN.items()
        }
    )


def _sum_by_day(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("change_day").agg(
        *(total_money(name).alias(name) for name in _STATUS_BY_SPEND_COLUMN)
    )
