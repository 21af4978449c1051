"""Compute nightly seat counts and subscription statuses for a date range in a single pass.

Two bitmasks per seat encode the nights on which it is assigned and the nights on which it counts
as used. The usage log is therefore read and shuffled once, however many nights are backfilled.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatsweep.functions.dates import utc_date
from seatsweep.functions.frames import mark_matches, union_by_name
from seatsweep.operators.subscription_log import latest_value
from seatsweep.policy import ACTIVE, UNDER_REVIEW, mostly_idle
from seatsweep.schema import SEAT_KEY

MAX_NIGHTS = 31
_NIGHT_KEY = ["subscription_id", "night_no"]


@dataclass(frozen=True)
class NightRange:
    """A range of at most `MAX_NIGHTS` consecutive nights, indexed from 0 by ``night_no``."""

    first: date
    count: int

    def numbered(self, df: DataFrame, time_column: str) -> DataFrame:
        """Add ``night_no`` by UTC date (negative before the range) and drop rows past the range."""
        night_no = F.datediff(utc_date(time_column), F.lit(self.first))
        return df.withColumn("night_no", night_no).where(F.col("night_no") < self.count)

    def each(self) -> Column:
        """Return a generator expression that produces one row per ``night_no``."""
        return F.explode(F.sequence(F.lit(0), F.lit(self.count - 1))).alias("night_no")

    def from_on(self, night_no: Column) -> Column:
        """Return a bitmask covering ``night_no`` and all later nights in the range."""
        full_mask = F.lit((1 << self.count) - 1).cast("bigint")
        shift = F.least(F.greatest(night_no, F.lit(0)), F.lit(self.count))
        return F.call_function("shiftleft", full_mask, shift).bitwiseAND(full_mask)


def nightly_seat_counts(
    seats: DataFrame,
    changes: DataFrame,
    events: DataFrame,
    nights: NightRange,
    idle_days: int,
) -> DataFrame:
    """Compute ``total_seats`` and ``idle_seats`` per subscription and night.

    ``changes`` must contain only effective changes, as each toggles whether its seat exists. An
    event counts as usage from its arrival (``night_no``) until ``idle_days`` after ``event_date``.
    """
    known_mask = nights.from_on(F.col("night_no"))
    expired_mask = nights.from_on(
        F.datediff("event_date", F.lit(nights.first)) + idle_days + 1
    )
    mask_dfs = [
        seats.select(*SEAT_KEY, nights.from_on(F.lit(0)).alias("flip")),
        changes.select(*SEAT_KEY, known_mask.alias("flip")),
        events.select(
            *SEAT_KEY, known_mask.bitwiseAND(F.bitwise_not(expired_mask)).alias("use")
        ),
    ]
    is_assigned, is_used = (
        F.getbit(mask, F.col("night_no")) == 1 for mask in ("held", "used")
    )
    return (
        union_by_name(mask_dfs)
        .groupBy(SEAT_KEY)
        .agg(
            F.bit_xor("flip").alias("held"), F.zeroifnull(F.bit_or("use")).alias("used")
        )
        .select("*", nights.each())
        .where(is_assigned)
        .groupBy(_NIGHT_KEY)
        .agg(
            F.count("*").alias("total_seats"), F.count_if(~is_used).alias("idle_seats")
        )
    )


def nightly_subscriptions(
    subscriptions: DataFrame,
    seat_counts: DataFrame,
    emptied: DataFrame,
    updates: DataFrame,
    nights: NightRange,
) -> DataFrame:
    """Return a nightly snapshot of each subscription, with ``newly_flagged`` and ``changed``.

    Within a night, removal of the last seat (``emptied``) applies first, then cost and status
    ``updates``, then the audit. A subscription last set to active therefore stays active until
    the first night from then on when it is mostly idle.
    """
    night = F.col("night_no")
    window = Window.partitionBy("subscription_id").orderBy(night)
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    latest_updates = updates.groupBy(_NIGHT_KEY).agg(
        latest_value("monthly_cost").alias("new_cost"),
        latest_value("status").alias("new_status"),
    )
    assigned_status = F.coalesce(
        "new_status",
        F.when(F.col("emptied"), UNDER_REVIEW),
        F.when(night == 0, F.col("status")),
    )
    history_columns = {
        "last_given": F.last(assigned_status, ignorenulls=True).over(cumulative),
        "given_on": F.max(F.when(assigned_status.isNotNull(), night)).over(cumulative),
        "last_idle_on": F.coalesce(
            F.max(F.when(mostly_idle(), night)).over(preceding), F.lit(-1)
        ),
        "monthly_cost": F.coalesce(
            F.last("new_cost", True).over(cumulative), "monthly_cost"
        ),
    }
    was_active = F.col("last_given") == ACTIVE
    was_flagged = was_active & (F.col("last_idle_on") >= F.col("given_on"))
    newly_flagged = was_active & ~was_flagged & mostly_idle()
    is_updated = F.isnotnull("new_cost") | F.isnotnull("new_status")
    outcome_columns = {
        "status": F.when(was_flagged | newly_flagged, UNDER_REVIEW).otherwise(
            F.col("last_given")
        ),
        "newly_flagged": newly_flagged,
        "changed": newly_flagged | is_updated | F.col("emptied"),
    }
    night_spine = subscriptions.select("*", nights.each())
    return (
        mark_matches(
            night_spine, emptied.select(_NIGHT_KEY).distinct(), _NIGHT_KEY, "emptied"
        )
        .join(latest_updates, _NIGHT_KEY, "left")
        .join(seat_counts, _NIGHT_KEY, "left")
        .fillna(0, ["total_seats", "idle_seats"])
        .withColumns(history_columns)
        .withColumns(outcome_columns)
        .select(
            *night_spine.columns,
            "total_seats",
            "idle_seats",
            "newly_flagged",
            "changed",
        )
    )
