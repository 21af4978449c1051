"""Idle seat and usage trends over time.

These are point-in-time metrics, so unlike the audit they ignore events after the reporting date.
They avoid joining the log to a date spine by reducing usage to the days on which counts change.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatsweep.functions.dates import add_months, month_end
from seatsweep.functions.frames import bit_mask, union_by_name
from seatsweep.functions.money import cost_of_seats, total_money
from seatsweep.operators.activity import sessionize_usage
from seatsweep.policy import IdleRule, mostly_idle
from seatsweep.schema import SEAT_KEY

RETURN_THRESHOLDS = (30, 60, 90)


def backfill_nightly_flags(
    seats: DataFrame, events: DataFrame, start_date: date, rule: IdleRule
) -> DataFrame:
    """Summarize each subscription's mostly idle nights from ``start_date`` to the as-of date."""
    window_days = rule.idle_days + 1
    lookback_start = IdleRule(start_date, rule.idle_days).cutoff
    events_in_range = events.where(
        F.col("event_date").between(lookback_start, rule.as_of)
    )
    seats = seats.select(
        *SEAT_KEY, F.greatest("assigned_at", F.lit(start_date)).alias("day")
    )

    in_use_from = F.greatest("day", "first_date")
    idle_from = F.least(F.date_add("last_date", window_days), "next_date")
    usage_deltas = (
        sessionize_usage(events_in_range, max_gap=window_days)
        .join(seats, SEAT_KEY)
        .where(in_use_from < idle_from)
        .select(
            "subscription_id",
            F.inline(
                F.array(
                    _build_daily_delta(in_use_from, idle_seats=-1),
                    _build_daily_delta(idle_from, idle_seats=1),
                )
            ),
        )
    )
    count_cols = ["total_seats", "idle_seats"]
    assignment_deltas = seats.withColumns(dict.fromkeys(count_cols, F.lit(1)))
    return (
        _accumulate_deltas(
            union_by_name([assignment_deltas, usage_deltas]),
            "subscription_id",
            count_cols,
            rule.as_of,
        )
        .where(mostly_idle())
        .groupBy("subscription_id")
        .agg(
            F.min("day").alias("first_night"),
            F.max("last_day").alias("last_night"),
            F.sum(F.datediff("last_day", "day") + 1).alias("nights"),
        )
    )


def monthly_waste_trend(
    subscriptions: DataFrame,
    tools: DataFrame,
    seats: DataFrame,
    events: DataFrame,
    rules: Sequence[IdleRule],
) -> DataFrame:
    """Compute seats, idle seats and waste per category on each rule's date, at current prices."""
    event_date = F.col("event_date")
    window_filters = [event_date.between(rule.cutoff, rule.as_of) for rule in rules]
    start_date = min(rule.cutoff for rule in rules)
    end_date = max(rule.as_of for rule in rules)
    usage_flags = (
        events.where(event_date.between(start_date, end_date))
        .groupBy(SEAT_KEY)
        .agg(
            *(
                F.bool_or(cond).alias(f"used_{index}")
                for index, cond in enumerate(window_filters)
            )
        )
    )

    def count_seats(index: int, rule: IdleRule) -> Column:
        is_assigned = F.col("assigned_at") <= rule.as_of
        return F.struct(
            F.lit(rule.as_of).alias("month_end"),
            F.count_if(is_assigned).alias("total_seats"),
            F.count_if(is_assigned & ~F.col(f"used_{index}").eqNullSafe(True)).alias(
                "idle_seats"
            ),
        )

    return (
        seats.join(usage_flags, SEAT_KEY, "left")
        .groupBy("subscription_id")
        .agg(
            F.array(*(count_seats(i, rule) for i, rule in enumerate(rules))).alias(
                "counts"
            )
        )
        .join(subscriptions, "subscription_id")
        .join(tools, "tool_id")
        .select("category", "monthly_cost", "seats_purchased", F.inline("counts"))
        .where(F.col("total_seats") > 0)
        .groupBy("month_end", "category")
        .agg(
            F.sum("total_seats").alias("total_seats"),
            F.sum("idle_seats").alias("idle_seats"),
            total_money(cost_of_seats(F.col("idle_seats"))).alias("wasted_spend"),
        )
    )


def rolling_active_users(
    events: DataFrame, subscriptions: DataFrame, start_date: date, rule: IdleRule
) -> DataFrame:
    """Count exact distinct users per tool and day over rolling 1-day, 7-day and idle windows.

    Each active day counts its user until the window expires or their next active day, which turns
    the distinct counts into running sums. Active days are packed into 64-bit masks for the join.
    """
    window_days = {
        "users_today": 1,
        "users_week": 7,
        "users_window": rule.idle_days + 1,
    }
    min_date = start_date - timedelta(max(window_days.values()) - 1)
    day_offset = F.datediff("event_date", F.lit(min_date))
    keys = ["tool_id", "user_id"]
    active_days = (
        events.where(F.col("event_date").between(min_date, rule.as_of))
        .groupBy(*SEAT_KEY, F.shiftright(day_offset, 6).alias("block"))
        .agg(bit_mask(day_offset.bitwiseAND(63)).alias("mask"))
        .join(subscriptions, "subscription_id")
        .groupBy(*keys, "block")
        .agg(F.bit_or("mask").alias("mask"))
        .repartition(*keys)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .where(F.bit_get("mask", "bit") == 1)
        .select(
            *keys,
            F.date_add(F.lit(min_date), F.col("block") * 64 + F.col("bit")).alias(
                "day"
            ),
        )
        .withColumn(
            "next_day", F.lead("day").over(Window.partitionBy(keys).orderBy("day"))
        )
    )
    zero_deltas = dict.fromkeys(window_days, 0)
    delta_exprs = [
        _build_daily_delta(F.col("day"), **dict.fromkeys(window_days, 1))
    ] + [
        _build_daily_delta(
            F.least(F.date_add("day", days), "next_day"), **{**zero_deltas, col: -1}
        )
        for col, days in window_days.items()
    ]
    deltas = active_days.select("tool_id", F.inline(F.array(*delta_exprs)))
    report_dates = F.sequence(F.greatest("day", F.lit(start_date)), "last_day")
    return (
        _accumulate_deltas(deltas, "tool_id", list(window_days), rule.as_of)
        .where((F.col("users_window") > 0) & (F.col("last_day") >= start_date))
        .select("tool_id", F.explode(report_dates).alias("report_date"), *window_days)
    )


def idle_return_rates(
    subscriptions: DataFrame,
    seats: DataFrame,
    events: DataFrame,
    as_of: date,
    thresholds: Sequence[int] = RETURN_THRESHOLDS,
) -> DataFrame:
    """Compute idle period counts and reactivation rates of used seats, per tool and threshold."""
    idle_from = F.date_add("last_date", F.col("idle_days") + 1)
    inactive_until = F.coalesce(F.date_sub("next_date", 1), F.lit(as_of))
    return (
        sessionize_usage(
            events.where(F.col("event_date") <= as_of), max_gap=min(thresholds) + 1
        )
        .join(seats, SEAT_KEY)
        .withColumn("idle_days", F.explode(F.lit(list(thresholds))))
        .where(idle_from <= inactive_until)
        .groupBy("subscription_id", "idle_days")
        .agg(
            F.count("*").alias("spells"), F.count("next_date").alias("returned_spells")
        )
        .join(subscriptions, "subscription_id")
        .groupBy("tool_id", "idle_days")
        .agg(
            F.sum("spells").alias("spells"),
            F.sum("returned_spells").alias("returned_spells"),
        )
        .withColumn("return_rate", F.col("returned_spells") / F.col("spells"))
    )


def seat_cohort_retention(
    seats: DataFrame, events: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Compute the share of seats used each month, for recent cohorts by assignment month."""
    last_month = as_of.replace(day=1)
    date_range = (add_months(last_month, 1 - months), month_end(as_of))
    cohort_seats = seats.where(F.col("assigned_at").between(*date_range)).withColumn(
        "cohort_month", F.trunc("assigned_at", "month")
    )

    def get_cohort_age(month: Column) -> Column:
        return F.months_between(month, "cohort_month").cast("int")

    used_seat_counts = (
        events.where(F.col("event_date").between(*date_range))
        .groupBy(*SEAT_KEY, F.trunc("event_date", "month").alias("month"))
        .agg(F.max("event_date").alias("last_date"))
        .join(cohort_seats, SEAT_KEY)
        .where(F.col("last_date") >= F.col("assigned_at"))
        .groupBy("cohort_month", get_cohort_age(F.col("month")).alias("months_since"))
        .agg(F.count("*").alias("used_seats"))
    )
    cohort_ages = F.explode(F.sequence(F.lit(0), get_cohort_age(F.lit(last_month))))
    return (
        cohort_seats.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_seats"))
        .withColumn("months_since", cohort_ages)
        .join(used_seat_counts, ["cohort_month", "months_since"], "left")
        .fillna(0, ["used_seats"])
        .withColumn("used_share", F.col("used_seats") / F.col("cohort_seats"))
    )


def _build_daily_delta(day: Column, **deltas: int) -> Column:
    """Build a struct of a date and the count deltas that take effect on it."""
    return F.struct(
        day.alias("day"), *(F.lit(delta).alias(col) for col, delta in deltas.items())
    )


def _accumulate_deltas(
    deltas: DataFrame, key: str, count_cols: Sequence[str], end_date: date
) -> DataFrame:
    """Convert deltas to running totals, each valid from ``day`` through ``last_day``.

    Deltas are pre-aggregated by day, so the window processes at most one row per key and day.
    """
    window = Window.partitionBy(key).orderBy("day")
    last_day = F.coalesce(F.date_sub(F.lead("day").over(window), 1), F.lit(end_date))
    return (
        deltas.where(F.col("day") <= end_date)
        .groupBy(key, "day")
        .agg(*(F.sum(col).alias(col) for col in count_cols))
        .withColumns({col: F.sum(col).over(window) for col in count_cols})
        .withColumn("last_day", last_day)
    )
