"""Forecast idle seats and active user counts one idle period ahead.

Both models train on point-in-time snapshots: features use only data available on the snapshot
date, and labels come from the following period. The last training period ends on the prediction
date, so no later data leaks into training or scoring.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import bit_mask
from seatsweep.models.training import (
    LinearModel,
    feature_array,
    fit_linear,
    linear_score,
    predict_probability,
)
from seatsweep.policy import IdleRule
from seatsweep.schema import SEAT_KEY
from seatsweep.scratch import materialize

# Smoothing term added to a seat's usage span, so a single busy day doesn't inflate its daily rate.
_USAGE_RATE_PRIOR_DAYS = 14
# A seat or subscription that has missed more than this many expected events has probably churned.
_CHURN_MISSED_EVENTS_THRESHOLD = 6


@dataclass(frozen=True)
class ForecastConfig:
    """Settings for forecasting the ``period_days`` after ``today`` from earlier periods.

    Training uses every period in the log that has an earlier one to derive features from, or only
    the latest ``training_periods`` of them if set.
    """

    today: date
    period_days: int
    training_periods: int | None = None

    @classmethod
    def backtest(
        cls, rule: IdleRule, training_periods: int | None = None
    ) -> ForecastConfig:
        """Configure a forecast of the rule's window from the day before it, so actuals are known."""
        return cls(
            rule.cutoff - timedelta(days=1), rule.idle_days + 1, training_periods
        )


def build_usage_snapshots(events: DataFrame, config: ForecastConfig) -> DataFrame:
    """Summarize usage per subscription and user as of today and each training ``viewpoint`` date.

    Only the label ``used_next`` (any usage in the following period) looks ahead. The ``days_since``
    columns are null for users with no prior usage. The log is first aggregated to one row per seat
    and period, so additional snapshots need no extra scans.
    """
    period_days = config.period_days
    days_ago = F.datediff(F.lit(config.today), "event_date")
    day_of_period = F.pmod(days_ago, period_days)
    # A period is keyed by how many days before today it ends; the forecast period's key is negative.
    periods = materialize(
        events.where(F.col("event_date") <= config.today + timedelta(period_days))
        .groupBy(*SEAT_KEY, (days_ago - day_of_period).alias("end"))
        .agg(
            F.min(days_ago).alias("latest"),
            F.max(days_ago).alias("earliest"),
            F.count("*").alias("events"),
            bit_mask(F.when(day_of_period < 64, day_of_period)).alias("days"),
        )
    )
    # Safe to collect: the number of periods is bounded by the log's date range.
    past_ends = sorted(
        end for (end,) in periods.select("end").distinct().collect() if end >= 0
    )
    snapshot_offsets = [
        0,
        *(end + period_days for end in past_ends[:-1][: config.training_periods]),
    ]

    offset = F.col("back")
    past_periods = F.col("past")

    def merge_day_mask(mask: Column, period: Column) -> Column:
        shift = period["end"] - offset
        shifted = F.when(
            shift < 64, F.call_function("shiftleft", period["days"], shift)
        )
        return mask.bitwiseOR(F.zeroifnull(shifted))

    zero = F.lit(0).cast("bigint")
    summary = F.struct("end", "latest", "earliest", "events", "days")
    return (
        periods.groupBy(SEAT_KEY)
        .agg(F.collect_list(summary).alias("periods"), F.max("end").alias("oldest"))
        .withColumn("back", F.explode(F.lit(snapshot_offsets)))
        .where(offset <= F.col("oldest") + period_days)
        .withColumn("past", F.filter("periods", lambda period: period["end"] >= offset))
        .select(
            *SEAT_KEY,
            F.date_sub(F.lit(config.today), offset).alias("viewpoint"),
            (F.array_min(past_periods["latest"]) - offset).alias("days_since_use"),
            (F.array_max(past_periods["earliest"]) - offset).alias(
                "days_since_first_use"
            ),
            F.aggregate(past_periods["events"], zero, lambda acc, x: acc + x).alias(
                "events"
            ),
            F.aggregate(past_periods, zero, merge_day_mask).alias("recent_days"),
            F.array_contains("periods.end", offset - period_days).alias("used_next"),
        )
        .transform(_with_usage_rate)
    )


def predict_idle_seats(
    seats: DataFrame, events: DataFrame, config: ForecastConfig, model_path: str
) -> DataFrame:
    """Predict ``idle_risk``, the probability of no usage next period, for each seat in use today.

    The model improves on ``days_since_use`` by accounting for usage frequency: a gap matters more
    for a daily user than an occasional one. It is saved to ``model_path`` and reloaded for scoring.
    """
    days_since_use = F.col("days_since_use")
    missed_events = F.col("missed_events")
    features = feature_array(
        days_since_use,
        F.log1p(days_since_use),
        *(F.log1p(_count_active_days(lookback_days)) for lookback_days in (14, 30, 61)),
        F.log("events_per_day"),
        F.log1p(missed_events),
        F.least(missed_events, F.lit(2 * _CHURN_MISSED_EVENTS_THRESHOLD)),
        F.log1p(F.least("days_since_first_use", F.lit(180))),
    )
    examples = materialize(
        build_usage_snapshots(events, config)
        .where(days_since_use < config.period_days)
        .join(seats, SEAT_KEY)
        .select(
            *SEAT_KEY,
            days_since_use,
            (~F.col("used_next")).alias("went_idle"),
            (F.col("viewpoint") == config.today).alias("is_current"),
            features,
        )
    )
    model = fit_linear(
        examples.where(~F.col("is_current")), F.col("went_idle"), "binomial"
    )
    if model is not None:
        model.save(model_path)
        model = LinearModel.load(model_path)
    return examples.where("is_current").select(
        *SEAT_KEY,
        days_since_use,
        "went_idle",
        predict_probability(model).alias("idle_risk"),
    )


def forecast_seat_demand(events: DataFrame, config: ForecastConfig) -> DataFrame:
    """Forecast each subscription's active users in the next period as ``forecast_users``.

    Fits a linear model in log space so small and large subscriptions carry equal weight. Falls
    back to the recent user count if there are no earlier periods to train on.
    """
    days_since_use = F.col("days_since_use")
    period_days = config.period_days
    return_probability = 1 - F.exp(-period_days * F.col("events_per_day"))
    user_counts = {
        "users_so_far": F.count(days_since_use),
        "recent_users": F.count_if(days_since_use < period_days),
        "users_of_last_month": F.count_if(days_since_use < 30),
        "users_of_last_fortnight": F.count_if(days_since_use < 14),
        "new_users": F.count_if(F.col("days_since_first_use") < period_days),
        "regular_users": F.count_if(_count_active_days(61) >= 3),
        "expected_back": F.sum(F.when(~_is_churned(), return_probability).otherwise(0)),
    }
    rollout_recency = F.exp(-F.col("days_since_first_use") / _USAGE_RATE_PRIOR_DAYS)
    log_churned_users = F.when(_is_churned(), F.log1p("recent_users")).otherwise(0)
    features = feature_array(
        *map(F.log1p, user_counts), rollout_recency, log_churned_users
    )
    examples = materialize(
        build_usage_snapshots(events, config)
        .groupBy("subscription_id", "viewpoint")
        .agg(
            F.count_if("used_next").alias("actual_users"),
            F.min(days_since_use).alias("days_since_use"),
            F.max("days_since_first_use").alias("days_since_first_use"),
            F.sum("events").alias("events"),
            *(count.alias(name) for name, count in user_counts.items()),
        )
        .where(F.col("users_so_far") > 0)
        .transform(_with_usage_rate)
        .select(
            "subscription_id", "viewpoint", "recent_users", "actual_users", features
        )
    )
    training_data = examples.where(F.col("viewpoint") < config.today)
    model = fit_linear(training_data, F.log1p("actual_users"), "gaussian")
    estimate = F.col("recent_users") if model is None else F.expm1(linear_score(model))
    forecast = F.greatest(estimate, F.lit(0.0))
    return examples.where(F.col("viewpoint") == config.today).select(
        "subscription_id",
        "recent_users",
        "actual_users",
        forecast.alias("forecast_users"),
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the mean squared log error of the forecast and a no-change baseline."""

    def msle(prediction_column: str) -> Column:
        return F.avg((F.log1p(prediction_column) - F.log1p("actual_users")) ** 2)

    return forecast.agg(
        msle("forecast_users").alias("forecast_error"),
        msle("recent_users").alias("no_change_error"),
    )


def _with_usage_rate(history: DataFrame) -> DataFrame:
    """Add the smoothed ``events_per_day`` and ``missed_events``, the count expected since last use."""
    span = (
        F.col("days_since_first_use") - F.col("days_since_use") + _USAGE_RATE_PRIOR_DAYS
    )
    rate = F.col("events") / span
    return history.withColumns(
        {"events_per_day": rate, "missed_events": rate * F.col("days_since_use")}
    )


def _is_churned() -> Column:
    return F.col("missed_events") > _CHURN_MISSED_EVENTS_THRESHOLD


def _count_active_days(lookback_days: int) -> Column:
    return F.bit_count(F.col("recent_days").bitwiseAND((1 << lookback_days) - 1))
