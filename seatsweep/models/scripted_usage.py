"""Detect seats that count as in use under the idle rule but whose activity looks automated."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import first_matching_label
from seatsweep.policy import IdleRule
from seatsweep.schema import SEAT_KEY
from seatsweep.scratch import materialize

# Event types emitted without user interaction.
BACKGROUND_TYPES = ("API_CALL", "BACKGROUND_SYNC_PUSH", "PING", "SSO_REFRESH")

# Assumed script profile: equally active on weekends, with mostly background events.
SCRIPT_WEEKEND_SHARE = 2 / 7
SCRIPT_BACKGROUND_SHARE = 0.8
# Minimum script-to-human likelihood ratio and active days needed to label a seat as scripted.
MIN_ODDS = 1e6
MIN_ACTIVE_DAYS = 14


def detect_scripted_usage(
    seats: DataFrame,
    events: DataFrame,
    rule: IdleRule,
    background_types: Sequence[str] = BACKGROUND_TYPES,
) -> DataFrame:
    """Return non-idle seats whose events since the cutoff look automated.

    ``finding`` is SCRIPTED for sustained activity with a script-like schedule or event type mix,
    even if it includes logins, and BACKGROUND_ONLY for any other seat with no interactive events.
    ``log_odds`` is the log-likelihood ratio of the script profile against a typical seat. That
    baseline is estimated with equal weight per seat, so high-volume scripts cannot skew it.
    """
    is_background = F.upper(F.trim("event_type")).isin(list(background_types))
    daily_counts = (
        events.where(F.col("event_date") >= rule.cutoff)
        .groupBy(*SEAT_KEY, "event_date")
        .agg(
            F.count("*").alias("events"), F.count_if(is_background).alias("background")
        )
    )
    # Each day is one observation, so a burst of repeated events adds no evidence.
    profiles = materialize(
        daily_counts.groupBy(SEAT_KEY)
        .agg(
            F.sum("events").alias("recent_events"),
            F.sum(F.col("events") - F.col("background")).alias("interactive_events"),
            F.count("*").alias("active_days"),
            F.avg((F.weekday("event_date") >= 5).cast("int")).alias("weekend_share"),
            F.avg(F.col("background") / F.col("events")).alias("background_share"),
        )
        .join(seats.select(SEAT_KEY), SEAT_KEY)
    )
    weekend_baseline, background_baseline = profiles.agg(
        F.avg("weekend_share"), F.avg("background_share")
    ).first()
    log_odds_per_day = _log_likelihood_ratio(
        "weekend_share", SCRIPT_WEEKEND_SHARE, weekend_baseline
    ) + _log_likelihood_ratio(
        "background_share", SCRIPT_BACKGROUND_SHARE, background_baseline
    )
    is_sustained = F.col("active_days") >= MIN_ACTIVE_DAYS
    finding = first_matching_label(
        {
            "SCRIPTED": is_sustained & (F.col("log_odds") >= math.log(MIN_ODDS)),
            "BACKGROUND_ONLY": F.col("interactive_events") == 0,
        }
    )
    return (
        profiles.withColumn("log_odds", F.col("active_days") * log_odds_per_day)
        .withColumn("finding", finding)
        .dropna(subset=["finding"])
    )


def _log_likelihood_ratio(
    share_column: str, p_script: float, baseline: float | None
) -> Column:
    """Return the log-likelihood ratio per observation, floored at 0 so one signal can suffice."""
    p_human = min(max(baseline or 0.0, 0.01), p_script / 2)
    llr_present = math.log(p_script / p_human)
    llr_absent = math.log((1 - p_script) / (1 - p_human))
    return F.greatest(
        F.col(share_column) * llr_present + (1 - F.col(share_column)) * llr_absent,
        F.lit(0.0),
    )
