"""Named queries for the streaming jobs. Each replays its input and returns the final table."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatsweep.functions.dates import utc_date
from seatsweep.functions.frames import union_by_name
from seatsweep.operators.activity import subscription_waste
from seatsweep.policy import SNAPSHOT_RULE, IdleRule
from seatsweep.scratch import scratch_folder
from seatsweep.sources.store import Store, open_tables, working_copy
from seatsweep.streaming import change_logs, feed, idleness
from seatsweep.streaming.replay import replay, split_by_arrival

# The live report's as-of date is the last day of the recorded feed, four weeks after the snapshot.
FEED_END_RULE = IdleRule(date(2024, 7, 28))


def stream_usage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's valid pings, deduplicated."""
    return replay(feed.UsageIngest, open_tables(spark, data_dir)).result()


def stream_daily_tool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ping and user counts per tool and day, for pings received within a week."""
    return replay(feed.DailyToolUsage, open_tables(spark, data_dir)).result()


def stream_unseated_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for usage without a valid seat."""
    return replay(feed.UnseatedUsage, open_tables(spark, data_dir)).result()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly feed volume, errors and outages, any of which could make seats look idle."""
    return replay(feed.FeedHealth, open_tables(spark, data_dir)).result()


def stream_seat_last_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seat's last-used date and event count."""
    return replay(idleness.SeatLastUsed, open_tables(spark, data_dir)).result()


def stream_idle_waste(
    spark: SparkSession, data_dir: str, rule: IdleRule = FEED_END_RULE
) -> DataFrame:
    """Return idle seat counts, wasted spend and review flags after applying the feed's pings."""
    return replay(idleness.IdleWaste, open_tables(spark, data_dir), rule).result()


def stream_idle_alerts(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Return one row per idle period of a seat, with the date usage resumed, if any."""
    return replay(idleness.IdleAlerts, open_tables(spark, data_dir), rule).result()


def stream_last_seat_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seat removals that emptied a subscription and flagged it for review."""
    return replay(change_logs.LastSeatFlags, open_tables(spark, data_dir)).result()


def stream_seat_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each newly assigned seat was used in its first week."""
    return replay(change_logs.SeatActivation, open_tables(spark, data_dir)).result()


def stream_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total monthly spend as of the end of each day with a subscription change."""
    return replay(change_logs.SpendSummary, open_tables(spark, data_dir)).result()
