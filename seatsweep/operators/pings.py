"""Parse, validate and deduplicate raw usage pings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import anti_join_stored
from seatsweep.functions.text import parse_as
from seatsweep.operators.integrity import assign_keys, get_max_id, validate_rows
from seatsweep.schema import DATE, EVENTS, SEAT_KEY

# Producers reuse ping ids, so the deduplication key needs all of these columns.
PING_KEY = ["ping_id", "subscription_id", "user_id", "event_date", "event_type"]

# A ping received more than this many days after its event date is late.
MAX_DELAY_DAYS = 7


def ping_date() -> Column:
    """Parse ``event_date``, returning null unless it is a valid date in strict yyyy-MM-dd form."""
    return parse_as(F.col("event_date"), DATE)


def parse_pings(feed: DataFrame) -> DataFrame:
    """Parse ``event_date`` and drop pings with an invalid date or a null in the seat key."""
    return feed.withColumn("event_date", ping_date()).dropna(
        subset=[*SEAT_KEY, "event_date"]
    )


def validate_pings(
    feed: DataFrame, subscriptions: DataFrame, users: DataFrame
) -> DataFrame:
    """Add a rejection ``reason`` (null if valid) to each ping, leaving raw values unchanged."""
    rejection_rules = {
        "BAD_DATE": ping_date().isNull(),
        "TYPE_TOO_LONG": F.length("event_type") > EVENTS["event_type"].max_length,
    }
    return validate_rows(
        feed, {"subscription_id": subscriptions, "user_id": users}, rejection_rules
    )


def deduplicate_pings(validated: DataFrame) -> DataFrame:
    """Deduplicate valid pings, parsing dates, defaulting types and adding ``first_received_at``."""
    return (
        validated.where(F.col("reason").isNull())
        .withColumn("event_date", ping_date())
        .fillna({"event_type": EVENTS["event_type"].default})
        .groupBy(PING_KEY)
        .agg(F.min("received_at").alias("first_received_at"))
    )


def filter_new_pings(validated: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Apply `deduplicate_pings` and exclude pings already in ``seen``, if provided.

    Producers assign increasing ping ids, so filtering ``seen`` to the batch's id range lets the
    scan skip most older files using their min/max statistics.
    """
    pings = deduplicate_pings(validated)
    if seen is None:
        return pings
    min_id, max_id = validated.agg(F.min("ping_id"), F.max("ping_id")).first()
    return anti_join_stored(
        pings, seen.where(F.col("ping_id").between(min_id, max_id)), PING_KEY
    )


def assign_event_ids(feed: DataFrame, events: DataFrame) -> DataFrame:
    """Assign a new ``event_id`` to each distinct ``ping_id``, in order of first arrival."""
    arrivals = feed.groupBy("ping_id").agg(
        F.min("received_at").alias("first_received_at")
    )
    max_id = get_max_id(events, "event_id")
    return assign_keys(
        arrivals, "event_id", ["first_received_at", "ping_id"], after=max_id
    )
