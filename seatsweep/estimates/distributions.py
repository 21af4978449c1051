"""Quantiles and heavy hitters from histograms whose size doesn't grow with the log.

Approximate results would be acceptable for both, but these implementations happen to be exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatsweep.operators.activity import get_last_usage
from seatsweep.schema import SEAT_KEY
from seatsweep.scratch import materialize
from seatsweep.sources.tables import Tables

PERCENTILES = (25, 50, 75, 90, 99)
HEAVY_HITTER_SHARE = Fraction(1, 1000)
# Enough counters per possible heavy hitter that few other subscriptions collide with one.
_COUNTERS_PER_HEAVY_HITTER = 8


def idle_day_quantiles(
    tables: Tables, as_of: date, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute per-category percentiles of days since last use, excluding never-used seats.

    Ages are whole days, so the windows run over one row per category and day.
    """
    age_days = F.greatest(F.datediff(F.lit(as_of), "last_used_date"), F.lit(0))
    category_window = Window.partitionBy("category")
    return (
        get_last_usage(tables.events)
        .join(tables.seats, SEAT_KEY)
        .join(tables.subscriptions.join(tables.tools, "tool_id"), "subscription_id")
        .groupBy("category", age_days.alias("age_days"))
        .count()
        .withColumn("up_to", F.sum("count").over(category_window.orderBy("age_days")))
        .withColumn("used_seats", F.sum("count").over(category_window))
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .where(100 * F.col("up_to") >= F.col("percentile") * F.col("used_seats"))
        .groupBy("category", "percentile", "used_seats")
        .agg(F.min("age_days").alias("age_days"))
    )


def find_heavy_hitter_subscriptions(
    events: DataFrame, min_share: Fraction = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return event counts for subscriptions with at least ``min_share`` of all events.

    Counting every subscription would shuffle nearly the whole log. Instead, a first pass counts
    events in a fixed number of hash buckets. Only subscriptions in a bucket that reaches the
    threshold can be heavy hitters, so the second pass counts just those.
    """
    bucket_bits = math.ceil(math.log2(_COUNTERS_PER_HEAVY_HITTER / min_share))
    bucket_id = F.shiftrightunsigned(F.xxhash64("subscription_id"), 64 - bucket_bits)
    hashed_events = events.withColumn("counter", bucket_id)
    bucket_counts = materialize(hashed_events.groupBy("counter").count())
    total_events = bucket_counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
    threshold = math.ceil(min_share * total_events)
    return (
        hashed_events.join(
            bucket_counts.where(F.col("count") >= threshold), "counter", "left_semi"
        )
        .groupBy("subscription_id")
        .agg(F.count("*").alias("estimated_events"))
        .where(F.col("estimated_events") >= threshold)
        .withColumn("total_events", F.lit(total_events).cast("bigint"))
    )
