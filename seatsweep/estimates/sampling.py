"""Estimation of total waste from a random sample of seats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import union_by_name
from seatsweep.operators.activity import seat_utilization
from seatsweep.policy import IdleRule
from seatsweep.schema import SEAT_KEY
from seatsweep.sources.tables import Tables

SAMPLE_FRACTION = 0.1


def sampled_waste_estimate(
    tables: Tables, rule: IdleRule, share: float = SAMPLE_FRACTION, seed: int = 0
) -> DataFrame:
    """Return one row with the Horvitz-Thompson estimate of monthly waste and its standard error.

    Seats are sampled by a hash of the seat key, so the sample doesn't depend on row order or
    task retries. The same predicate filters out unsampled seats' events before the shuffle.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    is_sampled = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *SEAT_KEY), 11) < int(
        share * 2**53
    )
    events = tables.events_between(rule.cutoff)
    sample = seat_utilization(
        tables.seats.where(is_sampled), events.where(is_sampled), rule
    )
    counts = union_by_name(
        [
            sample.withColumnRenamed("total_seats", "sampled_seats"),
            tables.seats.groupBy("subscription_id").agg(
                F.count("*").alias("total_seats")
            ),
        ]
    )
    seat_price = F.col("monthly_cost").cast("double") / F.col("seats_purchased")
    sample_waste = F.zeroifnull(F.sum(F.col("idle_seats") * seat_price))
    sum_of_squares = F.zeroifnull(F.sum(F.col("idle_seats") * seat_price * seat_price))
    return counts.join(
        tables.subscriptions.where("seats_purchased <> 0"), "subscription_id"
    ).agg(
        F.zeroifnull(F.sum("total_seats")).alias("total_seats"),
        F.zeroifnull(F.sum("sampled_seats")).alias("sampled_seats"),
        (sample_waste / share).alias("estimated_waste"),
        (F.sqrt((1 - share) * sum_of_squares) / share).alias("standard_error"),
    )
