"""Model each tool's volume discount as ``ln(monthly_cost) = a + b * ln(seats_purchased)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_price_curves(subscriptions_df: DataFrame) -> DataFrame:
    """Fit least-squares ``a`` and ``b`` per tool in one aggregation. ``b < 1`` means a discount."""
    log_cost = F.log("monthly_cost")
    log_seats = F.log("seats_purchased")
    seat_counts_vary = F.min("seats_purchased") < F.max("seats_purchased")
    slope = F.when(seat_counts_vary, F.regr_slope(log_cost, log_seats)).otherwise(0.0)
    return (
        _filter_priced_subscriptions(subscriptions_df)
        .groupBy("tool_id")
        .agg(
            F.count("*").alias("fitted_on"),
            (F.avg(log_cost) - slope * F.avg(log_seats)).alias("a"),
            slope.alias("b"),
        )
    )


def compare_with_curves(subscriptions_df: DataFrame, curves_df: DataFrame) -> DataFrame:
    """Return each subscription's ``expected_cost`` by seat count and its actual/expected ratio."""
    expected_cost = F.exp(F.col("a") + F.col("b") * F.log("seats_purchased"))
    return (
        _filter_priced_subscriptions(subscriptions_df)
        .join(curves_df, "tool_id")
        .select(
            "subscription_id",
            "tool_id",
            "fitted_on",
            expected_cost.alias("expected_cost"),
            (F.col("monthly_cost") / expected_cost).alias("cost_ratio"),
        )
    )


def _filter_priced_subscriptions(subscriptions_df: DataFrame) -> DataFrame:
    return subscriptions_df.where(
        (F.col("monthly_cost") > 0) & (F.col("seats_purchased") > 0)
    )
