"""Exact monetary arithmetic using decimal types and HALF_UP rounding (ties away from zero)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatsweep.schema import MONEY


def cost_of_seats(seat_count: Column) -> Column:
    """Return the prorated cost of ``seat_count`` seats, or null if no seats were purchased.

    Reads ``monthly_cost`` and ``seats_purchased`` and rounds to the cent. Casting the count to 14
    digits gives the quotient a scale of 13, enough to round correctly for any 32-bit divisor.
    """
    amount = F.col("monthly_cost") * seat_count.cast("decimal(14,0)")
    return F.round(F.try_divide(amount, F.col("seats_purchased")), 2).cast(MONEY)


def total_money(amount: Column | str) -> Column:
    """Return an aggregate that sums ``amount``, defaulting to 0.00 for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)
