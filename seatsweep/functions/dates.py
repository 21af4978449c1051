"""Date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def add_months(day: date, months: int) -> date:
    """Add ``months`` to ``day``, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(
        year, month_index + 1, min(day.day, monthrange(year, month_index + 1)[1])
    )


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=monthrange(day.year, day.month)[1])


def past_month_ends(as_of: date, count: int) -> list[date]:
    """Return the last ``count`` month ends on or before ``as_of``, oldest first."""
    offset = 0 if as_of == month_end(as_of) else 1
    return [
        month_end(add_months(as_of, -lag))
        for lag in reversed(range(offset, offset + count))
    ]
