"""Business rules shared by all jobs: statuses, idleness and the review threshold."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recognized statuses. The column is free text, and any other value is left unchanged.
ACTIVE = "ACTIVE"
UNDER_REVIEW = "UNDER_REVIEW"
CANCELLED = "CANCELLED"
KNOWN_STATUSES = (ACTIVE, UNDER_REVIEW, CANCELLED)

DEFAULT_IDLE_DAYS = 60


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class IdleRule:
    """A seat is idle unless it was used on ``as_of - idle_days`` or later.

    ``as_of`` only sets the cutoff. It does not filter events, so future-dated ones count as usage.
    Create the rule once and pass it around, so that a run crossing midnight uses a single date.
    """

    as_of: date = field(default_factory=lambda: utc_now().date())
    idle_days: int = DEFAULT_IDLE_DAYS

    def __post_init__(self) -> None:
        if self.idle_days < 0:
            raise ValueError(f"idle_days must not be negative, got {self.idle_days}")

    @property
    def cutoff(self) -> date:
        """The earliest last-used date for which a seat is not idle."""
        return self.as_of - timedelta(days=self.idle_days)

    def is_idle(self, last_used_col: str = "last_used_date") -> Column:
        """Return a predicate matching seats that were never used or last used before the cutoff."""
        return F.col(last_used_col).isNull() | (
            F.col(last_used_col) < F.lit(self.cutoff)
        )


# Named queries default to this fixed time instead of the system clock, for reproducible results.
SNAPSHOT_RULE = IdleRule(date(2024, 6, 30))
SNAPSHOT_TIME = datetime.combine(SNAPSHOT_RULE.as_of, time.min, timezone.utc)


def has_status(status: str) -> Column:
    """Return a predicate for an exact match on the ``status`` column."""
    return F.col("status") == status


def mostly_idle(
    idle_seats_col: str = "idle_seats", total_seats_col: str = "total_seats"
) -> Column:
    """Return a predicate matching subscriptions with assigned seats, at least half of them idle."""
    return (F.col(total_seats_col) > 0) & (
        2 * F.col(idle_seats_col) >= F.col(total_seats_col)
    )


def should_flag_for_review(idle_seats_col: str = "idle_seats") -> Column:
    """Return a predicate matching the subscriptions to flag: active and mostly idle."""
    return has_status(ACTIVE) & mostly_idle(idle_seats_col)
