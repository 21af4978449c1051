"""Find idle seats and overlapping tools in a company's software subscriptions using Spark."""

from seatsweep.policy import IdleRule
from seatsweep.session import build_session
from seatsweep.sources.store import Store, open_tables

__all__ = ["IdleRule", "Store", "build_session", "open_tables"]
