"""Jobs that rewrite the subscriptions table: flagging, status resets and change log merges."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import anti_join_stored
from seatsweep.operators import activity, lifecycle, reports, subscription_log
from seatsweep.policy import UNDER_REVIEW, IdleRule, has_status
from seatsweep.schema import SUBSCRIPTIONS
from seatsweep.scratch import materialize
from seatsweep.sources.store import Append, Replace, Store

HISTORY = "subscription_history"
REJECTED_CHANGES = "rejected_subscription_changes"


@dataclass(frozen=True)
class StatusUpdate:
    """The updated subscriptions table, with ``previous_status`` and ``changed`` columns."""

    subscriptions: DataFrame

    @property
    def changed(self) -> int:
        """The number of subscriptions whose status changed."""
        return self.subscriptions.where("changed").count()


def flag_idle_subscriptions(store: Store, rule: IdleRule) -> StatusUpdate:
    """Put active, mostly idle subscriptions under review. This is the nightly job."""
    waste = activity.subscription_waste(store, rule)
    return _store_statuses(store, lifecycle.flag_idle_subscriptions(waste))


def reset_status(store: Store, from_status: str | None = None) -> StatusUpdate:
    """Reset all subscriptions to active, or only those in ``from_status`` if given."""
    return _store_statuses(
        store, lifecycle.reset_status(store.subscriptions, from_status)
    )


def reset_and_reflag(store: Store, rule: IdleRule) -> DataFrame:
    """Recompute all review flags from current usage in a single commit.

    Returns the subscriptions flagged before or after, with the ``outcome`` CLEARED, KEPT or NEW.
    """
    is_flagged = has_status(UNDER_REVIEW)
    waste = activity.subscription_waste(store, rule).withColumn(
        "was_flagged", is_flagged
    )
    cleared = lifecycle.reset_status(waste, UNDER_REVIEW)
    reflagged = materialize(lifecycle.flag_idle_subscriptions(cleared))
    store.commit({SUBSCRIPTIONS.name: Replace(reflagged.select(SUBSCRIPTIONS.columns))})

    num_flagged = reflagged.where(lifecycle.status_changed()).count()
    num_reported = reports.flagged_subscriptions(
        store.subscriptions, store.tools
    ).count()
    if num_flagged != num_reported:
        raise RuntimeError(
            f"{num_flagged} subscriptions were flagged, but {num_reported} are listed"
        )

    outcome = (
        F.when(~is_flagged, "CLEARED")
        .when(F.col("was_flagged"), "KEPT")
        .otherwise("NEW")
    )
    return reflagged.where(F.col("was_flagged") | is_flagged).select(
        "subscription_id",
        "total_seats",
        "idle_seats",
        "status",
        outcome.alias("outcome"),
    )


def merge_subscription_changes(store: Store, changes: DataFrame) -> DataFrame:
    """Upsert a change log and quarantine rejected rows. The merge is idempotent.

    Returns every subscription after the merge, with its ``outcome``.
    """
    merged, rejected = subscription_log.merge_changes(
        store.subscriptions, changes, store.teams, store.tools
    )
    quarantined = store.read_or_empty(REJECTED_CHANGES, like=rejected)
    store.commit(
        {
            SUBSCRIPTIONS.name: Replace(merged.select(SUBSCRIPTIONS.columns)),
            REJECTED_CHANGES: Append(
                anti_join_stored(rejected, quarantined, ["change_id"])
            ),
        }
    )
    return merged


def record_history(store: Store, changes: DataFrame) -> DataFrame:
    """Store and return each subscription's version history, built from an unmerged change log."""
    history = subscription_log.subscription_history(store.subscriptions, changes)
    store.commit({HISTORY: Replace(history)})
    return store.read(HISTORY)


def _store_statuses(store: Store, updated: DataFrame) -> StatusUpdate:
    # previous_status is written to the data files but left out of the table schema.
    staged = store.stage(
        SUBSCRIPTIONS.name, updated.select(*SUBSCRIPTIONS.columns, "previous_status")
    )
    store.commit(
        {SUBSCRIPTIONS.name: Replace(replace(staged, schema=SUBSCRIPTIONS.schema))}
    )
    return StatusUpdate(
        staged.read(store.spark).withColumn("changed", lifecycle.status_changed())
    )
