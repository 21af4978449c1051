"""Multi-table ingestion jobs for import batches and team onboarding.

Loads are idempotent: the batch name is committed with its rows, and loading the same name again
is a no-op. A job whose outcome is unknown can safely be retried.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.operators.imports import LOADED, validate_batch
from seatsweep.operators.integrity import get_max_id
from seatsweep.operators.onboarding import ONBOARDED_TABLES, Terms, plan_onboarding
from seatsweep.schema import SUBSCRIPTIONS
from seatsweep.session import map_concurrently
from seatsweep.sources.store import Append, Store

IMPORT_OUTCOMES = "import_outcomes"
REJECTED_IMPORT_ROWS = "rejected_import_rows"
REJECTED_MEMBERS = "rejected_members"
REJECTED_PICKS = "rejected_picks"


def load_import_batch(
    store: Store, batch: DataFrame, batch_name: str, loaded_at: datetime
) -> DataFrame:
    """Append the batch's valid rows, quarantine the rest, and return each row's outcome."""
    idempotency_key = f"import:{batch_name}"
    if store.mark(idempotency_key) is None:
        valid_by_table, outcomes = validate_batch(batch, store.stored(), loaded_at)
        outcomes = outcomes.withColumn("batch_name", F.lit(batch_name))
        rejected = outcomes.where(F.col("outcome") != LOADED).drop("target_table")
        store.commit(
            {
                REJECTED_IMPORT_ROWS: Append(batch.join(rejected, "row_id")),
                IMPORT_OUTCOMES: Append(outcomes),
                **{name: Append(df) for name, df in valid_by_table.items()},
            },
            marks={idempotency_key: loaded_at.isoformat()},
        )
    return (
        store.read(IMPORT_OUTCOMES)
        .where(F.col("batch_name") == batch_name)
        .drop("batch_name")
    )


def onboard_teams(
    store: Store, roster: DataFrame, picks: DataFrame, batch_name: str, terms: Terms
) -> DataFrame:
    """Create the roster's teams with their users, subscriptions and seats.

    Returns the subscriptions added by this batch, read back from the store with ``seats_stored``.
    """
    idempotency_key = f"onboarding:{batch_name}"
    if store.mark(idempotency_key) is None:
        max_ids = map_concurrently(
            store.spark,
            lambda table: get_max_id(store.read(table.name), table.primary_key),
            ONBOARDED_TABLES,
        )
        plan = plan_onboarding(store, roster, picks, terms, max_ids)
        batch_label = F.lit(batch_name)
        new_subscriptions = plan.new_rows[SUBSCRIPTIONS.name]
        id_range = new_subscriptions.agg(
            F.min("subscription_id"), F.max("subscription_id")
        ).first()
        store.commit(
            {
                **{name: Append(df) for name, df in plan.new_rows.items()},
                REJECTED_MEMBERS: Append(
                    plan.refused_members.withColumn("batch_name", batch_label)
                ),
                REJECTED_PICKS: Append(
                    plan.refused_picks.withColumn("batch_name", batch_label)
                ),
            },
            marks={idempotency_key: list(id_range)},
        )
    is_new = F.col("subscription_id").between(*store.mark(idempotency_key))
    seat_counts = store.seats.where(is_new).groupBy("subscription_id").count()
    return (
        store.subscriptions.where(is_new)
        .join(seat_counts, "subscription_id", "left")
        .join(store.teams, "team_id")
        .select(
            "team_id",
            "team_name",
            "tool_id",
            "seats_purchased",
            "monthly_cost",
            F.zeroifnull("count").alias("seats_stored"),
            "start_date",
            "status",
        )
    )
