"""Process the change log of subscription inserts, updates and review decisions.

Changes are keyed by team and tool. A null value in a change means "unchanged".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.dates import utc_date
from seatsweep.functions.frames import union_by_name
from seatsweep.functions.ordering import (
    sort_within_groups,
    next_value,
    group_row_number,
    previous_value,
)
from seatsweep.operators.integrity import assign_keys, get_max_id, validate_rows
from seatsweep.operators.seat_log import CHANGE_ORDER
from seatsweep.schema import INT, SUBSCRIPTIONS, TEAM_TOOL_KEY
from seatsweep.scratch import materialize

EDITABLE_COLUMNS = ["plan_name", "monthly_cost", "seats_purchased", "status"]
VERSIONED_COLUMNS = ["monthly_cost", "seats_purchased", "status"]

INSERTED = "INSERTED"
UPDATED = "UPDATED"
UNCHANGED = "UNCHANGED"


def latest_value(column: str) -> Column:
    """Return an aggregate for the latest non-null value of ``column`` in change order."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.struct(*CHANGE_ORDER)))


def merge_changes(
    subscriptions: DataFrame, changes: DataFrame, teams: DataFrame, tools: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert the change log into the subscription table.

    Returns all resulting subscriptions with their ``outcome``, and the rejected changes with a
    ``reason``. The log is first compacted to one row per subscription, so repeated updates add
    nothing to the cost of the join.
    """
    rejection_rules = {
        "PLAN_NAME_TOO_LONG": F.length("plan_name")
        > SUBSCRIPTIONS["plan_name"].max_length,
        "STATUS_TOO_LONG": F.length("status") > SUBSCRIPTIONS["status"].max_length,
    }
    validated = materialize(
        validate_rows(
            changes.distinct(), {"team_id": teams, "tool_id": tools}, rejection_rules
        )
    )
    valid_changes = validated.where(F.col("reason").isNull())
    compacted = valid_changes.groupBy(TEAM_TOOL_KEY).agg(
        F.struct(
            *(latest_value(column).alias(column) for column in EDITABLE_COLUMNS)
        ).alias("edit"),
        utc_date(F.min("changed_at")).alias("first_changed_on"),
    )
    merged = materialize(
        _apply_edits(subscriptions.join(compacted, TEAM_TOOL_KEY, "full"))
    )

    is_new = F.col("outcome") == INSERTED
    has_cost = F.col("monthly_cost").isNotNull()
    max_id = get_max_id(subscriptions, "subscription_id")
    inserted = assign_keys(
        merged.where(is_new & has_cost), "subscription_id", TEAM_TOOL_KEY, after=max_id
    )
    missing_cost = valid_changes.join(
        merged.where(~has_cost), TEAM_TOOL_KEY, "left_semi"
    )
    rejected = union_by_name(
        [
            validated.dropna(subset=["reason"]),
            missing_cost.withColumn("reason", F.lit("NO_COST")),
        ]
    )
    return union_by_name([merged.where(~is_new), inserted]), rejected


def subscription_history(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each subscription's cost, seat count and status.

    The stored row sorts first in its subscription's log and its id and values are forward-filled,
    so no join is needed. Only a change that alters a value starts a new version.
    """
    log = union_by_name(
        [
            subscriptions.select(*TEAM_TOOL_KEY, "subscription_id", *VERSIONED_COLUMNS),
            changes.select(
                *TEAM_TOOL_KEY, *CHANGE_ORDER, *VERSIONED_COLUMNS
            ).distinct(),
        ]
    )
    fill_columns = ["subscription_id", *VERSIONED_COLUMNS]
    old_values = [F.col(f"old_{column}").alias(column) for column in fill_columns]
    new_values = [
        F.coalesce(column, f"old_{column}").alias(column) for column in fill_columns
    ]
    is_stored = F.coalesce("subscription_id", "old_subscription_id").isNotNull()
    return (
        sort_within_groups(log, CHANGE_ORDER, within=TEAM_TOOL_KEY)
        .scan(**{f"old_{column}": previous_value(column) for column in fill_columns})
        .where(is_stored & (F.struct(*old_values) != F.struct(*new_values)))
        .scan(version_no=group_row_number(), valid_to=next_value("changed_at"))
        .rows.select(
            new_values[0],
            F.col("version_no").cast(INT),
            *new_values[1:],
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def _apply_edits(joined: DataFrame) -> DataFrame:
    """Apply each ``edit`` to its stored row, or to the column defaults for a new subscription."""
    values = {
        field.name: F.coalesce(
            f"edit.{field.name}", field.name, F.lit(field.default).cast(field.dtype)
        )
        for field in SUBSCRIPTIONS.fields
        if field.name in EDITABLE_COLUMNS
    }
    is_changed = F.struct(
        *(value.alias(name) for name, value in values.items())
    ) != F.struct(*values)
    outcome = (
        F.when(F.col("subscription_id").isNull(), INSERTED)
        .when(is_changed, UPDATED)
        .otherwise(UNCHANGED)
    )
    start_date = F.coalesce("start_date", "first_changed_on")
    return joined.withColumns(
        {**values, "start_date": start_date, "outcome": outcome}
    ).select(*SUBSCRIPTIONS.columns, "outcome")
