"""Test integrity checks, initial loads and inserts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from seatsweep.operators import integrity
from seatsweep.schema import TEAMS
from tests.builders import make_df, utc, values
from tests.companies import edge_case_company


@pytest.fixture(scope="module")
def faulty(make_tables):
    """Return the edge-case company with one synthetic violation per constraint type."""
    rows_by_table = edge_case_company()
    rows_by_table["teams"] += [{"team_id": 1}]
    rows_by_table["tools"] += [{"tool_name": "PlanA", "category": None}]
    rows_by_table["users"] += [{"team_id": 999}]
    rows_by_table["subscriptions"] += [{"team_id": 1, "tool_id": 1, "status": "x" * 21}]
    rows_by_table["subscription_seats"] += [{"user_id": 999}]
    rows_by_table["usage_events"] += [
        {"event_id": 3, "subscription_id": 999},
        {"event_id": 67},
    ]
    return make_tables(**rows_by_table)


def test_defaults_apply_only_to_omitted_columns(spark):
    teams_df = make_df(spark, "team_name string", [("Ops",)])
    now = utc("2024-06-30 12:00")
    explicit_null_df = teams_df.withColumn("created_at", F.lit(None).cast("timestamp"))
    assert values(integrity.apply_defaults(teams_df, TEAMS, now), "created_at") == [
        (now,)
    ]
    assert values(
        integrity.apply_defaults(explicit_null_df, TEAMS, now), "created_at"
    ) == [(None,)]


def make_subscriptions_df(spark, *rows):
    return make_df(
        spark, "team_id int, tool_id int, monthly_cost string, start_date string", rows
    )
