"""Check every named query against its SQL definition on realistic, messy and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from seatsweep.definitions import load_sql_definitions
from seatsweep.queries import named_queries
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES = named_queries()
DEFINITIONS = load_sql_definitions()


@pytest.fixture(scope="module", params=["medium", "messy", "empty"])
def run(request):
    """Yield the tables and a future per selected query. The jobs are small, so run concurrently."""
    tables = request.getfixturevalue(request.param)
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query and item.callspec.params["run"] == request.param
    ]

    def execute_query(name):
        df = QUERIES[name](tables.spark, tables.root)
        return df, df.toArrow()

    pool = ThreadPoolExecutor(4)
    yield tables, {name: pool.submit(execute_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(run, name):
    """Check the plan and result. Without a SQL definition, the result is left to module tests."""
    tables, futures = run
    df, result = futures[name].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )
    if name in DEFINITIONS:
        assert_matches_sql(result, DEFINITIONS[name], tables.root)


def test_idle_report_pushes_down_date_filter_and_prunes_event_columns(spark, medium):
    plan = get_physical_plan(QUERIES["idle_subscriptions"](spark, medium.root))
    assert "GreaterThanOrEqual(event_date,2024-05-01)" in plan
    assert (
        "ReadSchema: struct<subscription_id:bigint,user_id:bigint,event_date:date>"
        in plan
    )
