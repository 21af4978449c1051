"""Evaluate each model on held-out data against a simple baseline."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seatsweep.models import queries, replacements
from seatsweep.models.cancellations import predict_cancellations
from seatsweep.models.usage_outlook import ForecastConfig, build_usage_snapshots
from seatsweep.operators.activity import subscription_waste
from seatsweep.policy import SNAPSHOT_RULE as RULE
from seatsweep.sources.store import Replace, scratch_store, working_copy
from tests.builders import days_ago, make_df, records, sorted_values, values
from tests.comparison import assert_matches_sql


def auc(scores, labels):
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


def test_idle_risk_beats_days_since_use_baseline(spark, medium, tmp_path):
    result = queries.predict_idle_seats(
        spark, medium.root, model_path=str(tmp_path / "model")
    )
    assert_matches_sql(
        result.drop("idle_risk").toArrow(),
        """SELECT subscription_id, user_id, min(ago) FILTER (ago >= 0)::INTEGER AS days_since_use,
                  NOT bool_or(ago BETWEEN -61 AND -1) AS went_idle
           FROM (SELECT *, DATE '2024-04-30' - event_date AS ago FROM usage_events)
           JOIN subscription_seats USING (subscription_id, user_id)
           GROUP BY ALL HAVING days_since_use <= 60""",
        medium.root,
    )
    seats = result.toPandas()
    assert (tmp_path / "model" / "metadata").exists()
    assert (
        auc(seats.idle_risk, seats.went_idle)
        > auc(seats.days_since_use, seats.went_idle) + 0.03
    )
    assert seats.idle_risk.mean() == pytest.approx(seats.went_idle.mean(), abs=0.03)


def test_demand_forecast_beats_naive_baseline(spark, medium):
    store = scratch_store(spark)
    result = queries.forecast_seat_demand(spark, medium.root, store=store)
    assert_matches_sql(
        result.drop("forecast_users").toArrow(),
        """SELECT subscription_id,
                  count(DISTINCT user_id) FILTER (ago BETWEEN 0 AND 60) AS recent_users,
                  count(DISTINCT user_id) FILTER (ago BETWEEN -61 AND -1) AS actual_users
           FROM (SELECT *, DATE '2024-04-30' - event_date AS ago FROM usage_events)
           GROUP BY ALL HAVING max(ago) >= 0""",
        medium.root,
    )
    log_counts = np.log1p(result.drop("subscription_id").toPandas())
    estimates = (log_counts.forecast_users, log_counts.recent_users)
    errors = [
        ((estimate - log_counts.actual_users) ** 2).mean() for estimate in estimates
    ]
    assert errors[0] < 0.9 * errors[1] and (log_counts.forecast_users >= 0).all()
    assert values(store.read("demand_forecast_errors")) == [
        pytest.approx(tuple(errors))
    ]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.predict_idle_seats, "subscription_id user_id idle_risk"),
        (queries.forecast_seat_demand, "subscription_id forecast_users"),
    ],
)
def test_future_events_do_not_leak_into_predictions(spark, medium, query, columns):
    past = working_copy(medium)
    past.commit(
        {
            "usage_events": Replace(
                medium.events.where(F.col("event_date") < RULE.cutoff)
            )
        }
    )
    with_future, past_only = (
        sorted_values(query(spark, t.root), columns) for t in (medium, past)
    )
    np.testing.assert_allclose(with_future, past_only, atol=1e-6)


@pytest.mark.parametrize(("training_periods", "viewpoints"), [(None, 8), (2, 3)])
def test_snapshots_cover_each_training_period_with_history(
    spark, training_periods, viewpoints
):
    rows = [(1, 1, days_ago(ago)) for ago in range(5, 80, 10)]
    events = make_df(spark, "subscription_id long, user_id long, event_date date", rows)
    snapshots = build_usage_snapshots(
        events, ForecastConfig(days_ago(0), 10, training_periods)
    )
    actual = sorted_values(
        snapshots, "viewpoint days_since_use events recent_days used_next"
    )
    masks = [
        sum(1 << ago for ago in range(5, min(80 - 10 * n, 64), 10))
        for n in range(viewpoints)
    ]
    expected = [
        (days_ago(10 * n), 5, 8 - n, mask, n > 0) for n, mask in enumerate(masks)
    ]
    assert actual == expected[::-1]


def test_cancel_risk_beats_idle_share_baseline_and_stores_metrics(spark, large):
    store = scratch_store(spark)
    scored = queries.predict_cancellations(spark, large.root, store=store).toPandas()
    risk = scored.cancel_risk
    cancelled = scored.cancelled
    assert len(scored) == large.subscriptions.where("status <> 'CANCELLED'").count()
    assert auc(risk, cancelled) > auc(scored.idle_share, cancelled)
    assert risk.mean() == pytest.approx(cancelled.mean(), abs=0.01)
    expected = (len(scored), auc(risk, cancelled), risk.mean(), cancelled.mean())
    assert values(store.read("cancel_risk_quality")) == [
        pytest.approx(expected, abs=1e-3)
    ]


def test_own_label_does_not_leak_into_cancel_risk(spark, sample):
    def predict_risks(*cancelled):
        rows = [(*pair, "CANCELLED") for pair in cancelled]
        changes = make_df(spark, "team_id bigint, tool_id bigint, status string", rows)
        scored = predict_cancellations(subscription_waste(sample, RULE), changes)
        return dict(values(scored, "subscription_id cancel_risk"))

    cancelled_keys = [(4, 10), (2, 3), (3, 5), (5, 7)]
    before = predict_risks(*cancelled_keys)
    after = predict_risks(*cancelled_keys, (1, 1))
    assert after[1] == pytest.approx(before[1])
    assert after != pytest.approx(before)


def test_segments_have_low_inertia_and_centroids_are_stored(spark, medium):
    store = scratch_store(spark)
    users = queries.segment_users(spark, medium.root, store=store).toPandas()
    users = users.sort_values(["event_count", "user_id"])
    features = np.log1p(users[["seats", "idle_seats", "event_count"]])

    def inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(users.segment).mean().to_numpy()
    nearest = np.linalg.norm(features.to_numpy()[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert users.seats.sum() == medium.seats.count()
    assert len(centroids) == 5 and (nearest == users.segment).mean() > 0.98
    assert inertia(users.segment) < 0.8 * inertia(
        np.arange(len(users)) * 5 // len(users)
    )
    stored = np.array(sorted_values(store.read("user_segments")))
    np.testing.assert_allclose(
        stored[:, 1:], np.c_[np.bincount(users.segment), centroids]
    )


def test_recommendations_beat_popularity_baseline_on_held_out_tools(spark):
    # Synthetic preferences: a user's editor (10 to 12) mostly determines their chat tool (1 to 3).
    rng = Random(0)
    editors = rng.choices([10, 11, 12], weights=[3, 2, 1], k=600)
    chats = [
        editor - 9 if rng.random() < 0.85 else rng.randint(1, 3) for editor in editors
    ]
    held_out = range(100)
    toolkits = [
        (user, [editor] if user in held_out else [editor, chat])
        for user, (editor, chat) in enumerate(zip(editors, chats))
    ]
    catalog = [
        (n, f"tool {n}", "chat" if n < 10 else "editor")
        for n in (0, 1, 2, 3, 10, 11, 12)
    ]
    best = replacements.find_best_alternatives(
        make_df(
            spark, "user_id long, tool_id long", [(user, 0) for user in [-1, *held_out]]
        ),
        make_df(spark, "user_id long, toolkit array<long>", toolkits),
        make_df(spark, "tool_id long, tool_name string, category string", catalog),
    )
    recommended = dict(values(best, "user_id recommended_tool_id"))
    most_popular = pd.Series(chats).mode()[0]
    assert recommended[-1] == most_popular
    assert sum(recommended[user] == chats[user] for user in held_out) >= 85
    assert sum(most_popular == chats[user] for user in held_out) < 60


def test_each_flagged_seat_gets_at_most_one_alternative_in_same_category(spark, messy):
    category = dict(values(messy.tools, "tool_id category"))
    result = queries.recommend_replacement_tools(spark, messy.root)
    under_review = messy.subscriptions.where("status = 'UNDER_REVIEW'")
    flagged = messy.seats.join(under_review, "subscription_id")
    rows = sorted_values(result, "subscription_id user_id tool_id recommended_tool_id")
    assert [row[:2] for row in rows] == sorted_values(
        flagged, "subscription_id user_id"
    )
    recommendations = [row[2:] for row in rows if row[3] is not None]
    assert recommendations
    assert all(
        old != new and category[old] == category[new] for old, new in recommendations
    )
    assert not {(row[1], row[2]) for row in rows} & {(row[1], row[3]) for row in rows}


def test_flagged_tools_are_not_recommended_and_already_uses_requires_recent_use(
    spark, make_tables
):
    tables = make_tables(
        tools=[{"category": "chat"}] * 3,
        subscriptions=[{"status": "UNDER_REVIEW"}, {"status": "UNDER_REVIEW"}, {}],
        subscription_seats=records(
            "subscription_id user_id", (1, 1), (2, 1), (1, 2), (2, 2)
        ),
        usage_events=records(
            "subscription_id user_id event_date",
            *(
                (flagged, user, "2024-06-01")
                for flagged in (1, 2)
                for user in (1, 2, 3)
            ),
            (3, 1, "2024-04-30"),
            (3, 2, "2024-05-01"),
        ),
    )
    result = queries.recommend_replacement_tools(spark, tables.root)
    assert sorted_values(result, "user_id recommended_tool_id already_uses") == [
        *[(1, 3, False)] * 2,
        *[(2, 3, True)] * 2,
    ]


def test_recommendations_beat_popularity_baseline_on_generated_dataset(spark, large):
    category = dict(values(large.tools, "tool_id category"))
    toolkits = sorted_values(
        replacements.user_toolkits(large.events, large.subscriptions)
    )
    rng, held_out = Random(0), {}
    for user, toolkit in toolkits[::5]:
        if len(toolkit) > 1:
            toolkit.remove(held_out.setdefault(user, rng.choice(sorted(toolkit))))
    # For each user, request a replacement for a dummy tool in the held-out tool's category.
    dummy_tools = large.tools.withColumn("tool_id", -1 - F.col("tool_id"))
    best = replacements.find_best_alternatives(
        make_df(
            spark,
            "user_id long, tool_id long",
            [(u, -1 - tool) for u, tool in held_out.items()],
        ),
        make_df(spark, "user_id long, toolkit array<long>", toolkits),
        large.tools.union(dummy_tools),
    )
    users_per_tool = Counter(tool for _, toolkit in toolkits for tool in toolkit)
    most_popular = {
        category[tool]: tool for tool, _ in reversed(users_per_tool.most_common())
    }
    hits = sum(
        held_out[user] == tool
        for user, tool in values(best, "user_id recommended_tool_id")
    )
    baseline_hits = sum(
        most_popular.get(category[tool]) == tool for tool in held_out.values()
    )
    assert hits > baseline_hits + 0.1 * len(held_out)


def test_distinguishes_scripted_usage_from_heavy_human_usage(spark, make_tables):
    every_day = [days_ago(age) for age in range(61)]
    workdays = [day for day in every_day if day.weekday() < 5]
    # Synthetic usage: users 1 to 4 are automated, 5 is already idle, and the rest are human.
    events_by_user = {
        1: [(day, "LOGIN") for day in every_day],
        2: [
            (day, event_type)
            for day in workdays
            for event_type in ["LOGIN", *["API_CALL"] * 5]
        ],
        3: [(workdays[0], "PING"), (workdays[3], "ping "), (days_ago(90), "LOGIN")],
        4: [(workdays[0], "API_CALL")] * 500,
        5: [(days_ago(age), "API_CALL") for age in range(61, 200)],
        6: [
            (day, event_type)
            for day in workdays
            for event_type in ["PING", *["LOGIN"] * 5]
        ],
        7: [(every_day[0], "LOGIN"), (every_day[1], "LOGIN")],
        **{
            user: [(day, "LOGIN") for day in workdays[user % 7 :: 5]]
            for user in range(8, 80)
        },
    }
    tables = make_tables(
        subscription_seats=[{"user_id": user} for user in events_by_user],
        usage_events=[
            {"user_id": user, "event_date": day, "event_type": event_type}
            for user, events in {**events_by_user, 999: events_by_user[1]}.items()
            for day, event_type in events
        ],
    )
    assert sorted_values(
        queries.detect_scripted_usage(spark, tables.root), "user_id finding"
    ) == [
        (1, "SCRIPTED"),
        (2, "SCRIPTED"),
        (3, "BACKGROUND_ONLY"),
        (4, "BACKGROUND_ONLY"),
    ]
