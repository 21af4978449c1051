"""Named queries that run the models against a folder of tables or a store.

Fitted parameters and evaluation metrics are written to ``store``, or to a scratch store by default.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from seatsweep.models import (
    cancellations,
    price_curves,
    replacements,
    scripted_usage,
    segments,
    usage_outlook,
)
from seatsweep.models.training import evaluate_risk_scores
from seatsweep.models.usage_outlook import ForecastConfig
from seatsweep.operators.activity import current_seat_states, subscription_waste
from seatsweep.policy import SNAPSHOT_RULE, IdleRule
from seatsweep.scratch import scratch_folder
from seatsweep.sources.store import Replace, Store, open_tables, scratch_store

log = logging.getLogger(__name__)


def predict_idle_seats(
    spark: SparkSession,
    data_dir: str,
    rule: IdleRule = SNAPSHOT_RULE,
    model_path: str | None = None,
    training_periods: int | None = None,
) -> DataFrame:
    """Backtest each used seat's idle risk as of two months ago against the actual outcome."""
    tables = open_tables(spark, data_dir)
    config = ForecastConfig.backtest(rule, training_periods)
    path = model_path or scratch_folder(spark, "idle-model")
    return usage_outlook.predict_idle_seats(tables.seats, tables.events, config, path)


def forecast_seat_demand(
    spark: SparkSession,
    data_dir: str,
    rule: IdleRule = SNAPSHOT_RULE,
    store: Store | None = None,
) -> DataFrame:
    """Backtest each subscription's user count forecast as of two months ago against actuals."""
    events_df = open_tables(spark, data_dir).events
    forecast_df = usage_outlook.forecast_seat_demand(
        events_df, ForecastConfig.backtest(rule)
    )
    _save_and_log_metrics(
        store, "demand_forecast_errors", usage_outlook.evaluate_forecast(forecast_df)
    )
    return forecast_df


def predict_cancellations(
    spark: SparkSession,
    data_dir: str,
    rule: IdleRule = SNAPSHOT_RULE,
    store: Store | None = None,
) -> DataFrame:
    """Predict each subscription's cancellation probability to prioritize the review queue."""
    tables = open_tables(spark, data_dir)
    scored_df = cancellations.predict_cancellations(
        subscription_waste(tables, rule), tables.read("subscription_changes")
    )
    _save_and_log_metrics(
        store,
        "cancel_risk_quality",
        evaluate_risk_scores(scored_df, "cancel_risk", "cancelled"),
    )
    return scored_df


def fit_price_curves(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compare each subscription's cost with the fitted cost for its tool and seat count."""
    subscriptions_df = open_tables(spark, data_dir).subscriptions
    curves_df = _write_and_reload(
        store, "price_curves", price_curves.fit_price_curves(subscriptions_df)
    )
    return price_curves.compare_with_curves(subscriptions_df, curves_df)


def segment_users(
    spark: SparkSession,
    data_dir: str,
    rule: IdleRule = SNAPSHOT_RULE,
    store: Store | None = None,
) -> DataFrame:
    """Cluster seat holders into five usage segments, so each segment can have its own policy."""
    tables = open_tables(spark, data_dir)
    users_df = segments.segment_users(current_seat_states(tables, rule), tables.events)
    _write_and_reload(store, "user_segments", segments.describe_segments(users_df))
    return users_df


def recommend_replacement_tools(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Recommend a replacement tool for each user whose subscription is under review."""
    return replacements.recommend_replacement_tools(open_tables(spark, data_dir), rule)


def detect_scripted_usage(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Find seats that would be reported as idle if automated events were excluded."""
    tables = open_tables(spark, data_dir)
    return scripted_usage.detect_scripted_usage(tables.seats, tables.events, rule)


def _write_and_reload(store: Store | None, table_name: str, df: DataFrame) -> DataFrame:
    store = store or scratch_store(df.sparkSession)
    store.commit({table_name: Replace(df)})
    return store.read(table_name)


def _save_and_log_metrics(
    store: Store | None, table_name: str, metrics_df: DataFrame
) -> None:
    log.info(
        "%s: %s",
        table_name,
        _write_and_reload(store, table_name, metrics_df).first().asDict(),
    )
