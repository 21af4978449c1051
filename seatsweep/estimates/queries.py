"""Named queries that compute estimates over a folder of tables or a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatsweep.estimates import audiences, distributions, sampling
from seatsweep.operators.activity import tool_audiences
from seatsweep.policy import SNAPSHOT_RULE, IdleRule
from seatsweep.sources.store import Replace, open_tables, scratch_store

USER_SKETCHES_TABLE = "monthly_user_sketches"


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a HyperLogLog sketch per tool and month, then estimate active users per period."""
    tables = open_tables(spark, data_dir)
    store = scratch_store(spark)
    sketches = audiences.monthly_user_sketches(tables.events, tables.subscriptions)
    store.commit({USER_SKETCHES_TABLE: Replace(sketches)})
    return audiences.active_users_by_period(store.read(USER_SKETCHES_TABLE))


def approx_tool_audience_overlap(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Estimate company-wide user overlap for each pair of tools in the same category."""
    tables = open_tables(spark, data_dir)
    tool_users = tool_audiences(
        tables.events_between(rule.cutoff), tables.subscriptions, rule
    )
    return audiences.tool_audience_overlap(tool_users, tables.tools)


def approx_idle_day_quantiles(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Compute percentiles of days since last use per category, to help tune idle thresholds."""
    return distributions.idle_day_quantiles(open_tables(spark, data_dir), rule.as_of)


def approx_heavy_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions that account for at least 0.1% of usage events."""
    return distributions.find_heavy_hitter_subscriptions(
        open_tables(spark, data_dir).events
    )


def sampled_waste_estimate(
    spark: SparkSession, data_dir: str, rule: IdleRule = SNAPSHOT_RULE
) -> DataFrame:
    """Estimate total waste and its standard error from a 10% sample of seats."""
    return sampling.sampled_waste_estimate(open_tables(spark, data_dir), rule)
