"""Spark session configuration and concurrent execution of actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A company-wide subscription is a skewed join key; split it even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _SKEW_JOIN_SETTING: "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let sort-merge joins skip the sort for pre-sorted buckets.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Unlike INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Per-seat streaming state is too large to keep on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reduce planning and codegen overhead, which is significant in jobs with many short steps.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("seatsweep").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization on a caller's session, unless the option is already set."""
    if spark.conf.get(_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(_SKEW_JOIN_SETTING, SETTINGS[_SKEW_JOIN_SETTING])


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run independent Spark actions concurrently, so that small ones don't leave cores idle."""
    items = list(items)
    if len(items) <= 1:
        return {item: action(item) for item in items}
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
