from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from seatsweep import build_session
from seatsweep.sources.store import Store, working_copy
from seatsweep.sources.tables import ParquetTables, Tables
from tests.builders import Record, write_tables
from tests.companies import edge_case_company, sample_company
from tests.messy_company import messy_company


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a non-UTC time zone to catch results that depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[str, object], None]) -> None:
    """Force multiple partitions and shuffle joins, even on tiny data, to mimic a cluster."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 7)


@pytest.fixture(scope="session")
def make_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Tables]:
    """Return a factory that writes rows to temporary Parquet tables and opens them."""

    def create_tables(**rows_by_table: list[Record]) -> Tables:
        return ParquetTables(
            spark, write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)
        )

    return create_tables


@pytest.fixture(scope="session")
def sample(make_tables: Callable[..., Tables]) -> Tables:
    return make_tables(**sample_company())


@pytest.fixture(scope="session")
def edge(make_tables: Callable[..., Tables]) -> Tables:
    return make_tables(**edge_case_company())


@pytest.fixture(scope="session")
def messy(make_tables: Callable[..., Tables]) -> Tables:
    return make_tables(**messy_company(seed=1))


@pytest.fixture(scope="session")
def empty(make_tables: Callable[..., Tables]) -> Tables:
    return make_tables()


@pytest.fixture(scope="session")
def medium(spark: SparkSession) -> Tables:
    """Open a generated dataset with 100 teams."""
    return ParquetTables(spark, str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")))


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> Tables:
    """Open a generated dataset with 1,000 teams, large enough to measure accuracy."""
    return ParquetTables(spark, str(Path(os.environ["TEST_DATA_DIR"], "sf0.1")))


@pytest.fixture
def store(edge: Tables) -> Store:
    """Create an isolated per-test store containing the edge-case dataset."""
    return working_copy(edge)
