"""Parquet reads with explicit schemas, and the common interface for table sources."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from seatsweep.schema import (
    EVENTS,
    ID,
    SCHEMAS,
    SEATS,
    STORED_TABLES,
    SUBSCRIPTIONS,
    TEAMS,
    TOOLS,
    USERS,
)
from seatsweep.session import enable_skew_join_optimization
from seatsweep.sources.clustered import read_bucketed, write_bucketed
from seatsweep.sources.folders import Folder

# Metadata columns for upserted rows: the commit version and the tombstone flag.
REVISION = "_revision"
DELETED = "_deleted"
_METADATA_FIELDS = [StructField(REVISION, ID), StructField(DELETED, BooleanType())]


def event_month() -> Column:
    """Return an event's monthly partition value in the usage log, such as 202406."""
    return F.year("event_date") * 100 + F.month("event_date")


def split_folder(folder: str) -> tuple[str, str | None]:
    """Split a path into the write's output folder and partition value (None if unpartitioned)."""
    parent, _, name = folder.rpartition("/")
    return (
        (parent, name.removeprefix("part="))
        if name.startswith("part=")
        else (folder, None)
    )


@dataclass(frozen=True)
class TableFiles:
    """A table represented as a list of immutable Parquet folders.

    If ``key`` is set, the latest upserted rows for each key supersede all its earlier rows.
    If ``buckets`` is set, every folder is bucketed by seat.
    """

    schema: StructType
    folders: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    buckets: int = 0

    @classmethod
    def write(
        cls, df: DataFrame, path: str, part: Column | None, buckets: int
    ) -> TableFiles:
        """Write a new folder, partitioned into ``part=<value>`` subfolders if ``part`` is given."""
        schema = df.drop(REVISION, DELETED).schema
        partition_cols = []
        if part is not None:
            df = df.withColumn("part", part)
            partition_cols = ["part"]
        if buckets:
            write_bucketed(df, path, buckets, partition_cols)
        elif partition_cols:
            df.hint("rebalance", "part").write.partitionBy("part").parquet(path)
        else:
            df.write.parquet(path)
        # Record empty writes too, so that the last n writes correspond to n commits.
        partitions = (
            Folder(df.sparkSession, path).matching("part=*") if partition_cols else []
        )
        return cls(
            schema,
            tuple(f"{path}/{name}" for name in partitions) or (path,),
            buckets=buckets,
        )

    @property
    def writes(self) -> list[str]:
        """The output folder of each write to the table, oldest first."""
        return list(dict.fromkeys(split_folder(folder)[0] for folder in self.folders))

    def where(self, predicate: Callable[[str, str | None], bool]) -> TableFiles:
        """Filter the folders by ``predicate(write_folder, partition_value)``."""
        folders = tuple(
            folder for folder in self.folders if predicate(*split_folder(folder))
        )
        return replace(self, folders=folders)

    def followed_by(self, other: TableFiles) -> TableFiles:
        """Append the folders of ``other``, preserving bucketing only if all bucket counts match."""
        bucket_counts = {files.buckets for files in (self, other) if files.folders}
        buckets = bucket_counts.pop() if len(bucket_counts) == 1 else 0
        return TableFiles(
            self.schema, self.folders + other.folders, other.key or self.key, buckets
        )

    def read(self, spark: SparkSession, only: DataFrame | None = None) -> DataFrame:
        """Read with the declared schema, optionally filtering to the distinct keys in ``only``."""
        if not self.folders:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return spark.range(0).select(*null_cols).where(F.lit(False))
        schema = StructType(self.schema.fields + (_METADATA_FIELDS if self.key else []))
        if self.buckets:
            table_root = self.writes[0].rpartition("/")[0]
            df = read_bucketed(
                spark, schema.toNullable(), table_root, self.folders, self.buckets
            )
        else:
            df = spark.read.schema(schema).parquet(*self.folders)
        df = _filter_by_keys(df, only)
        if not self.key:
            return df
        revision_window = Window.partitionBy(*self.key).orderBy(
            F.desc_nulls_last(REVISION)
        )
        return (
            df.withColumn("_age", F.rank().over(revision_window))
            .where((F.col("_age") == 1) & ~F.col(DELETED).eqNullSafe(True))
            .select(self.schema.names)
        )


class Tables(ABC):
    """A collection of named tables. Reads return snapshots unaffected by later commits."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        enable_skew_join_optimization(spark)

    @abstractmethod
    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table by name, optionally filtering to the distinct keys in ``only``."""

    def events_between(
        self, start_date: date, end_date: date | None = None
    ) -> DataFrame:
        """Return events from ``start_date`` to the optional ``end_date``, both inclusive."""
        events = self._events_around(start_date, end_date).where(
            F.col("event_date") >= F.lit(start_date)
        )
        return (
            events
            if end_date is None
            else events.where(F.col("event_date") <= F.lit(end_date))
        )

    def _events_around(self, start_date: date, end_date: date | None) -> DataFrame:
        return self.events

    def stored(self) -> dict[str, DataFrame]:
        """Return the six stored tables by name, parent tables first."""
        return {name: self.read(name) for name in STORED_TABLES}

    @property
    def teams(self) -> DataFrame:
        return self.read(TEAMS.name)

    @property
    def users(self) -> DataFrame:
        return self.read(USERS.name)

    @property
    def tools(self) -> DataFrame:
        return self.read(TOOLS.name)

    @property
    def subscriptions(self) -> DataFrame:
        return self.read(SUBSCRIPTIONS.name)

    @property
    def seats(self) -> DataFrame:
        return self.read(SEATS.name)

    @property
    def events(self) -> DataFrame:
        return self.read(EVENTS.name)


class FrameTables(Tables):
    """Tables backed by named DataFrames from any Spark data source."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame]) -> None:
        super().__init__(spark)
        self._frames = frames

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        return _filter_by_keys(self._frames[name], only)


class FileTables(Tables):
    """Tables backed by Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark)
        self.root = Folder(spark, root).path

    @abstractmethod
    def files(self, name: str) -> TableFiles:
        """Return the files that make up the table."""

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        return self.files(name).read(self.spark, only)

    def _events_around(self, start_date: date, end_date: date | None) -> DataFrame:
        """Prune monthly partitions outside the date range to avoid listing their files."""

        def may_overlap(_: str, month: str | None) -> bool:
            if month is None:
                return True
            is_after_end = (
                end_date is not None
                and int(month) > end_date.year * 100 + end_date.month
            )
            return (
                int(month) >= start_date.year * 100 + start_date.month
                and not is_after_end
            )

        return self.files(EVENTS.name).where(may_overlap).read(self.spark)


class ParquetTables(FileTables):
    """A read-only folder with one ``<table>.parquet`` file or folder per table or raw input."""

    def files(self, name: str) -> TableFiles:
        return TableFiles(SCHEMAS[name], (f"{self.root}/{name}.parquet",))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a Parquet folder with its declared schema."""
    return ParquetTables(spark, folder).read(name)


def _filter_by_keys(df: DataFrame, only: DataFrame | None) -> DataFrame:
    return (
        df
        if only is None
        else df.join(only, only.columns, "left_semi").select(df.columns)
    )
