"""A versioned store of Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, and overwriting a folder loses data if the job fails. Each
change is therefore written to a new folder, and a small version manifest, published last, lists
the folders that make up each table::

    <root>/<table>/<random name>/part-*.parquet
    <root>/usage_events/<random name>/part=<month>/part-*.parquet
    <root>/_versions/<number>.json

A failed job leaves only orphaned folders. Nothing is overwritten or deleted. Concurrent jobs may
write different tables; if two write the same table, the later commit is rejected.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatsweep.schema import EVENTS, SEATS, STORED_TABLES
from seatsweep.scratch import scratch_folder
from seatsweep.session import map_concurrently
from seatsweep.sources.folders import Folder
from seatsweep.sources.tables import (
    REVISION,
    FileTables,
    ParquetTables,
    TableFiles,
    event_month,
)

# The mark holding the bucket count of a seat-bucketed store, and the tables it applies to.
SEAT_BUCKETS = "seat_buckets"
BUCKETED_TABLES = (SEATS.name, EVENTS.name)


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in the store."""


class StaleStoreError(RuntimeError):
    """Raised when a commit conflicts with a concurrent write."""


@dataclass(frozen=True)
class Replace:
    """Replace the table's contents with a DataFrame or existing files."""

    rows: DataFrame | TableFiles


@dataclass(frozen=True)
class Append:
    """Append a DataFrame or existing files to the table."""

    rows: DataFrame | TableFiles


@dataclass(frozen=True)
class Upsert:
    """Replace all rows for each key in ``rows`` without rewriting the rest of the table.

    A row with the optional ``_deleted`` column set is a tombstone for its key. Staged files must
    have a ``_revision`` above the store's version at staging time and at most the commit's version.
    """

    rows: DataFrame | TableFiles
    key: Sequence[str]


Change = Replace | Append | Upsert


@dataclass(frozen=True)
class _Version:
    """A version manifest. Paths inside the store are serialized relative to its root."""

    number: int = 0
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)

    def to_json(self, root: str) -> str:
        def to_relative(folder: str) -> str:
            return (
                "." + folder.removeprefix(root)
                if folder.startswith(f"{root}/")
                else folder
            )

        tables = {
            name: {
                "schema": files.schema.jsonValue(),
                "folders": [to_relative(folder) for folder in files.folders],
                "key": files.key,
                "buckets": files.buckets,
            }
            for name, files in self.tables.items()
        }
        return json.dumps(
            {"number": self.number, "tables": tables, "marks": self.marks}
        )

    @classmethod
    def from_json(cls, text: str, root: str) -> _Version:
        def to_absolute(folder: str) -> str:
            return (
                root + folder.removeprefix(".") if folder.startswith("./") else folder
            )

        manifest = json.loads(text)
        tables = {
            name: TableFiles(
                StructType.fromJson(entry["schema"]),
                tuple(map(to_absolute, entry["folders"])),
                tuple(entry["key"]),
                entry.get("buckets", 0),
            )
            for name, entry in manifest["tables"].items()
        }
        return cls(manifest["number"], tables, manifest["marks"])


class Store(FileTables):
    """A snapshot of the store at ``root``, updated on `refresh` or commit. New stores are empty."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._versions = Folder(spark, f"{self.root}/_versions")
        self._committing = Lock()
        self._current = self._latest()

    def __contains__(self, name: str) -> bool:
        return name in self._current.tables

    @property
    def version(self) -> int:
        """The snapshot's version, equal to the number of commits it includes."""
        return self._current.number

    def refresh(self) -> None:
        """Load the latest version to pick up commits from other writers."""
        with self._committing:
            self._current = self._latest()

    def files(self, name: str) -> TableFiles:
        if name not in self:
            raise MissingTableError(f"The store at {self.root} has no table {name!r}")
        return self._current.tables[name]

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``like`` if missing."""
        return self._current.tables.get(name, TableFiles(like.schema)).read(self.spark)

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a mark: progress metadata that a job committed along with its changes."""
        return self._current.marks.get(name, default)

    def stage(
        self, name: str, df: DataFrame, folder_per: str | None = None
    ) -> TableFiles:
        """Stage ``df`` for a later commit. It is not visible to readers until committed.

        If ``folder_per`` is given, partition by that column into ``part=<value>`` folders. The
        usage log is always partitioned by month so reports on recent usage can prune older data.
        """
        partition_col = F.col(folder_per) if folder_per else None
        return TableFiles.write(
            df,
            f"{self.root}/{name}/{uuid.uuid4().hex}",
            part=event_month() if name == EVENTS.name else partition_col,
            buckets=self.mark(SEAT_BUCKETS, 0) if name in BUCKETED_TABLES else 0,
        )

    def commit(
        self, changes: Mapping[str, Change], marks: Mapping[str, Any] | None = None
    ) -> None:
        """Write the changes concurrently, then publish them and the marks as one new version."""
        with self._committing:
            tables = map_concurrently(
                self.spark, lambda name: self._changed(name, changes[name]), changes
            )
            self._publish(tables, marks or {})

    def compact(self, name: str, newest: int | None = None) -> None:
        """Compact all of a table's writes, or only the last ``newest``, into a single write.

        An upserted table is always fully rewritten, because later folders supersede earlier ones.
        """
        files = self.files(name)
        retained_writes = (
            set() if newest is None or files.key else set(files.writes[:-newest])
        )
        compacted = self.stage(
            name,
            files.where(lambda write, _: write not in retained_writes).read(self.spark),
        )
        retained_files = replace(
            files.where(lambda write, _: write in retained_writes), key=()
        )
        self.commit({name: Replace(retained_files.followed_by(compacted))})

    def unused_folders(self) -> list[str]:
        """List data folders unreferenced by this version. Delete them only if no job is running."""
        referenced = {
            write for files in self._current.tables.values() for write in files.writes
        }
        data_folders = (
            f"{self.root}/{table}/{folder}"
            for table in Folder(self.spark, self.root).matching("[!_]*")
            for folder in Folder(self.spark, f"{self.root}/{table}").matching(
                "[0-9a-f]" * 32
            )
        )
        return [folder for folder in data_folders if folder not in referenced]

    def _changed(self, name: str, change: Change) -> TableFiles:
        data = change.rows
        key = tuple(change.key) if isinstance(change, Upsert) else ()
        # A row appended to an upserted table must supersede any earlier tombstone for its key.
        if isinstance(change, Append) and name in self:
            key = self.files(name).key
        if key and isinstance(data, DataFrame):
            data = data.withColumn(REVISION, F.lit(self.version + 1).cast("bigint"))
        staged = data if isinstance(data, TableFiles) else self.stage(name, data)
        if isinstance(change, Replace):
            return staged
        existing = self._current.tables.get(name, TableFiles(staged.schema))
        if _column_types(existing) != _column_types(staged):
            raise ValueError(
                f"{name} holds {existing.schema.simpleString()}, not {staged.schema.simpleString()}"
            )
        return existing.followed_by(replace(staged, key=key))

    def _publish(
        self, tables: Mapping[str, TableFiles], marks: Mapping[str, Any]
    ) -> None:
        """Publish the next version, failing if another writer changed these tables or marks."""

        def get_affected_state(version: _Version) -> tuple[list, list]:
            return [*map(version.tables.get, tables)], [*map(version.marks.get, marks)]

        base = self._current
        while get_affected_state(base) == get_affected_state(self._current):
            candidate = _Version(
                base.number + 1, {**base.tables, **tables}, {**base.marks, **marks}
            )
            try:
                self._versions.publish_text(
                    f"{candidate.number}.json", candidate.to_json(self.root)
                )
            except FileExistsError:
                base = self._latest()
            else:
                self._current = candidate
                return
        raise StaleStoreError(
            f"{self.root} has changed; open it again and repeat the job"
        )

    def _latest(self) -> _Version:
        # Version numbers are contiguous, so exponential search finds the latest without a listing.
        number, step = 0, 1
        while step:
            if f"{number + step}.json" in self._versions:
                number, step = number + step, step * 2
            else:
                step //= 2
        if number == 0:
            return _Version()
        return _Version.from_json(self._versions.read_text(f"{number}.json"), self.root)


def open_tables(spark: SparkSession, path: str) -> FileTables:
    """Open the tables at ``path``, which is either a store or a plain folder of Parquet tables."""
    store = Store(spark, path)
    return store if store.version else ParquetTables(spark, path)


def scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch folder, deleted when the application exits."""
    return Store(spark, scratch_folder(spark, "store"))


def working_copy(source: FileTables) -> Store:
    """Shallow-clone the six tables of ``source`` into a scratch store, never modifying the source.

    The clone references the source's files, so no data is copied regardless of table size.
    """
    store = scratch_store(source.spark)
    store.commit({name: Replace(source.files(name)) for name in STORED_TABLES})
    return store


def _column_types(files: TableFiles) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in files.schema}
