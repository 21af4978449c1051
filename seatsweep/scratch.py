"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from seatsweep.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

MAX_LOOKUP_ROWS = 500_000
MAX_LOOKUP_BYTES = 8 << 20

_intermediate_folders: ContextVar[list[Folder] | None] = ContextVar(
    "short_lived", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach and that outlives them: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="seatsweep-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a path that doesn't exist yet and is cleaned up on application exit."""
    return f"{temporary_folder(spark, purpose).path}/{purpose}"


def temporary_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty folder under the shared folder, to be deleted on application exit."""
    folder = Folder(spark, f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}")
    folder.file_system.mkdirs(folder.location)
    scoped_folders = _intermediate_folders.get()
    if scoped_folders is None:
        folder.file_system.deleteOnExit(folder.location)
    else:
        scoped_folders.append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet for reuse. The files are deleted on application exit.

    Unlike a checkpoint, Parquet allows column pruning downstream and gives Spark accurate size
    statistics, so that it broadcasts the result exactly when it is small.
    """
    return _write_and_read_back(temporary_folder(rows.sparkSession, "step"), rows)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table for a join to a much wider table, such as one with long text.

    Shuffling the wide table is expensive, so the lookup gets a broadcast hint if it is within
    ``MAX_LOOKUP_ROWS`` and ``MAX_LOOKUP_BYTES``. Larger lookups fall back to a shuffle join.
    """
    folder = temporary_folder(rows.sparkSession, "lookup")
    lookup = _write_and_read_back(folder, rows)
    size_bytes = folder.file_system.getContentSummary(folder.location).getLength()
    can_broadcast = size_bytes <= MAX_LOOKUP_BYTES and lookup.count() <= MAX_LOOKUP_ROWS
    return lookup.hint("broadcast") if can_broadcast else lookup


def materialize_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and immediately delete its intermediate files."""
    outer_context = copy_context()
    with short_lived_intermediates():
        return outer_context.run(materialize, build_df())


def _write_and_read_back(folder: Folder, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike `materialize`, this preserves partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def short_lived_intermediates() -> Iterator[None]:
    """Delete the files `materialize` writes in this block on exit, as streaming jobs require."""
    scoped_folders: list[Folder] = []
    token = _intermediate_folders.set(scoped_folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in scoped_folders:
            folder.file_system.delete(folder.location, True)
