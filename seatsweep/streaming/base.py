"""Base class for streaming jobs, providing file sources and exactly-once commits."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seatsweep.functions.frames import skew_semi_join, union_by_name
from seatsweep.policy import IdleRule
from seatsweep.schema import SCHEMAS
from seatsweep.scratch import materialize, short_lived_intermediates
from seatsweep.sources.store import Change, Replace, StaleStoreError, Store
from seatsweep.sources.tables import TableFiles

# Tiered compaction fan-in: merge this many batch folders into one, then this many merged folders,
# and so on. This keeps reads fast however long the stream runs.
MERGED_AT_ONCE = 32

# Maximum total attempts per batch. The batch is recomputed after each write conflict.
COMMIT_ATTEMPTS = 5

# By default, Spark ignores files more than a week older than the newest file it has seen.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


class StreamJob(ABC):
    """Reads Parquet files arriving in ``<landing>/<input>`` and maintains tables in a store.

    Files and folders must arrive atomically; names that begin with "_" are ignored until renamed.

    Each batch's changes are committed together with its batch ID. Batches replayed after a restart
    are detected by that ID, so every row is applied exactly once. Each batch sees everything other
    jobs committed before it started.

    Stored tables are far larger than a batch. Jobs read them with `rows_for`, so that small key
    sets are broadcast and the stored table is scanned without a shuffle.
    """

    inputs: ClassVar[tuple[str, ...]]
    table: ClassVar[str]
    depends_on_rule: ClassVar[bool] = False
    is_stateful: ClassVar[bool] = False
    output_mode: ClassVar[str] = "append"

    def __init__(self, store: Store, rule: IdleRule | None = None) -> None:
        self.store = store
        self.rule = rule or IdleRule()
        # Marks set by `changes`, to be committed with the current batch.
        self.marks: dict[str, Any] = {}

    def opening_tables(self) -> Mapping[str, Change]:
        """Return the initial tables to commit once, before the first batch."""
        return {}

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the streaming transformations to ``df``, the union of the job's inputs."""
        return df

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> Mapping[str, Change]:
        """Compute the table changes for one micro-batch of `transform`'s output."""

    def start(self, landing: str, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or availableNow if unset."""
        self._open()
        spark = self.store.spark
        streams = (
            spark.readStream.schema(SCHEMAS[name])
            .options(**_FILE_SOURCE_OPTIONS)
            .parquet(f"{landing}/{name}")
            for name in self.inputs
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(union_by_name(streams))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/_streams/{self.table}")
            .trigger(**trigger)
            .foreachBatch(self._commit)
        )
        with _one_partition_per_core_by_default(spark):
            return writer.start()

    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""
        return self.store.read(self.table)

    def write_now(self, name: str, df: DataFrame) -> tuple[DataFrame, TableFiles]:
        """Stage ``df``; return the staged data for reuse in this batch and the files to commit."""
        files = self.store.stage(name, df)
        return files.read(self.store.spark), files

    def rows_for(self, df: DataFrame, name: str, key: Sequence[str]) -> DataFrame:
        """Return the rows of a stored table whose ``key`` appears in ``df``."""
        return self.store.read(name, only=df.select(*key).distinct())

    def stored_for(self, df: DataFrame, name: str, key: Sequence[str]) -> DataFrame:
        """Return earlier batches' rows for the keys in ``df``, from a table with its schema."""
        return skew_semi_join(self.store.read_or_empty(name, like=df), df, key)

    @property
    def _last_batch(self) -> str:
        return f"stream:{self.table}"

    def _open(self) -> None:
        """Commit the initial tables on first start. On restart, verify the rule is unchanged."""
        rule_mark = f"stream-rule:{self.table}"
        rule = (
            [self.rule.as_of.isoformat(), self.rule.idle_days]
            if self.depends_on_rule
            else []
        )
        if self.store.mark(rule_mark) is None:
            self.store.commit(
                self.opening_tables(), marks={rule_mark: rule, self._last_batch: -1}
            )
        elif self.store.mark(rule_mark) != rule:
            raise ValueError(
                f"{self.table} was begun for {self.store.mark(rule_mark)}, not {rule}"
            )

    def _commit(self, batch_df: DataFrame, number: int) -> None:
        # Spark's state store only advances when the batch is fully evaluated, so force evaluation
        # even if the batch is a replay or is joined to an empty table.
        if number <= self.store.mark(self._last_batch):
            batch_df.write.format("noop").mode("append").save()
            return
        # The streaming session disables adaptive execution; the union rebinds the batch to ours.
        batch_df = TableFiles(batch_df.schema).read(self.store.spark).union(batch_df)
        with short_lived_intermediates():
            changes = self._apply(
                materialize(batch_df) if self.is_stateful else batch_df, number
            )
        self._compact(
            [name for name in changes if not isinstance(changes[name], Replace)], number
        )

    def _apply(self, batch_df: DataFrame, number: int) -> Mapping[str, Change]:
        for _ in range(COMMIT_ATTEMPTS):
            self.store.refresh()
            if number <= self.store.mark(self._last_batch):
                raise StaleStoreError(f"Another stream is writing {self.table}")
            with suppress(StaleStoreError):
                changes = self.changes(batch_df)
                self.store.commit(
                    changes, marks={**self.marks, self._last_batch: number}
                )
                return changes
        raise StaleStoreError(
            f"Other jobs keep changing the tables behind {self.table}"
        )

    def _compact(self, table_names: Sequence[str], number: int) -> None:
        batch_count = number + 1
        while batch_count % MERGED_AT_ONCE == 0:
            batch_count //= MERGED_AT_ONCE
            for name in table_names:
                # Compaction is best-effort: a write conflict only leaves the table uncompacted.
                with suppress(StaleStoreError):
                    self.store.compact(name, newest=MERGED_AT_ONCE)


@contextmanager
def _one_partition_per_core_by_default(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core unless explicitly configured.

    Streaming state keeps its initial partition count, and the default of 200 is rarely suitable.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
