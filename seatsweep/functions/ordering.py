"""Skew-resistant row numbers, running sums and lag/lead values for groups of any size.

A window function processes each group in a single task, which does not scale to a whole table or
a company-wide subscription. This module range-partitions rows by group and sort keys into evenly
sized partitions (slices), so a large group spans many tasks. The window is evaluated per
partition, then combined with a single carry value from the group's other partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatsweep.scratch import checkpoint

_PARTITION_COLUMN = "_slice"
_POSITION_COLUMN = "_position"
# monotonically_increasing_id() stores a row's index within its partition in the low 33 bits.
_INDEX_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class WindowMeasure:
    """An ordered window aggregate that can be computed per partition and then merged."""

    value: Column
    of_slice: Column
    fold: Callable[[Column], Column]
    add_carry: Callable[[Column, Column], Column]
    includes_own_row: bool = False
    backwards: bool = False

    def over(
        self, value: Column, within: Sequence[str], order_by: str, own_row: bool
    ) -> Column:
        """Aggregate ``value`` over the preceding rows in the measure's sort direction."""
        window = Window.partitionBy(*within).orderBy(
            F.desc(order_by) if self.backwards else order_by
        )
        frame_end = Window.currentRow if own_row else -1
        return self.fold(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the inclusive running sum of ``value``, which must not be null."""
    return WindowMeasure(
        value,
        of_slice=F.sum(value),
        fold=F.sum,
        add_carry=lambda local_sum, carry: local_sum + F.zeroifnull(carry),
        includes_own_row=True,
    )


def group_row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within each group."""
    return running_sum(F.lit(1))


def previous_value(column: str) -> WindowMeasure:
    """Return a measure for the previous non-null value of ``column`` within each group."""
    value = F.col(column)
    last_value = F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION_COLUMN)))
    return WindowMeasure(
        value, of_slice=last_value, fold=_last_non_null, add_carry=F.coalesce
    )


def next_value(column: str) -> WindowMeasure:
    """Return a measure for the next non-null value of ``column`` within each group."""
    value = F.col(column)
    first_value = F.min_by(value, F.when(value.isNotNull(), F.col(_POSITION_COLUMN)))
    return WindowMeasure(
        value,
        of_slice=first_value,
        fold=_last_non_null,
        add_carry=F.coalesce,
        backwards=True,
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


@dataclass(frozen=True)
class SortedFrame:
    """A DataFrame sorted and range-partitioned by `sort_within_groups`."""

    sliced: DataFrame
    within: tuple[str, ...]
    slices: int

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all computed columns and without the internal ordering columns."""
        return self.sliced.drop(_PARTITION_COLUMN, _POSITION_COLUMN)

    def where(self, condition: Column) -> SortedFrame:
        """Filter rows, preserving their order for a subsequent `scan`."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **measures: WindowMeasure) -> SortedFrame:
        """Add one column per measure, computed in sort order within each group."""
        partition_keys = [_PARTITION_COLUMN, *self.within]
        local_columns = {
            name: measure.over(
                measure.value,
                partition_keys,
                _POSITION_COLUMN,
                measure.includes_own_row,
            )
            for name, measure in measures.items()
        }
        if self.slices <= 1:
            return replace(self, sliced=self.sliced.withColumns(local_columns))
        merged_columns = {
            name: measure.add_carry(F.col(name), F.col("_carried")[name])
            for name, measure in measures.items()
        }
        # Safe to broadcast: only a partition's first and last groups can span other partitions,
        # so there are at most two rows per partition.
        carry_values = F.broadcast(self._carried(measures))
        result = (
            self.sliced.repartitionById(self.slices, _PARTITION_COLUMN)
            .withColumns(local_columns)
            .join(carry_values, partition_keys, "left")
            .withColumns(merged_columns)
            .select(*self.sliced.columns, *measures)
        )
        return replace(self, sliced=result)

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute each partition's carry values for groups that span multiple partitions."""
        partition_keys = [_PARTITION_COLUMN, *self.within]
        partial_aggregates = self.sliced.groupBy(partition_keys).agg(
            *(measure.of_slice.alias(name) for name, measure in measures.items())
        )
        carry_columns = {
            name: measure.over(
                F.col(name), self.within, _PARTITION_COLUMN, own_row=False
            )
            for name, measure in measures.items()
        }
        return (
            partial_aggregates.withColumns(carry_columns)
            .dropna(how="all", subset=list(measures))
            .select(*partition_keys, F.struct(*measures).alias("_carried"))
        )


def sort_within_groups(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> SortedFrame:
    """Sort rows by ``order_by`` within the groups defined by the ``within`` columns.

    Group keys must be non-null, and ``order_by`` must break all ties. Range boundaries are
    sampled, so the result is checkpointed to keep the partitions stable across downstream steps
    and retries after executor loss.
    """
    ordering_columns = {
        _PARTITION_COLUMN: F.spark_partition_id(),
        _POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    partitioned = checkpoint(
        df.orderBy(*within, *order_by).withColumns(ordering_columns)
    )
    return SortedFrame(partitioned, tuple(within), partitioned.rdd.getNumPartitions())


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Sort all rows and add column ``name`` with consecutive row numbers from ``start``."""
    ordered = sort_within_groups(df, order_by)
    row_counts = (
        dict(ordered.sliced.groupBy(_PARTITION_COLUMN).count().collect())
        if ordered.slices > 1
        else {}
    )
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(ordered.slices)), initial=start
    )
    # A single string literal is cheap to build even with tens of thousands of partitions.
    offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )
    row_number = offset_array[F.col(_PARTITION_COLUMN)] + F.col(
        _POSITION_COLUMN
    ).bitwiseAND(_INDEX_MASK)
    return ordered.sliced.withColumn(name, row_number).drop(
        _PARTITION_COLUMN, _POSITION_COLUMN
    )
