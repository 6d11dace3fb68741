"""Skew-tolerant window functions: running totals and previous or next values per key.

A regular window sends all rows of a key to one task. Here, a hot key's rows are range-partitioned
into slices, each slice is scanned by its own task, and one summary row per slice propagates state
across slice boundaries. All other keys use a regular window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    last,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tillworks.functions.totals import zero_if_null
from tillworks.operators.frames import union_by_name
from tillworks.operators.skew import SPLITS_PER_TASK, HotKeys
from tillworks.runtime import checkpoint_frame, get_shuffle_partitions

_SLICE = "_slice"


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class WindowMeasure:
    """Base class for a window calculation over `value` that can be merged across slices."""

    value: Column

    def within(self, window: WindowSpec) -> Column:
        """Compute the partial result within the row's own slice."""
        raise NotImplementedError

    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice into the summary that other slices need."""
        raise NotImplementedError

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from the summaries of the key's other slices."""
        raise NotImplementedError

    def combined(self, partial: Column, carry: Column) -> Column:
        """Merge the partial result and the carried value into the result over the whole key."""
        return coalesce(partial, carry)


class RunningTotal(WindowMeasure):
    """The cumulative sum of a non-null value, including the current row."""

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(_through_current_row(window))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_before_current_row(slice_window))

    def combined(self, partial: Column, carry: Column) -> Column:
        return partial + zero_if_null(carry)


class PreviousValue(WindowMeasure):
    """The last non-null value before the current row."""

    def within(self, window: WindowSpec) -> Column:
        return self.carried(self.value, window)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(_before_current_row(slice_window))


class NextValue(WindowMeasure):
    """The next row's value (`lead`), or null on a key's last row. `value` must be non-null."""

    def within(self, window: WindowSpec) -> Column:
        return self.carried(self.value, window)

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lead(summary).over(slice_window)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null keys and sorted by columns that are unique within a key."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: HotKeys | None = None,
    ) -> OrderedGroups:
        """Prepare `df` for window scans, detecting hot keys unless `hot` is provided."""
        hot = hot or HotKeys.find(df, keys)
        if hot.values is None:
            return cls(df, tuple(keys), tuple(order), sliced=False)
        # Checkpoint so that the two branches and the range sampling don't each recompute the input.
        hot_df, non_hot_df = hot.split(checkpoint_frame(df))
        num_slices = SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        ranges_df = hot_df.repartitionByRange(num_slices, *keys, *order)
        # Range bounds are sampled, so checkpoint to keep slice IDs stable across reads.
        checkpointed_df = checkpoint_frame(
            ranges_df.withColumn("_range", spark_partition_id())
        )
        # Rename afterwards: Spark 4.1 cannot plan a union directly over a checkpoint read twice.
        slices_df = checkpointed_df.withColumnRenamed("_range", _SLICE)
        return cls(
            union_by_name([slices_df, non_hot_df]),
            tuple(keys),
            tuple(order),
            sliced=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added by scans."""
        return self.frame.drop(_SLICE)

    def scan(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure. A later scan may use the columns of an earlier one."""
        window_keys = [*self.keys, _SLICE] if self.sliced else list(self.keys)
        window = Window.partitionBy(*window_keys).orderBy(*self.order)
        df = self.frame.withColumns({n: m.within(window) for n, m in measures.items()})
        if self.sliced:
            # Safe to broadcast at any input size: at most one row per slice plus one per hot key.
            carries_df = broadcast(self._carries(measures))
            merged_cols = {
                n: m.combined(col(n), col(f"_carry.{n}")) for n, m in measures.items()
            }
            df = (
                df.join(carries_df, window_keys, "left")
                .withColumns(merged_cols)
                .drop("_carry")
            )
        return replace(self, frame=df)

    def _carries(self, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        sort_key = struct(*self.order)
        summaries_df = (
            self.frame.filter(isnotnull(_SLICE))
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_cols = (
            m.carried(col(name), window).alias(name) for name, m in measures.items()
        )
        return summaries_df.select(
            *self.keys, _SLICE, struct(*carry_cols).alias("_carry")
        )
