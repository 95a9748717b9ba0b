"""Sorts and window functions over groups of any size.

A Spark window sorts each group in one task, which a single hot key can overwhelm. This module
range-partitions oversized groups into consecutive slices. Each slice is scanned independently, and
one summary row per slice carries state across slice boundaries. Other groups use a regular window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizes import get_shuffle_partitions
from tallyhouse.operators.skew import HotKeys, get_max_group_rows
from tallyhouse.workspace import materialize

# Each slice and each hot key adds at most one summary row. Both are bounded in number, which makes
# the summaries safe to broadcast.
_MAX_SLICES = 20_000
_SLICE = "_slice"

# Spark pads part file numbers to five digits, so only this many files sort correctly by name.
MAX_SORTED_PARTITIONS = 100_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique per group."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Find the groups with over ``spark.tallyhouse.maxGroupRows`` rows, and slice them."""
        hot_keys = HotKeys.of(df, keys, unique_with=order_by)
        if not hot_keys:
            return cls(keys, order_by, df)
        num_slices = math.ceil(
            2 * sum(hot_keys.sizes.values()) / get_max_group_rows(df.sparkSession)
        )
        partitioned = df.where(hot_keys.is_hot).repartitionByRange(
            min(num_slices, _MAX_SLICES), *keys, *order_by
        )
        # Range boundaries are nondeterministic, so materialize the slices to keep them stable.
        sliced = materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))
        return cls(keys, order_by, df.where(~hot_keys.is_hot), sliced)

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE))

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``; subsequent operations see only the matching rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def with_previous(self, name: str, *columns: str) -> Self:
        """Add a struct of ``columns`` from the previous row, or null for a group's first row."""
        return self._with_neighbour(name, F.struct(*columns), F.lag, F.max_by)

    def with_next(self, name: str, *columns: str) -> Self:
        """Add a struct of ``columns`` from the next row, or null for a group's last row."""
        return self._with_neighbour(name, F.struct(*columns), F.lead, F.min_by)

    def with_row_number(self, name: str) -> Self:
        """Add the 1-based row number within each group."""
        return self.with_running_total(name, F.lit(1))

    def with_running_total(self, name: str, value: Column) -> Self:
        """Add the group's running sum of a non-null integer column, including the current row."""
        return self._with_sum(name, value, Window.currentRow)

    def with_total(self, name: str, value: Column) -> Self:
        """Add the sum of a non-null integer column over the entire group."""
        return self._with_sum(name, value, Window.unboundedFollowing)

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_agg: Callable
    ) -> Self:
        return self._with_scan(
            name,
            within=lambda window: offset_fn(value).over(window),
            summary=boundary_agg(value, F.struct(*self.order)),
            across=lambda summary, window: offset_fn(summary).over(window),
            combine=F.coalesce,
        )

    def _with_sum(self, name: str, value: Column, frame_end: int) -> Self:
        def sum_over_frame(column: Column, window: WindowSpec) -> Column:
            return F.sum(column).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        return self._with_scan(
            name,
            within=lambda window: sum_over_frame(value, window),
            summary=F.sum(value),
            across=lambda summary, window: sum_over_frame(summary, window) - summary,
            combine=lambda local_sum, carry: local_sum + carry,
        )

    def _with_scan(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Compute ``within`` per slice and ``across`` over slice summaries, then combine them."""
        group_window = Window.partitionBy(*self.keys)
        unsliced = self.whole.withColumn(
            name, within(group_window.orderBy(*self.order))
        )
        if self.sliced is None:
            return replace(self, whole=unsliced)

        slice_keys = [*self.keys, _SLICE]
        carry = across(F.col("_summary"), group_window.orderBy(_SLICE)).alias(
            "_carried"
        )
        summaries = self.sliced.groupBy(*slice_keys).agg(summary.alias("_summary"))
        carry_by_slice = F.broadcast(summaries.select(*slice_keys, carry))
        local_result = within(Window.partitionBy(*slice_keys).orderBy(*self.order))
        sliced = (
            lookup_join(self.sliced, carry_by_slice, slice_keys, nulls_match=True)
            .withColumn(name, combine(local_result, F.col("_carried")))
            .drop("_carried")
        )
        return replace(self, whole=unsliced, sliced=sliced)


def sort_with_tiebreaker(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally, allowing rows with the same sort key to span multiple partitions.

    Ties are broken by input partition ID, which is stable across task retries. If the result is
    written, file name order matches the sort order.
    """
    tagged = df.withColumn("_origin", F.spark_partition_id())
    order_by = [*order_by, "_origin"]
    if get_shuffle_partitions(df.sparkSession) <= MAX_SORTED_PARTITIONS:
        return tagged.sort(*order_by).drop("_origin")
    partitioned = tagged.repartitionByRange(MAX_SORTED_PARTITIONS, *order_by)
    return partitioned.sortWithinPartitions(*order_by).drop("_origin")


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the exact lower ``median`` and the count (``size``) of non-null values per group."""
    value_counts = (
        df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative_counts = (
        OrderedGroups.of(value_counts, keys, [value_col])
        .with_running_total("reached", F.col("count"))
        .with_total("size", F.col("count"))
        .rows
    )
    running_count = F.col("reached")
    group_size = F.col("size")
    is_median = (2 * running_count >= group_size) & (
        2 * (running_count - F.col("count")) < group_size
    )
    return cumulative_counts.where(is_median).select(
        *keys, F.col(value_col).alias("median"), "size"
    )
