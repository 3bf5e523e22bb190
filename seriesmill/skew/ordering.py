"""Skew-aware ordered window functions.

``Window.partitionBy(key)`` sorts all rows of a key in one task. This module range-partitions hot keys into
consecutive blocks instead. The window function runs on each block independently, and a small table with one row
per block supplies the carry value from the other blocks. All other keys use a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from seriesmill.session import get_shuffle_partitions
from seriesmill.skew.hot_keys import estimate_salt_buckets
from seriesmill.storage.scratch import checkpointed

_BLOCK = "_block"
_CARRY = "_carry"

# Blocks are hash-partitioned across tasks, so the load is balanced only with several blocks per task.
_RANGES_PER_TASK = 4


@dataclass(frozen=True, eq=False)
class Scan:
    """A window function in four steps: evaluate within a block, aggregate per block, carry across blocks, combine."""

    within: Callable[[WindowSpec], Column]
    per_block: Callable[[Column], Column]
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_count() -> Scan:
    """Build a scan for the 1-based row number within each key."""
    return Scan(
        within=lambda window: row_number().over(window).cast("bigint"),
        per_block=lambda sort_key: count("*"),
        across=lambda count_col, window: F.sum(count_col).over(window) - col(count_col),
        combine=_add_carry,
    )


def total_count() -> Scan:
    """Build a scan for the total row count of each key."""
    return Scan(
        within=lambda window: count("*").over(_unbounded_window(window)),
        per_block=lambda sort_key: count("*"),
        across=lambda count_col, window: F.sum(count_col).over(
            _unbounded_window(window)
        )
        - col(count_col),
        combine=_add_carry,
    )


def running_sum(value: Column) -> Scan:
    """Build a scan for the cumulative sum of ``value``, including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        per_block=lambda sort_key: F.sum(value),
        across=lambda sum_col, window: F.sum(sum_col).over(window) - col(sum_col),
        combine=_add_carry,
    )


def running_max(value: Column) -> Scan:
    """Build a scan for the cumulative maximum of ``value``, including the current row."""
    return Scan(
        within=lambda window: F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        per_block=lambda sort_key: F.max(value),
        across=lambda max_col, window: F.max(max_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=greatest,
    )


def lag(value: Column) -> Scan:
    """Build a scan for the previous row's ``value``. Nullable values must be wrapped in a struct."""
    return Scan(
        within=lambda window: F.lag(value).over(window),
        per_block=lambda sort_key: max_by(value, sort_key),
        across=lambda last_col, window: F.lag(last_col).over(window),
        combine=coalesce,
    )


def lead(value: Column) -> Scan:
    """Build a scan for the next row's ``value``. Nullable values must be wrapped in a struct."""
    return Scan(
        within=lambda window: F.lead(value).over(window),
        per_block=lambda sort_key: min_by(value, sort_key),
        across=lambda first_col, window: F.lead(first_col).over(window),
        combine=coalesce,
    )


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by the ``order`` columns."""

    keys: Sequence[str]
    order: Sequence[str]
    cold: DataFrame
    blocks: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        merge_ties: Column | None = None,
    ) -> OrderedGroups:
        """Group the rows, range-partitioning hot keys into blocks of roughly equal size.

        If rows can tie on ``order``, ``merge_ties`` must be an aggregate that merges them into one row. Hot keys
        are deduplicated before range partitioning; other keys reuse the shuffle their window already requires.
        """

        def deduplicate(subset_df: DataFrame) -> DataFrame:
            return (
                subset_df
                if merge_ties is None
                else subset_df.groupBy(*keys, *order).agg(merge_ties)
            )

        salt_buckets = estimate_salt_buckets(
            df, keys, identity=[*keys, *order] if merge_ties is None else None
        )
        if salt_buckets is None:
            return cls(keys, order, deduplicate(df.repartition(*keys)), None)
        range_count = _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
        hot_df = deduplicate(df.where(salt_buckets > 1)).repartitionByRange(
            range_count, *keys, *order
        )
        # Range boundaries come from a random sample, so checkpoint to keep block IDs stable across reads.
        blocks_df = checkpointed(hot_df.withColumn(_BLOCK, spark_partition_id()))
        return cls(
            keys,
            order,
            deduplicate(df.where(salt_buckets == 1).repartition(*keys)),
            blocks_df,
        )

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan."""

        def build_window_columns(*partition_cols: str) -> dict[str, Column]:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            return {name: scan.within(window) for name, scan in scans.items()}

        cold_df = self.cold.withColumns(build_window_columns(*self.keys))
        if self.blocks is None:
            return replace(self, cold=cold_df)
        blocks_df = (
            self.blocks.withColumns(build_window_columns(*self.keys, _BLOCK))
            .join(broadcast(self._carries(scans)), [*self.keys, _BLOCK], "left")
            .withColumns(
                {
                    name: scan.combine(col(name), col(_CARRY)[name])
                    for name, scan in scans.items()
                }
            )
        )
        return replace(self, cold=cold_df, blocks=blocks_df.drop(_CARRY))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``. Subsequent scans see only the matching rows."""
        blocks_df = None if self.blocks is None else self.blocks.where(condition)
        return replace(self, cold=self.cold.where(condition), blocks=blocks_df)

    def rows(self) -> DataFrame:
        """Return all rows, including the scan columns added so far."""
        return (
            self.cold
            if self.blocks is None
            else self.cold.unionByName(self.blocks.drop(_BLOCK))
        )

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute one row of carry values per block, bounded by the number of hot keys plus the number of ranges."""
        key_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        carry = struct(
            *(scan.across(name, key_window).alias(name) for name, scan in scans.items())
        )
        return (
            self.blocks.groupBy(*self.keys, _BLOCK)
            .agg(
                *(
                    scan.per_block(struct(*self.order)).alias(name)
                    for name, scan in scans.items()
                )
            )
            .select(*self.keys, _BLOCK, carry.alias(_CARRY))
        )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_carry(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))
