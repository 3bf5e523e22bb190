"""Partitioning by row count to keep task size bounded when aggregating large tables of narrow rows.

Spark sizes tasks by compressed bytes, but narrow rows take many times that space in a sort or hash table. With few
duplicates, map-side aggregation also holds an entire file split in memory for little benefit. Large tables are
therefore repartitioned by key first, with a partition count based on their row count. Map-side aggregation before
the shuffle is used only for hot keys and small tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from seriesmill.skew.hot_keys import is_hot_key, estimate_salt_buckets

ROWS_PER_TASK = "spark.seriesmill.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 1_000_000
_BYPASS_MERGE_THRESHOLD = "spark.shuffle.sort.bypassMergeThreshold"
_DEFAULT_BYPASS_MERGE_THRESHOLD = 200

# A transformation that reduces the rows of each key independently of all other keys.
Reduction = Callable[[DataFrame], DataFrame]


def get_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a partition count rounded up to a multiple of the core count, or None if the rows fit in one task."""
    min_partitions = row_count / int(
        spark.conf.get(ROWS_PER_TASK, None) or _DEFAULT_ROWS_PER_TASK
    )
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(min_partitions / cores) if min_partitions > 1 else None


@dataclass(frozen=True, eq=False)
class KeyPartitioner:
    """A strategy for partitioning a table, or any subset of it, by ``key``. It never affects results."""

    key: str
    tasks: int | None
    is_hot: Column | None

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeyPartitioner:
        """Build a partitioner by eagerly counting ``df`` and, if it is large, sampling it for hot keys.

        Streaming DataFrames are treated as small.
        """
        tasks = (
            None if df.isStreaming else get_partition_count(df.sparkSession, df.count())
        )
        salt_buckets = (
            estimate_salt_buckets(df.select(key), [key], tasks=tasks) if tasks else None
        )
        return cls(key, tasks, None if salt_buckets is None else salt_buckets > 1)

    def for_part(self, subset_df: DataFrame) -> KeyPartitioner:
        """Return a partitioner for a subset, counting its rows only if fewer partitions could avoid a shuffle."""
        spark = subset_df.sparkSession
        if (self.tasks or 0) <= int(
            spark.conf.get(_BYPASS_MERGE_THRESHOLD, None)
            or _DEFAULT_BYPASS_MERGE_THRESHOLD
        ):
            return self
        tasks = get_partition_count(spark, subset_df.count())
        return KeyPartitioner(self.key, tasks, self.is_hot if tasks else None)

    def measures(self) -> list[Column]:
        """Return the metrics to observe while writing the reduced table, for use in :meth:`for_reduced`."""
        is_hot = lit(False) if self.is_hot is None else self.is_hot
        return [count("*").alias("row_count"), count_if(is_hot).alias("hot_rows")]

    def for_reduced(
        self, spark: SparkSession, row_count: int, hot_rows: int
    ) -> KeyPartitioner:
        """Return a partitioner for the reduced table. No key has gained rows, and hot keys may no longer be hot."""
        tasks = get_partition_count(spark, row_count)
        still_hot = tasks and is_hot_key(spark, hot_rows, row_count, tasks)
        return KeyPartitioner(self.key, tasks, self.is_hot if still_hot else None)

    def reduce(self, df: DataFrame, reduction: Reduction) -> DataFrame:
        """Apply ``reduction``, which must aggregate map-side, without shuffling a hot key's raw rows to one task."""
        if self.is_hot is None:
            return reduction(self._dealt(df))
        return reduction(self._dealt(df.where(~self.is_hot))).unionByName(
            reduction(df.where(self.is_hot))
        )

    def gather(self, df: DataFrame, reduce_hot_keys: Reduction) -> DataFrame:
        """Repartition a large table by key after ``reduce_hot_keys`` has reduced the hot keys to a bounded size.

        Subsequent aggregations and windows on the key need no further shuffle. Small tables are returned unchanged.
        """
        if self.is_hot is None:
            return self._dealt(df)
        return self._dealt(
            df.where(~self.is_hot).union(
                reduce_hot_keys(df.where(self.is_hot)).select(*df.columns)
            )
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by key into ``tasks`` partitions, if set.

        Above the bypass merge threshold, a map task buffers all its output, which is gigabytes for a file split.
        In that case, first shuffle to fewer partitions, which needs no buffer and which Spark reads in small chunks.
        """
        if not self.tasks:
            return df
        threshold = int(
            df.sparkSession.conf.get(_BYPASS_MERGE_THRESHOLD, None)
            or _DEFAULT_BYPASS_MERGE_THRESHOLD
        )
        if 0 < threshold < self.tasks:
            df = df.hint("rebalance", threshold, self.key)
        return df.repartition(self.tasks, self.key)
