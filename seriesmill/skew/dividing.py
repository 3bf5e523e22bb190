"""Partitioning and batching for workloads whose per-row cost is high relative to their size in bytes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from seriesmill.session import get_shuffle_partitions
from seriesmill.storage.scratch import checkpointed

_ROWS_PER_TASK = 10_000


def ensure_scan_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan to one partition per core if its splits would use fewer than half the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() * 2 < cores else df


def choose_partition_count(spark: SparkSession, max_rows: int) -> int:
    """Scale the partition count with ``max_rows`` up to the shuffle partition count, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        min(get_shuffle_partitions(spark), max_rows // _ROWS_PER_TASK),
    )


def split_into_batches(calls_df: DataFrame, key: str, count: int) -> list[DataFrame]:
    """Split calls into ``count`` batches to run and commit sequentially, so an interruption loses at most one."""
    if count < 1:
        raise ValueError(f"instalments must be at least 1, not {count}")
    if count == 1:
        return [calls_df]
    checkpointed_df = checkpointed(calls_df)
    batch_id = pmod(xxhash64(key, lit("instalment")), lit(count))
    return [checkpointed_df.where(batch_id == index) for index in range(count)]
