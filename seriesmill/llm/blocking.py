"""Turn hash buckets into size-bounded blocks of rows for in-task comparison, without materialising candidate pairs."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from seriesmill.llm.tasks import iter_with_memory_release, rebatch_by_group
from seriesmill.skew.joins import estimate_broadcast_bytes, skew_join
from seriesmill.storage.scratch import checkpoint_and_compact, compact_with_metrics

TILE_KEYS = ["group", "left", "right"]

# Groups are merged if their union has at most _SMALL_GROUP rows, or at most _MORE_PAIRS times their total pair count.
_SMALL_GROUP, _MORE_PAIRS = 16, 2


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the rows and count them in the same pass."""
    rows, metrics = compact_with_metrics(rows)
    return rows, metrics["count"]


def join_aggregates(
    rows: DataFrame, aggregates: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows that have an ``id`` column to their aggregates, where ``size`` is the row count per join key.

    The maximum size determines whether any key needs salting, so sampling is skipped when there is no hot key.
    """
    aggregates, metrics = compact_with_metrics(aggregates, largest=F.max("size"))
    return skew_join(
        rows, aggregates.drop("size"), on, ["id"], how, metrics["largest"] or 0
    )


def join_large_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`join_aggregates`, for aggregates that cover only the few large groups.

    The aggregates are broadcast if their measured size allows, which avoids shuffling a large group into one task.
    """
    aggregates, metrics = compact_with_metrics(
        aggregates,
        largest=F.max("size"),
        bytes=estimate_broadcast_bytes(aggregates.columns),
    )
    return skew_join(
        rows,
        aggregates.drop("size"),
        on,
        ["id"],
        how,
        metrics["largest"] or 0,
        metrics["bytes"],
    )


def size() -> Column:
    """Return the ``size`` row count aggregate required by :func:`join_aggregates`."""
    return F.count("*").alias("size")


def candidate_groups(entries: DataFrame) -> DataFrame:
    """Return ``(group, id)`` rows such that any two IDs sharing a bucket in ``(bucket, id, is_home)`` share a group.

    Only buckets with multiple IDs and at least one ``is_home`` entry are used. Similar rows collide in many buckets,
    so buckets with the same minimum ID are merged, then each group is merged with the first group containing its
    minimum ID. Either merge is skipped if it would add too many candidate pairs.
    """
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("target"), bool_or("is_home").alias("is_home"), size()
    )
    buckets = buckets.where(col("is_home") & (col("size") > 1)).selectExpr(
        "bucket AS group", "target", "size"
    )
    members = _merge_groups(entries.selectExpr("bucket AS group", "id"), buckets)
    targets = members.groupBy(col("id").alias("least")).agg(
        F.min("target").alias("target")
    )
    groups = (
        members.groupBy("group")
        .agg(F.min("id").alias("least"), size())
        .join(targets, "least")
        .drop("least")
    )
    return _merge_groups(members.drop("target"), groups).drop("target")


def _merge_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Reassign ``(group, id)`` members to their target in ``(group, target, size)``, unless it adds too many pairs."""
    members = checkpoint_and_compact(
        join_aggregates(
            members, groups.withColumn("partners", col("size").cast("double")), "group"
        )
    )
    merged_members = members.groupBy("target", "id").agg(
        F.sum("partners").alias("pairs")
    )
    merged_groups = merged_members.groupBy("target").agg(
        F.sum("pairs").alias("pairs"), size()
    )
    group_size = col("size")
    rejected_merges = merged_groups.where(
        (group_size > _SMALL_GROUP) & (group_size**2 > _MORE_PAIRS * col("pairs"))
    )
    group = (
        when(col("pairs").isNull(), col("target"))
        .otherwise(col("group"))
        .alias("group")
    )
    return checkpoint_and_compact(
        join_large_group_aggregates(members, rejected_merges, "target", "left")
        .select(group, "id", "target")
        .distinct()
    )


def assign_tiles(
    members: DataFrame, get_block_count: Callable[[Column], Column]
) -> DataFrame:
    """Replicate members ``(group, id, load, settled, ...)`` into tiles so each pair in a group is compared just once.

    A group is hashed into ``get_block_count(total load)`` blocks, and a tile pairs the blocks ``left`` and ``right``.
    ``settled`` members are already known to be connected, so they get separate blocks never paired with each other.
    """
    load, is_settled = col("load"), col("settled")
    block_counts = (
        members.groupBy("group")
        .agg(
            F.sum(when(~is_settled, load)).alias("open"),
            F.sum(when(is_settled, load)).alias("closed"),
            size(),
        )
        .where(col("open").isNotNull())
        .select(
            "group",
            "size",
            *(
                get_block_count(coalesce(name, lit(0))).alias(name)
                for name in ("open", "closed")
            ),
        )
    )
    open_blocks = col("open")
    closed_blocks = col("closed")
    id_hash = xxhash64("id")
    block = when(is_settled, open_blocks + pmod(id_hash, closed_blocks)).otherwise(
        pmod(id_hash, open_blocks)
    )
    num_replicas = when(is_settled, open_blocks).otherwise(open_blocks + closed_blocks)
    return (
        join_aggregates(members, block_counts, "group")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_replicas - 1)))
        .withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
        .drop("load", "settled", "open", "closed", "partner")
    )


def map_blocks(
    rows: DataFrame,
    keys: list[str],
    kernel: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to batches of complete blocks and their offsets. Each block is sorted by ``id``, if present.

    Most blocks have two or three rows, so the overhead of one call and one Arrow batch per block would dominate.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            kernel(batch, offsets)
            for batch, offsets in rebatch_by_group(
                iter_with_memory_release(batches), keys
            )
        )

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *{"id"} & set(rows.columns))
        .mapInArrow(process_partition, schema)
    )


def label_local_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``count`` rows with the smallest index in its connected component, given edges ``(src, dst)``."""
    labels = np.arange(count)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((compressed_labels := labels[labels]) != labels).any():
            labels = compressed_labels
        src, dst = labels[src], labels[dst]
    return labels
