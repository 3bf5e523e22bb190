"""Compute an upper bound on each text's shingle overlap with any text in another component, in one shuffle."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.arrays import to_list_array, offsets_to_segment_ids
from seriesmill.llm.blocking import map_blocks
from seriesmill.llm.tasks import iter_slices
from seriesmill.session import get_shuffle_partitions

# Maps texts to their distinct shingle hashes and per-text offsets.
ShingleSetFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# A claim adds ``weight`` to the count for text ``id`` if its shingle is marked common or is found in multiple components.
_CLAIM_FIELDS = {
    "shingle": "long",
    "component": "long",
    "id": "long",
    "weight": "long",
    "is_common": "boolean",
}
_SHINGLES_PER_SHARD = 1 << 19
_FREQUENCY_THRESHOLD = 8


def shared_with_other_components(
    texts: DataFrame, sets: ShingleSetFn, shingle_count: int
) -> DataFrame:
    """Return ``(id, shared)``: an upper bound on the number of shingles each text shares with other components.

    Input rows are ``(id, component, text)``. Each task pre-aggregates the shingles it sees in multiple components, and
    also treats frequent shingles as common, which can only raise the bound. It therefore emits only a few claims per
    shingle, however many texts contain it. Claims are packed into arrays and shuffled in shards of bounded size. Texts
    with no shared shingles are omitted.
    """
    shards = max(
        get_shuffle_partitions(texts.sparkSession), shingle_count // _SHINGLES_PER_SHARD
    )
    schema = f"shard long, claims array<struct<{', '.join(map(' '.join, _CLAIM_FIELDS.items()))}>>"
    sharded_claims = texts.select("id", "component", "text").mapInArrow(
        partial(_shard_claims, sets=sets, shards=shards), schema
    )
    partial_counts = map_blocks(
        sharded_claims, ["shard"], _resolve_claims, "id long, shared long"
    )
    return partial_counts.groupBy("id").agg(F.sum("shared").alias("shared"))


def _shard_claims(
    batches: Iterator[pa.RecordBatch], sets: ShingleSetFn, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            claims = _build_claims(batch[row_slice], sets)
            order = np.argsort(shard_ids := claims.field("shingle").to_numpy() % shards)
            unique_shard_ids, starts = np.unique(shard_ids[order], return_index=True)
            yield pa.record_batch(
                {
                    "shard": unique_shard_ids,
                    "claims": to_list_array(claims.take(order), [*starts, len(order)]),
                }
            )


def _build_claims(batch: pa.RecordBatch, sets: ShingleSetFn) -> pa.StructArray:
    """Build claims for unresolved shingles (weight 1), common shingles (weight 0) and each text's common shingle count."""
    shingles, offsets = sets(batch["text"])
    ids = batch["id"].to_numpy()
    components = batch["component"].to_numpy()
    row_idx = offsets_to_segment_ids(offsets)
    unique_shingles, shingle_idx, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_common = _occurs_in_multiple_components(shingle_idx, components[row_idx]) | (
        counts >= _FREQUENCY_THRESHOLD
    )
    is_unresolved = ~is_common[shingle_idx]
    common_shingles = unique_shingles[is_common]
    claim_groups = [
        (
            shingles[is_unresolved],
            components[row_idx[is_unresolved]],
            ids[row_idx[is_unresolved]],
            1,
            False,
        ),
        (common_shingles, 0, 0, 0, True),
        (
            ids,
            components,
            ids,
            np.bincount(row_idx[~is_unresolved], minlength=len(ids)),
            True,
        ),
    ]
    columns = zip(*(np.broadcast_arrays(*group) for group in claim_groups))
    return pa.StructArray.from_arrays(
        [np.concatenate(column) for column in columns], list(_CLAIM_FIELDS)
    )


def _resolve_claims(batch: pa.RecordBatch, shards: np.ndarray) -> pa.RecordBatch:
    claim_columns = (
        column.to_numpy(zero_copy_only=False)
        for column in batch["claims"].flatten().flatten()
    )
    shingles, components, ids, weights, known_common = claim_columns
    shingle_idx = np.unique(shingles, return_inverse=True)[1]
    is_common = _occurs_in_multiple_components(shingle_idx, components)
    is_common[shingle_idx[known_common]] = True
    is_counted = is_common[shingle_idx] & (weights > 0)
    text_ids, text_idx = np.unique(ids[is_counted], return_inverse=True)
    return pa.record_batch(
        {
            "id": text_ids,
            "shared": np.bincount(text_idx, weights[is_counted]).astype(np.int64),
        }
    )


def _occurs_in_multiple_components(
    shingle_idx: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Return whether each distinct shingle indexed by ``shingle_idx`` occurs in more than one component."""
    reference_component = np.zeros(shingle_idx.max(initial=-1) + 1, np.int64)
    reference_component[shingle_idx] = components
    return np.bincount(shingle_idx, components != reference_component[shingle_idx]) > 0
