"""Find near-duplicate embeddings with E8 lattice hashing and verify them by cosine similarity.

1. Identical vectors are collapsed into one weighted equivalence class. Each class is hashed to its home cell and the
   nearest cells in several tables. Cell granularity is tuned on sampled cosine similarities, since real embeddings
   often share a common direction.
2. Classes that collide in a cell form candidate groups. Members of oversized groups are rehashed if finer cells would
   separate them. Up to this point, joins carry only IDs and cell keys.
3. Group members within half the threshold angle of the centroid are all linked to each other. The links in such a
   clique are counted without pairwise comparison, regardless of its size.
4. The remaining pairs in each group are compared in tiles of bounded size, which emit a count and one link per row. A
   pair that shares several groups is counted only in the first.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    mode,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from seriesmill.llm.arrays import to_list_array, flatten_lists, offsets_to_segment_ids
from seriesmill.llm.blocking import (
    TILE_KEYS,
    candidate_groups,
    checkpoint_and_count,
    join_large_group_aggregates,
    label_local_components,
    map_blocks,
    size,
    assign_tiles,
)
from seriesmill.llm.lattice import LatticeHash
from seriesmill.llm.tasks import with_arrow_columns
from seriesmill.operators.components import connected_components
from seriesmill.session import get_shuffle_partitions
from seriesmill.skew.joins import skew_join
from seriesmill.storage.scratch import checkpoint_and_compact, compact_with_metrics

_FINGERPRINT = ["high", "low"]
_SAMPLED_VECTORS = 1024
_KEYS_AT_ONCE = 1 << 23
_SMALLEST_CROWD = 64
_SMALLEST_BLOCK = 16
_ROUNDING_MARGIN = 1e-9


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    probes: int = 4,
    miss_rate: float = 1e-3,
    block_rows: int = 1024,
) -> DataFrame:
    """Find near-duplicates in ``(vec_id, embedding, label)`` and return ``(vec_id, n_links, component_id, kept)``.

    Vectors with the same dimension and label are linked if their double-precision cosine similarity is at least
    ``threshold``. A pair exactly at the threshold is missed with a probability of about ``miss_rate`` per hashing pass;
    more similar pairs are missed less often. The hash tables are fitted on a sample of 1,024 vectors, which affects
    only their cost. ``n_links`` counts a vector's direct links, ``component_id`` is the minimum ``vec_id`` in its
    connected component, and ``kept`` marks the vector with that ID. Each task compares about ``block_rows`` by
    ``block_rows`` vectors at a time, and groups larger than ``block_rows`` are considered oversized.

    A vector is never linked if it is null, empty or all zeros, contains a null or non-finite value, or has a null
    label. Rows are deduplicated by ``vec_id``, keeping the maximum valid label and vector. Rows with a null ``vec_id``
    are dropped, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")
    vectors = checkpoint_and_compact(_fingerprint_embeddings(embeddings))
    classes = (
        vectors.where(col("vector").isNotNull())
        .groupBy(*_FINGERPRINT, "space")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("weight"),
            first("vector").alias("vector"),
        )
    )
    classes = with_arrow_columns(
        classes, _norms, "norm double", col("vector"), slice_size=1 << 18
    )
    classes, metrics = compact_with_metrics(classes, largest=F.max("weight"))

    fit_index = partial(
        LatticeHash.fitted, threshold, probes=probes, miss_rate=miss_rate
    )
    groups = _build_candidate_groups(
        classes,
        fit_index(*_sampled_cosines(classes, metrics["count"])),
        fit_index,
        block_rows,
    )
    groups = groups.groupBy("id").agg(sort_array(collect_set("group")).alias("groups"))
    members = _with_cliques(classes.drop(*_FINGERPRINT).join(groups, "id"), threshold)
    links = checkpoint_and_compact(
        _compare_members(members, threshold, block_rows).unionByName(
            _link_within_cliques(members)
        )
    )
    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select("id", "parent")).withColumnRenamed(
        "node", "id"
    )
    class_results = classes.join(link_counts, "id", "left").join(
        components, "id", "left"
    )
    class_results = class_results.select(
        *_FINGERPRINT,
        (coalesce("n_links", lit(0)) + col("weight") - 1).alias("n_links"),
        coalesce("component", "id").alias("component"),
    )
    component = coalesce("component", "id")
    fingerprints = vectors.select("id", *_FINGERPRINT)
    return skew_join(
        fingerprints,
        class_results,
        _FINGERPRINT,
        ["id"],
        row_count=metrics["largest"] or 0,
    ).select(
        col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == col("id")).alias("kept"),
    )


def _fingerprint_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one fingerprinted row per ID. ``vector`` is null if invalid; ``space`` hashes the label and dimension."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return (
        embeddings.where(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.max(when(is_valid, struct("label", "embedding"))).alias("row"))
        .select(
            "id",
            col("row.embedding").alias("vector"),
            xxhash64("row.label", F.size("row.embedding")).alias("space"),
            *(xxhash64(lit(name), "row").alias(name) for name in _FINGERPRINT),
        )
    )


def _sampled_cosines(classes: DataFrame, count: int) -> tuple[np.ndarray, float]:
    """Return cosine similarities of sampled same-space pairs and the estimated comparable vectors per vector."""
    id_hash = xxhash64("id")
    stride = max(1, count // (2 * _SAMPLED_VECTORS))
    sampled_classes = (
        classes.where(pmod(id_hash, stride) == 0)
        .orderBy(id_hash)
        .limit(_SAMPLED_VECTORS)
    )
    sample = sampled_classes.select("space", "norm", "vector").toArrow()
    cosines = [np.zeros(0)]
    for rows, matrix in _group_by_dimension(sample["vector"].combine_chunks()):
        unit_vectors = matrix / sample["norm"].to_numpy()[rows, None]
        spaces = sample["space"].to_numpy()[rows]
        cosines.append(
            (unit_vectors @ unit_vectors.T)[np.triu(spaces[:, None] == spaces, 1)]
        )
    cosines = np.concatenate(cosines)
    return cosines, count * len(cosines) / max(1, math.comb(len(sample), 2))


def _build_candidate_groups(
    classes: DataFrame,
    index: LatticeHash,
    fit_index: Callable[..., LatticeHash],
    block_rows: int,
) -> DataFrame:
    """Return ``(group, id)`` rows, recursively rehashing oversized groups if refitting on them yields finer cells."""
    slice_size = min(1 << 16, _KEYS_AT_ONCE // index.keys)
    hashed = with_arrow_columns(
        classes,
        partial(_hash, index=index),
        "cells array<long>",
        col("vector"),
        col("norm"),
        slice_size=slice_size,
    )
    cells = checkpoint_and_compact(hashed.select("id", "space", "cells")).select(
        "*", posexplode("cells").alias("place", "cell")
    )
    is_home = col("place") % (index.probes + 1) == 0
    groups = candidate_groups(
        cells.select(
            "id", xxhash64("space", "cell").alias("bucket"), is_home.alias("is_home")
        )
    )

    oversized, n_oversized = checkpoint_and_count(
        groups.groupBy("group").agg(size()).where(col("size") > block_rows)
    )
    if not n_oversized:
        return groups
    to_rehash, count = checkpoint_and_count(
        classes.join(
            join_large_group_aggregates(groups, oversized, "group", "left_semi"),
            "id",
            "left_semi",
        )
    )
    finer_index = fit_index(*_sampled_cosines(to_rehash, count))
    if finer_index.lattices <= index.lattices:
        return groups
    rehashed = _build_candidate_groups(
        to_rehash, finer_index, fit_index, block_rows
    ).withColumn("group", xxhash64("group", lit(finer_index.lattices)))
    return join_large_group_aggregates(
        groups, oversized, "group", "left_anti"
    ).unionByName(rehashed)


def _with_cliques(members: DataFrame, threshold: float) -> DataFrame:
    """Add a ``clique`` column holding each member's largest group.

    It is null unless the group has more than ``_SMALLEST_CROWD`` members and the member is close to its centroid.
    """
    members = checkpoint_and_compact(members)
    keys = ["group", "space"]
    memberships = members.select("id", "space", explode("groups").alias("group"))
    large_groups, n_large = checkpoint_and_count(
        memberships.groupBy(*keys).agg(size()).where(col("size") > _SMALLEST_CROWD)
    )
    if not n_large:
        return members.withColumn("clique", lit(None).cast("long"))
    large_memberships = join_large_group_aggregates(
        memberships, large_groups.withColumn("rows", col("size")), keys
    )
    largest_group = large_memberships.groupBy("id").agg(
        F.max(struct("rows", "group"))["group"].alias("group")
    )
    assigned = checkpoint_and_compact(members.join(largest_group, "id", "left"))
    centroids = (
        assigned.where(col("group").isNotNull())
        .select(*keys, "norm", posexplode("vector").alias("axis", "value"))
        .groupBy(*keys, "axis")
        .agg(avg(col("value") / col("norm")).alias("value"), size())
        .groupBy(*keys, "size")
        .agg(
            sort_array(collect_list(struct("axis", "value")))["value"].alias(
                "centroid"
            ),
            sqrt(F.sum(col("value") ** 2)).alias("length"),
        )
    )
    products = zip_with(
        "vector",
        "centroid",
        lambda value, centroid_value: value / col("norm") * centroid_value,
    )
    cosine = try_divide(
        aggregate(products, lit(0.0), lambda acc, x: acc + x), col("length")
    )
    is_close = cosine >= math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    memberships = join_large_group_aggregates(assigned, centroids, keys, "left")
    return checkpoint_and_compact(
        memberships.select(
            *members.columns, when(is_close, col("group")).alias("clique")
        )
    )


def _link_within_cliques(members: DataFrame) -> DataFrame:
    clique_members = members.where(col("clique").isNotNull()).select(
        "clique", "space", "id", "weight"
    )
    cliques = clique_members.groupBy("clique", "space").agg(
        F.sum("weight").alias("total"), F.min("id").alias("parent"), size()
    )
    joined = join_large_group_aggregates(clique_members, cliques, ["clique", "space"])
    return joined.select(
        "id", (col("total") - col("weight")).alias("n_links"), "parent"
    )


def _compare_members(
    members: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    target_blocks = math.ceil(
        math.sqrt(2 * get_shuffle_partitions(members.sparkSession))
    )

    def get_block_count(row_count: Column) -> Column:
        blocks_for_parallelism = least(
            ceil(row_count / _SMALLEST_BLOCK), lit(target_blocks)
        )
        return greatest(ceil(row_count / block_rows), blocks_for_parallelism)

    memberships = members.withColumn("group", explode("groups"))
    main_cliques = (
        memberships.groupBy("group")
        .agg(mode("clique", deterministic=True).alias("main"), size())
        .dropna()
    )
    clique = col("clique")
    columns = {
        "load": lit(1),
        "settled": clique.isNotNull() & clique.eqNullSafe(col("main")),
    }
    # Treat a vector with no clique as a singleton clique.
    columns["clique"] = when(clique.isNull(), xxhash64("id", "space")).otherwise(clique)
    tiles = assign_tiles(
        join_large_group_aggregates(memberships, main_cliques, "group", "left")
        .withColumns(columns)
        .drop("main"),
        get_block_count,
    )
    return map_blocks(
        tiles,
        TILE_KEYS,
        partial(_compare_tiles, threshold=threshold),
        "id long, n_links long, parent long",
    )


def _norms(vectors: pa.Array) -> list[np.ndarray]:
    norms = np.zeros(len(vectors))
    for rows, matrix in _group_by_dimension(vectors):
        # Scale first so that squaring doesn't overflow or underflow a double.
        max_abs = np.abs(matrix).max(axis=1, keepdims=True)
        norms[rows] = np.linalg.norm(matrix / max_abs, axis=1) * max_abs[:, 0]
    return [norms]


def _hash(vectors: pa.Array, norms: pa.Array, index: LatticeHash) -> list[pa.Array]:
    cells = np.zeros((len(vectors), index.tables, index.probes + 1), np.int64)
    for rows, matrix in _group_by_dimension(vectors):
        cells[rows] = index.cells(matrix / norms.to_numpy()[rows, None])
    return [to_list_array(cells.ravel(), np.arange(len(vectors) + 1) * index.keys)]


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, values.to_numpy()[offsets[rows, None] + np.arange(length)].astype(
            np.float64
        )


def _compare_tiles(
    batch: pa.RecordBatch, tiles: np.ndarray, threshold: float
) -> pa.RecordBatch:
    columns = {
        name: batch[name].to_numpy()
        for name in ("id", "space", "weight", "norm", "clique", "block", *TILE_KEYS)
    }
    (values, value_offsets), (groups, group_offsets) = flatten_lists(
        batch["vector"]
    ), flatten_lists(batch["groups"])
    values = values.to_numpy()
    groups = groups.to_numpy()
    n_links = np.zeros(len(batch), np.int64)
    parents = columns["id"].copy()
    for start, stop in pairwise(tiles.tolist()):
        tile = {name: column[start:stop] for name, column in columns.items()}
        left, right = (
            np.flatnonzero(tile["block"] == tile[side]) for side in ("left", "right")
        )
        unit_vectors = (
            _to_matrix(values, value_offsets[start : stop + 1]) / tile["norm"][:, None]
        )
        linked = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
            tile["space"][left, None] == tile["space"][right]
        )
        linked &= tile["clique"][left, None] != tile["clique"][right]
        if tile["left"][0] == tile["right"][0]:
            linked &= left[:, None] < right
        if not linked.any():
            continue
        earlier_groups = _earlier_groups(
            groups, group_offsets[start : stop + 1], tile["group"][0]
        )
        linked &= earlier_groups[left] @ earlier_groups[right].T == 0
        n_links[start + left] += linked @ tile["weight"][right]
        n_links[start + right] += tile["weight"][left] @ linked
        left_idx, right_idx = np.nonzero(linked)
        parents[start:stop] = tile["id"][
            label_local_components(stop - start, left[left_idx], right[right_idx])
        ]
    has_links = n_links > 0
    return pa.record_batch(
        [columns["id"][has_links], n_links[has_links], parents[has_links]],
        ["id", "n_links", "parent"],
    )


def _to_matrix(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Stack consecutive vectors into a zero-padded float64 matrix. Lengths differ only if two cell keys collide."""
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values[
        offsets[0] : offsets[-1]
    ]
    return matrix


def _earlier_groups(groups: np.ndarray, offsets: np.ndarray, group: int) -> np.ndarray:
    """Return a binary row-by-group membership matrix for the groups before ``group`` that contain multiple rows."""
    group_ids = groups[offsets[0] : offsets[-1]]
    _, inverse, counts = np.unique(group_ids, return_inverse=True, return_counts=True)
    mask = (group_ids < group) & (counts[inverse] > 1)
    unique_groups, column_idx = np.unique(group_ids[mask], return_inverse=True)
    matrix = np.zeros((len(offsets) - 1, len(unique_groups)), np.float32)
    matrix[offsets_to_segment_ids(offsets)[mask], column_idx] = 1
    return matrix
