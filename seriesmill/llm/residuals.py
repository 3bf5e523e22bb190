"""Near-duplicate detection within large groups of similar texts, such as pages generated from one template.

These texts collide in most LSH bands because they share a *core* set of shingles. A text's *residual* is the symmetric
difference between its shingles and the core. Two texts have the same symmetric difference as their residuals, so these
short hash lists can replace the full sets losslessly. Near-duplicates must also have similar residuals, so a second
level of LSH banding, over residuals, subdivides the group.

A text close to the core can match others regardless of its residual. It gets no band keys and is compared with its
entire group.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from seriesmill.llm.arrays import to_list_array, flatten_lists, lengths_to_offsets
from seriesmill.llm.blocking import (
    TILE_KEYS,
    join_aggregates,
    join_large_group_aggregates,
    map_blocks,
    size,
    assign_tiles,
)
from seriesmill.llm.minhash import band_keys, bands_needed
from seriesmill.llm.shingle_sets import (
    LINK_SCHEMA,
    SimilarityConfig,
    compute_intersection_sizes,
    link_blocks,
    build_shingle_arrays,
)
from seriesmill.llm.tasks import with_arrow_columns
from seriesmill.storage.scratch import checkpoint_and_compact

_SAMPLED_MEMBERS = 64
_RESIDUALS_PER_TEXT = 8
# Minimum residual similarity bound for a member to be eligible for banding, and minimum eligible fraction of a group.
_LEAST_SIMILARITY, _LEAST_SHARE = 0.1, 0.75
# Safety factor applied to the sample's lowest similarity bound, since unsampled members will have lower ones.
_LENIENCY = 0.9
_MOST_BAND_ROWS = 6
_AFFORDABLE_BANDS = 64
_PAIRS_PER_COPY = 256


class _BandingConfig(NamedTuple):
    """LSH parameters for members with a residual similarity bound of ``least`` or more. Defaults to no banding."""

    least: float = np.inf
    bands: int = 0
    band_rows: int = 0


def with_residuals(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each member's ``residual`` and blocking columns from ``(group, id, n_shingles, settled, text)``.

    Each group's core and banding are estimated from a sample of members not marked ``settled``. The sample affects only
    the number of comparisons, not the results. ``keys`` holds a member's band keys, if any, and ``banded`` indicates
    whether its group uses banding. ``load`` is the fraction of a block that the member occupies, and ``blocks`` is its
    group's block count.
    """
    unresolved = members.where(~col("settled"))
    group_sizes = (
        unresolved.groupBy("group").agg(size()).withColumn("members", col("size"))
    )
    sample_window = Window.partitionBy("group").orderBy(xxhash64("id"), "id")
    # Downsample first so that tasks holding part of a group don't each shuffle a full sample.
    sample = (
        join_large_group_aggregates(unresolved, group_sizes, "group")
        .where(pmod(xxhash64("id"), "members") < 2 * _SAMPLED_MEMBERS)
        .withColumn("draw", row_number().over(sample_window))
        .where(col("draw") <= _SAMPLED_MEMBERS)
        .withColumn(
            "filled",
            F.sum(similarity.load(col("n_shingles"), _SAMPLED_MEMBERS)).over(
                sample_window
            ),
        )
        .where(col("filled") <= 1)
        .select("group", "id", "members", "text")
    )
    schema = "group long, core array<long>, banding struct<least double, bands long, band_rows long>"
    plans = map_blocks(
        sample, ["group"], partial(_plan_groups, similarity=similarity), schema
    )
    with_plans = join_large_group_aggregates(
        members, plans.join(members.groupBy("group").agg(size()), "group"), "group"
    )
    kernel = partial(_compute_residuals_and_band_keys, similarity=similarity)
    inputs = map(col, ("text", "core", "banding"))
    residuals = with_arrow_columns(
        with_plans, kernel, "residual array<long>, keys array<long>", *inputs
    ).select(
        *("group", "id", "n_shingles", "residual"),
        similarity.load(F.size("residual"), _get_rows_per_block(similarity)).alias(
            "load"
        ),
        "keys",
        (col("banding.bands") > 0).alias("banded"),
    )
    residuals = checkpoint_and_compact(residuals)
    return join_large_group_aggregates(
        residuals,
        residuals.groupBy("group").agg(ceil(F.sum("load")).alias("blocks"), size()),
        "group",
    )


def links_in_random_blocks(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link components within hash-partitioned blocks. This finds all links in a small group and most in a dense one."""
    side_flags = dict.fromkeys(["on_left", "on_right"], lit(True))
    with_blocks = members.withColumns(
        {"block": pmod(F.hash("id"), "blocks"), **side_flags}
    )
    return _find_links(with_blocks, ["group", "block"], similarity)


def remaining_links(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find all links between components in each group. The ``settled`` members already form a single component.

    Members are compared in the tiles of their LSH buckets. Those without band keys are compared with all other members
    in the tiles of the whole group.
    """
    metadata = members.drop("residual").withColumnRenamed("group", "crowd")
    has_keys = F.size("keys") > 0
    band_members = metadata.withColumn("group", explode("keys")).withColumn(
        "group", xxhash64("crowd", "group")
    )
    already_covered = when(col("banded"), has_keys).otherwise(col("settled"))
    assignments = band_members.unionByName(
        metadata.withColumns({"group": col("crowd"), "settled": already_covered})
    )
    group_stats = assignments.groupBy("group").agg(
        size(), (F.min("component") < F.max("component")).alias("mixed")
    )
    assignments = join_aggregates(
        assignments.select("crowd", "id", "group", "load", "settled"),
        group_stats.where("mixed"),
        "group",
    )
    side_flags = (
        (col("block") == col(side)).alias(f"on_{side}") for side in ("left", "right")
    )
    tiles = (
        assign_tiles(checkpoint_and_compact(assignments), ceil)
        .groupBy(col("crowd").alias("group"), "id")
        .agg(collect_list(struct(*TILE_KEYS, *side_flags)).alias("tiles"))
    )
    tile_rows = members.join(tiles, ["group", "id"]).select(
        "id", "component", "n_shingles", "residual", inline("tiles")
    )
    return _find_links(tile_rows, TILE_KEYS, similarity)


def _get_rows_per_block(similarity: SimilarityConfig) -> int:
    return _RESIDUALS_PER_TEXT * similarity.block_rows


def _find_links(
    rows: DataFrame, keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    def link_batch(batch: pa.RecordBatch, block_offsets: np.ndarray) -> pa.RecordBatch:
        return link_blocks(
            batch, block_offsets, _to_numpy_arrays(batch["residual"]), similarity
        )

    projected = rows.select(
        *keys, "id", "component", "n_shingles", "residual", "on_left", "on_right"
    )
    return map_blocks(projected, keys, link_batch, LINK_SCHEMA)


def _to_numpy_arrays(list_array: pa.Array) -> list[np.ndarray]:
    values, offsets = flatten_lists(list_array)
    return np.split(values.to_numpy(), offsets[1:-1])


def _flatten_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sets), lengths_to_offsets(_sizes(sets))


def _sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([len(shingles) for shingles in sets])


def _needed(
    sets: list[np.ndarray], residuals: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """Compute a residual similarity bound for each text.

    The residual similarity of two near-duplicates is at least the smaller of their bounds, because their symmetric
    difference cannot exceed the sum of their difference budgets.
    """
    diff_budgets = (
        _sizes(sets) * (1 - similarity.threshold) / (1 + similarity.threshold)
    )
    return (_sizes(residuals) - diff_budgets) / (_sizes(residuals) + diff_budgets)


def _plan_groups(
    sample: pa.RecordBatch, groups: np.ndarray, similarity: SimilarityConfig
) -> pa.RecordBatch:
    cores, bandings = [], []
    for start, stop in pairwise(groups.tolist()):
        sets = build_shingle_arrays(sample["text"][start:stop], similarity)
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        cores.append(shingles[2 * counts > len(sets)])
        bandings.append(
            _choose_banding(
                sets, cores[-1], sample["members"][start].as_py(), similarity
            )
        )
    group_ids = sample["group"].take(groups[:-1])
    bandings = pa.StructArray.from_arrays(zip(*bandings), _BandingConfig._fields)
    return pa.record_batch(
        {
            "group": group_ids,
            "core": to_list_array(*_flatten_sets(cores)),
            "banding": bandings,
        }
    )


def _choose_banding(
    sets: list[np.ndarray], core: np.ndarray, members: int, similarity: SimilarityConfig
) -> _BandingConfig:
    """Choose the banding with the lowest row replication and comparison cost.

    Only configurations that reduce the number of candidate pairs without using too many bands are considered.
    """
    residuals = [np.setxor1d(shingles, core, assume_unique=True) for shingles in sets]
    bounds = _needed(sets, residuals, similarity)
    eligible = np.flatnonzero(bounds >= _LEAST_SIMILARITY)
    if members <= _get_rows_per_block(similarity) or len(eligible) < _LEAST_SHARE * len(
        sets
    ):
        return _BandingConfig()
    intersections = compute_intersection_sizes(residuals, eligible, eligible)
    sizes = _sizes(residuals)[eligible]
    jaccard = (intersections / (sizes[:, None] + sizes - intersections))[
        np.triu_indices(len(eligible), 1)
    ]
    threshold = _LENIENCY * bounds[eligible].min()
    costs = {}
    for band_rows in range(1, _MOST_BAND_ROWS + 1):
        n_bands = bands_needed(threshold, band_rows, similarity.miss_rate)
        collision_rate = np.mean(jaccard**band_rows)
        cost = n_bands * (1 + members * collision_rate / _PAIRS_PER_COPY)
        if n_bands * collision_rate < 1 and (
            n_bands <= _AFFORDABLE_BANDS or cost < members / _PAIRS_PER_COPY
        ):
            costs[_BandingConfig(threshold, n_bands, band_rows)] = cost
    return min(costs, key=costs.get, default=_BandingConfig())


def _compute_residuals_and_band_keys(
    texts: pa.Array, cores: pa.Array, bandings: pa.Array, similarity: SimilarityConfig
) -> tuple:
    sets = build_shingle_arrays(texts, similarity)
    residuals = [
        np.setxor1d(*pair, assume_unique=True)
        for pair in zip(sets, _to_numpy_arrays(cores))
    ]
    thresholds, *band_shapes = (field.to_numpy() for field in bandings.flatten())
    band_shapes = np.column_stack(band_shapes)
    is_eligible = _needed(sets, residuals, similarity) >= thresholds
    keys = [np.zeros(0, np.int64)] * len(sets)
    for band_shape in np.unique(band_shapes[is_eligible], axis=0):
        rows = np.flatnonzero(is_eligible & (band_shapes == band_shape).all(axis=1))
        shingles, offsets = _flatten_sets([residuals[row] for row in rows])
        for row, row_keys in zip(
            rows, band_keys(shingles.view(np.uint64), offsets, *band_shape.tolist())
        ):
            keys[row] = row_keys
    return to_list_array(*_flatten_sets(residuals)), to_list_array(*_flatten_sets(keys))
