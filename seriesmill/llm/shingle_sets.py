"""Hashed word shingle sets and exact Jaccard comparison within blocks of bounded size."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit

from seriesmill.llm.arrays import (
    deduplicate_segments,
    lengths_to_offsets,
    concat_ranges,
)
from seriesmill.llm.blocking import label_local_components
from seriesmill.llm.minhash import bands_needed
from seriesmill.llm.tasks import iter_slices
from seriesmill.llm.words import SPLIT_ON_WHITESPACE, Words, shingle_hashes

LINK_SCHEMA = "node long, parent long"

_MAX_MATRIX_CELLS = 1 << 21
_ALL_ROWS = slice(None)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and block size limits for near-duplicate detection.

    At each of the two LSH levels, a pair exactly at ``threshold`` shares no band with probability at most
    ``miss_rate``; more similar pairs are missed far less often. A block holds about ``block_rows`` texts, or fewer if
    their total shingle count exceeds ``block_shingles``.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    band_rows: int = 4
    miss_rate: float = 6e-6
    block_rows: int = 128
    block_shingles: int = 1 << 19

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.miss_rate < 1:
            raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")

    @property
    def bands(self) -> int:
        return bands_needed(self.threshold, self.band_rows, self.miss_rate)

    def reached_by(self, intersection, left_size, right_size):
        """Check whether the given intersection and set sizes meet the Jaccard threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            intersection * threshold.denominator
            >= (left_size + right_size - intersection) * threshold.numerator
        )

    def load(self, shingles: Column, block_rows: int | None = None) -> Column:
        """Return the fraction of a block that a set of this size occupies, capped so that any two sets fit."""
        fraction = greatest(
            shingles / self.block_shingles, lit(1 / (block_rows or self.block_rows))
        )
        return least(fraction, lit(0.5))


def shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with per-text offsets."""
    words = Words.of(texts, SPLIT_ON_WHITESPACE)
    width = similarity.shingle_words
    n_words = np.diff(words.offsets)
    # Pad short, non-empty texts to one full shingle.
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    counts = np.maximum(n_words + padding - width + 1, 0)
    shingles = shingle_hashes(hashes, width)[
        concat_ranges(lengths_to_offsets(n_words + padding)[:-1], counts)
    ]
    return deduplicate_segments(shingles.view(np.int64), lengths_to_offsets(counts))


def build_shingle_arrays(
    texts: pa.Array, similarity: SimilarityConfig
) -> list[np.ndarray]:
    """Return the output of :func:`shingle_sets` as one array per text."""
    chunks = (
        shingle_sets(texts[row_slice], similarity) for row_slice in iter_slices(texts)
    )
    return [
        shingle_set
        for shingles, offsets in chunks
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]


def link_blocks(
    batch: pa.RecordBatch,
    block_offsets: np.ndarray,
    sets: Sequence[np.ndarray],
    similarity: SimilarityConfig,
) -> pa.RecordBatch:
    """Link each row's ``component`` to that of the first row connected to it within its block.

    Rows flagged ``on_left`` are compared with rows flagged ``on_right``. ``sets`` may hold full shingle sets or their
    residuals against any reference set common to the block. The symmetric difference of two rows is the same either
    way, and together with ``n_shingles`` it determines the intersection size of the full sets.
    """
    nodes, sizes, *side_masks = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("component", "n_shingles", "on_left", "on_right")
    )
    parents = nodes.copy()
    size_deltas = sizes - np.array([len(shingles) for shingles in sets])
    for start, stop in pairwise(block_offsets.tolist()):
        left, right = (np.flatnonzero(mask[start:stop]) for mask in side_masks)
        set_sizes = sizes[start:stop]
        deltas = size_deltas[start:stop]
        intersections = (
            compute_intersection_sizes(sets[start:stop], left, right)
            + (deltas[left, None] + deltas[right]) // 2
        )
        left_matches, right_matches = np.nonzero(
            similarity.reached_by(
                intersections, set_sizes[left, None], set_sizes[right]
            )
        )
        parents[start:stop] = nodes[
            start
            + label_local_components(
                stop - start, left[left_matches], right[right_matches]
            )
        ]
    return pa.record_batch(
        [nodes[nodes != parents], parents[nodes != parents]], ["node", "parent"]
    )


def compute_intersection_sizes(
    sets: Sequence[np.ndarray],
    left: np.ndarray | slice = _ALL_ROWS,
    right: np.ndarray | slice = _ALL_ROWS,
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices.

    Only shingles found in multiple sets are counted, so the result is not valid for a set paired with itself.
    """
    shingles = np.concatenate(sets)
    set_indices = np.arange(len(sets))
    order = np.argsort(shingles)
    equals_previous = np.zeros(len(shingles) + 1, bool)
    equals_previous[1:-1] = np.diff(shingles[order]) == 0
    is_repeated = equals_previous[:-1] | equals_previous[1:]
    rows = np.repeat(set_indices, [len(shingle_set) for shingle_set in sets])[
        order[is_repeated]
    ]
    columns = np.cumsum(~equals_previous[:-1][is_repeated]) - 1

    intersections = np.zeros(
        (len(set_indices[left]), len(set_indices[right])), np.int64
    )
    n_columns = columns.max(initial=-1) + 1
    chunk_width = max(1, _MAX_MATRIX_CELLS // len(sets))
    for chunk_start in range(0, n_columns, chunk_width):
        start, stop = np.searchsorted(columns, [chunk_start, chunk_start + chunk_width])
        matrix = np.zeros(
            (len(sets), min(chunk_width, n_columns - chunk_start)), np.float32
        )
        matrix[rows[start:stop], columns[start:stop] - chunk_start] = 1
        intersections += (matrix[left] @ matrix[right].T).astype(np.int64)
    return intersections
