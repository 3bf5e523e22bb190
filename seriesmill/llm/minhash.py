"""Min-max hashing of shingle sets (Ji et al., "Min-Max Hash for Jaccard Similarity", ICDM 2013)."""

import math

import numpy as np

from seriesmill.llm.arrays import GOLDEN_RATIO_64, mix64


def bands_needed(similarity: float, band_rows: int, miss_rate: float) -> int:
    """Return the minimum band count for a false negative rate of at most ``miss_rate`` at this Jaccard similarity."""
    collision_prob = similarity**band_rows
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


def band_keys(
    shingles: np.ndarray, offsets: np.ndarray, bands: int, band_rows: int
) -> np.ndarray:
    """Return one row of ``bands`` LSH keys for each segment of shingle hashes. Segments must be non-empty.

    Each permutation is evaluated once and yields both the minimum and the maximum of a set. The minima of
    ``band_rows`` permutations form one band and their maxima form the next. Two sets collide in each band with
    probability ``similarity ** band_rows``. Since one element can't be both the minimum and the maximum, the two bands
    miss together no more often than independent bands would.
    """
    n_pairs = -(-bands // 2)
    # Multiplying by an odd number and adding a constant permutes the 32-bit integers.
    seeds = mix64(
        np.arange(1, n_pairs * band_rows + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ).view(np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    permuted = np.empty_like(values)
    starts = offsets[:-1]
    keys = np.repeat(
        np.arange(1, 2 * n_pairs + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64,
        len(starts),
        axis=1,
    )
    extrema = np.empty(keys.shape, np.uint32)
    for permutations in seeds.reshape(band_rows, n_pairs, 2):
        for pair_idx, (multiplier, increment) in enumerate(permutations):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            extrema[2 * pair_idx] = np.minimum.reduceat(permuted, starts)
            extrema[2 * pair_idx + 1] = np.maximum.reduceat(permuted, starts)
        keys = mix64(keys + extrema)
    return keys[:bands].T.view(np.int64)
