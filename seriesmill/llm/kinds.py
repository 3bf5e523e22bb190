"""Cluster the texts of one category with spherical k-means over sparse features (Dhillon and Modha, 2001)."""

import numpy as np

from seriesmill.llm.arrays import offsets_to_segment_ids, sum_segments

_SWEEPS = 20
_NUM_STARTS = 4


def cluster_rows(
    features: np.ndarray, offsets: np.ndarray, values: np.ndarray, count: int
) -> np.ndarray:
    """Deterministically assign each row to one of at most ``count`` clusters, numbered from 0 by descending size."""
    if not values.any():
        return np.zeros(len(offsets) - 1, np.int64)
    row_idx = offsets_to_segment_ids(offsets)
    norms = np.sqrt(sum_segments(values * values, offsets))
    values = values / np.where(norms, norms, 1)[row_idx]

    def compute_centroid_similarities(member_mask: np.ndarray) -> np.ndarray:
        centroid = np.bincount(features, values * member_mask[row_idx])
        return sum_segments(centroid[features] * values, offsets) / (
            np.linalg.norm(centroid) or 1
        )

    def run_kmeans(seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        similarities = np.zeros((count, len(norms)))
        for cluster in range(count):
            weights = ((1 - similarities.max(axis=0)) ** 2 + 1e-12) * (norms > 0)
            similarities[cluster] = compute_centroid_similarities(
                np.arange(len(norms))
                == rng.choice(len(norms), p=weights / weights.sum())
            )
        for _ in range(_SWEEPS):
            labels = similarities.argmax(axis=0)
            similarities = np.array(
                [
                    compute_centroid_similarities(labels == cluster)
                    for cluster in range(count)
                ]
            )
            if (similarities.argmax(axis=0) == labels).all():
                break
        return similarities

    labels = max(
        map(run_kmeans, range(_NUM_STARTS)),
        key=lambda similarities: similarities.max(axis=0).sum(),
    ).argmax(axis=0)
    return np.argsort(np.argsort(-np.bincount(labels, minlength=count), kind="stable"))[
        labels
    ]
