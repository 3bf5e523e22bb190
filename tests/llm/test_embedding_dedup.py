"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if

from seriesmill.llm import embedding_dedup
from seriesmill.llm.embedding_dedup import embedding_duplicates
from seriesmill.skew import joins
from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clusters(sizes_and_noise, seed=0):
    rng = np.random.default_rng(seed)
    return np.vstack(
        [
            rng.normal(size=32) + noise * rng.normal(size=(size, 32))
            for size, noise in sizes_and_noise
        ]
    )


def brute_force(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = np.arange(len(unit_vectors))
    while (
        (
            min_neighbour_ids := np.where(
                adjacency, component_ids, len(component_ids)
            ).min(axis=1)
        )
        < component_ids
    ).any():
        component_ids = min_neighbour_ids
    return [
        (
            vec_id,
            int(adjacency[vec_id].sum()) - 1,
            int(component_ids[vec_id]),
            bool(component_ids[vec_id] == vec_id),
        )
        for vec_id in range(len(unit_vectors))
    ]


def table(spark, vectors, labels):
    return make_df(
        spark,
        VECTOR_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )


@pytest.mark.parametrize(
    "limit", [joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_counts_each_link_once_across_hash_tables_tiles_cliques_and_duplicates(
    spark, hot_keys, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    vectors = make_clusters(
        [(200, 0.1), (120, 0.16), (40, 0), *[(3, 0.13)] * 40, (100, 9)]
    )
    vectors = np.random.default_rng(1).permutation(
        np.vstack([vectors, vectors[:30], 3 * vectors[200:210]])
    )
    labels = (np.arange(len(vectors)) % 5 == 0).astype(int)
    result_df = embedding_duplicates(
        table(spark, vectors, labels), miss_rate=1e-9, block_rows=20
    )
    assert_same_rows(result_df, brute_force(vectors, labels))


def test_default_hash_tables_have_high_recall_and_no_false_positives(spark):
    vectors = make_clusters([(4, 0.135)] * 400)
    labels = np.zeros(len(vectors), int)
    actual_counts = np.array(
        sorted(collect_tuples(embedding_duplicates(table(spark, vectors, labels))))
    )[:, 1]
    expected_counts = np.array(brute_force(vectors, labels))[:, 1]
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() >= 0.99 * expected_counts.sum() > 1000


def test_counts_links_in_tight_cluster_without_pairwise_comparison(spark, monkeypatch):
    compared_row_counts = []
    original_map_blocks = embedding_dedup.map_blocks

    def spy_map_blocks(df, *args):
        compared_row_counts.append(df.count())
        return original_map_blocks(df, *args)

    monkeypatch.setattr(embedding_dedup, "map_blocks", spy_map_blocks)
    result_df = embedding_duplicates(
        table(spark, make_clusters([(1500, 0.02)]), np.zeros(1500, int))
    )
    assert collect_tuples(result_df.select("n_links", "component_id").distinct()) == [
        (1499, 0)
    ]
    assert compared_row_counts == [0]


def make_correlated_vectors(count, similarity, seed):
    """Generate unit vectors with pairwise cosines near ``similarity``, mimicking correlated text embeddings."""
    rng = np.random.default_rng(seed)
    vectors = similarity**0.5 * np.eye(64)[seed] + (
        (1 - similarity) / 64
    ) ** 0.5 * rng.normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def measure_pair_share_and_recall(spark, monkeypatch, vectors, **options):
    """Return the fraction of all pairs compared in tiles and the recall on 500 injected near-duplicates."""
    pair_counts = []
    original_map_blocks = embedding_dedup.map_blocks

    def spy_map_blocks(df, keys, *args):
        block_sizes_df = df.groupBy(*keys).agg(
            *(count_if(col("block") == col(side)) for side in keys[1:])
        )
        pair_counts.extend(
            left_size * right_size
            for *_, left_size, right_size in collect_tuples(block_sizes_df)
        )
        return original_map_blocks(df, keys, *args)

    monkeypatch.setattr(embedding_dedup, "map_blocks", spy_map_blocks)
    orthogonal = np.random.default_rng(9).normal(size=(500, 64))
    orthogonal -= (orthogonal * vectors[:500]).sum(axis=1, keepdims=True) * vectors[
        :500
    ]
    near_duplicates = 0.981 * vectors[:500] + (
        1 - 0.981**2
    ) ** 0.5 * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    vectors = np.vstack([near_duplicates, vectors])
    result_df = embedding_duplicates(
        table(spark, vectors, np.zeros(len(vectors), int)), **options
    )
    true_positives = result_df.where(
        "vec_id = component_id + 500 AND vec_id < 1000"
    ).count()
    return sum(pair_counts) / math.comb(len(vectors), 2), true_positives / 500


def test_correlated_vectors_produce_few_candidate_pairs(spark, monkeypatch):
    compared_fraction, recall = measure_pair_share_and_recall(
        spark, monkeypatch, make_correlated_vectors(16_000, 0.8, 0)
    )
    assert compared_fraction < 0.02 and recall >= 0.99


def test_rehashes_dense_region_missed_by_sampling(spark, monkeypatch):
    samplers = [embedding_dedup._sampled_cosines] * 9 + [
        lambda classes, count: (np.zeros(100), count)
    ]
    monkeypatch.setattr(
        embedding_dedup, "_sampled_cosines", lambda *args: samplers.pop()(*args)
    )
    vectors = np.vstack(
        [make_correlated_vectors(3000, 0.85, 1), make_correlated_vectors(1000, 0, 2)]
    )
    compared_fraction, recall = measure_pair_share_and_recall(
        spark, monkeypatch, vectors, block_rows=32
    )
    assert compared_fraction < 0.2 and recall >= 0.99 and len(samplers) < 9


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singletons = [
        *((vector, 1) for vector in invalid_vectors),
        *[([1.0, 1.0], None)] * 2,
        ([1.0, 1.0], 2),
        ([1.0, 1.0, 0.0], 1),
    ]
    duplicate_rows = [
        (-1, [1.0, 1.0], 1),
        (-2, [1e300, 1e300], 1),
        *[(-3, [1e-300, 1e-300], 1)] * 2,
        (-3, None, 1),
    ]
    rows = [
        *((vec_id, *row) for vec_id, row in enumerate(singletons)),
        *duplicate_rows,
        (None, [1.0, 1.0], 1),
    ]
    embeddings_df = add_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, rows), "n_links", "vector"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))]
    assert_same_rows(
        embedding_duplicates(embeddings_df),
        expected + [(-n, 2, -3, n == 3) for n in (1, 2, 3)],
    )
    assert embedding_duplicates(embeddings_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        embedding_duplicates(embeddings_df, threshold=0)
