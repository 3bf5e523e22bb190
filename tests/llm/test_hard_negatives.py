"""Tests for hard negative mining against brute-force pairwise scores in arbitrary-precision Python integers."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from seriesmill.llm import hard_negatives
from seriesmill.llm.bit_codes import BitCoder
from seriesmill.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, anchor_stride, config=MiningConfig()):
    rows = [
        (vec_id, [math.floor(256 * value) for value in vector], label)
        for vec_id, vector, label in rows
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        candidates = (
            row for row in rows if row[0] != anchor_id and len(row[1]) == len(anchor)
        )
        ranked = sorted(
            (-sum(map(int.__mul__, anchor, vector)), vec_id, label)
            for vec_id, vector, label in candidates
        )
        positives = [
            (vec_id, -score) for score, vec_id, label in ranked if label == anchor_label
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in positives[: config.positives]:
            eligible_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if 30 * positive_score <= 100 * score <= 90 * positive_score
            ]
            for rank, (vec_id, score) in enumerate(
                eligible_negatives[: config.negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, vec_id, positive_score, score)
                )
    return triplets


@pytest.mark.parametrize("dimension", [0, 1, 64, 100])
@pytest.mark.parametrize("layers", [1, 4, 60])
def test_inner_products_are_within_bounds(dimension, layers):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [
            rng.integers(-scale, scale + 1, (40, dimension))
            for scale in (0, 1, 200, 10**8)
        ]
    )
    vectors = np.vstack(
        [vectors, np.eye(dimension, dtype=int), np.ones((1, dimension), int)]
    )
    coder = BitCoder(dimension, layers)
    lower_bounds, upper_bounds = coder.bounds(
        coder.probe(vectors), coder.encode(vectors)
    )
    assert (lower_bounds <= vectors @ vectors.T).all() and (
        vectors @ vectors.T <= upper_bounds
    ).all()


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(2, 3, layers=1, block_anchors=30, block_rows=300)],
)
def test_matches_brute_force_across_block_sizes_with_ties_and_label_skew(
    spark, setting, mining
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    rng = np.random.default_rng(1)
    vectors = np.vstack(
        [
            rng.normal(size=(900, 24)),
            rng.integers(-1, 2, (300, 24)) / 256,
            np.ones((600, 24)),
        ]
    )
    labels = np.where(
        rng.random(len(vectors)) < 0.4, 0, rng.integers(1, 200, len(vectors))
    )
    rows = list(
        zip(
            range(-50, len(vectors)), rng.permutation(vectors).tolist(), labels.tolist()
        )
    )
    result_df = mine_hard_negatives(
        make_df(spark, VECTOR_SCHEMA, rows), col("vec_id") % 20 == 0, mining
    )
    assert_same_rows(result_df, brute_force(rows, 20, mining))


def test_bit_codes_prune_most_pairs_before_scoring(monkeypatch):
    scored_counts = []
    original_score_fn = hard_negatives._integer_scores
    monkeypatch.setattr(
        hard_negatives,
        "_integer_scores",
        lambda *args: scored_counts.append(len(args[0])) or original_score_fn(*args),
    )
    vectors = pa.array(
        np.random.default_rng(2).normal(0, 32, (20_000, 64)).astype(int).tolist()
    )
    code, alignments, residual = hard_negatives._encode(vectors, MiningConfig().layers)
    columns = {
        "id": range(len(vectors)),
        "vector": vectors,
        "code": code,
        "alignments": alignments,
        "residual": residual,
    }
    columns |= {
        name: [value] * len(vectors)
        for name, value in {"tile": 0, "dimension": 64, "label": "a"}.items()
    }
    columns["bands"] = [[{"low": 0, "high": 10**9}]] * 20 + [None] * (len(vectors) - 20)

    (result_batch,) = hard_negatives._search_tiles(
        [pa.record_batch(columns)], 10, True, MiningConfig().layers
    )
    assert len(result_batch) == 200 and sum(scored_counts) < 0.2 * 20 * len(vectors)


def test_handles_edge_cases(spark):
    valid_rows = [
        (0, [1.0, 0.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [0.5, 0.0], 2),
        (3, [0.95, 0.0], 2),
        (4, [-1.0, 0.0], 1),
    ]
    valid_rows += [
        (5, [0.0, 0.0], 1),
        (6, [0.0, 9.0], 2),
        (7, [0.5, 0.0, 0.0], 2),
        (10, [], 1),
        (11, [], 1),
        (12, [], 2),
    ]
    valid_rows += [
        (20, [8e6], 1),
        (21, [8e6], 1),
        (22, [7e6], 2),
        (30, [1.0] * 5000, 3),
    ]
    invalid_vectors = [
        None,
        [0.5, None],
        [0.5, math.nan],
        [0.5, -math.inf],
        [0.5, 1e300],
    ]
    rows = [
        *valid_rows,
        *((40, vector, 2) for vector in invalid_vectors),
        (41, [0.5, 0.0], None),
        (None, [0.5, 0.0], 2),
    ]
    rows += [valid_rows[2], (2, [0.4, 0.0], 2), (2, None, 3)]
    embeddings_df = add_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, rows), "vector", "is_anchor", "rank", "tile"
    )

    expected = brute_force(valid_rows, 10)
    assert [row[:4] for row in expected] == [
        (0, 1, 1, 2),
        (0, 5, 1, 6),
        (10, 11, 1, 12),
        (20, 21, 1, 22),
    ]
    assert_same_rows(
        mine_hard_negatives(embeddings_df, col("vec_id") % 10 == 0), expected
    )
    assert mine_hard_negatives(embeddings_df, lit(None).cast("boolean")).collect() == []
    assert mine_hard_negatives(embeddings_df.limit(0), lit(True)).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        MiningConfig(negatives=0)
