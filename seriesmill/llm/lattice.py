"""Locality-sensitive hashing of unit vectors using the Voronoi cells of the E8 lattice.

Decoding follows Conway and Sloane, "Fast Quantizing and Decoding Algorithms for Lattice Quantizers and Codes" (1982).
"""

import math
from itertools import combinations, product
from typing import Self

import numpy as np

from seriesmill.llm.arrays import mix64

# Per-coordinate standard deviation, in lattice units, of the projected difference of two vectors at the threshold.
_NEAR_DEVIATION = 0.15
_MAX_LATTICES = 7
# Processing one collision costs about as much as generating this many cell keys.
_KEYS_PER_COLLISION = 8
_TRIALS = 1024


def roots() -> np.ndarray:
    """Return the 240 shortest vectors of E8. Each points to a cell that shares a face with the origin's cell."""
    basis = np.eye(8)
    integer_roots = [
        a * basis[i] + b * basis[j]
        for i, j in combinations(range(8), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    return np.array(
        [
            *integer_roots,
            *(signs for signs in product((0.5, -0.5), repeat=8) if np.prod(signs) > 0),
        ]
    )


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row: the closer of its nearest points in D8 and in D8 + 1/2."""
    d8_points = _nearest_even_sum(points)
    coset_points = _nearest_even_sum(points - 0.5) + 0.5
    is_d8_closer = np.square(points - d8_points).sum(axis=1) <= np.square(
        points - coset_points
    ).sum(axis=1)
    return np.where(is_d8_closer[:, None], d8_points, coset_points)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_idx = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_idx] += np.where(
        points[odd_rows, max_error_idx] >= rounded[odd_rows, max_error_idx], 1, -1
    )
    return rounded


class LatticeHash:
    """Multi-probe LSH tables with a false negative rate of about ``miss_rate`` at cosine similarity ``threshold``.

    Each table randomly projects a vector onto ``lattices`` copies of E8 and emits keys for its home cell and the
    ``probes`` cells across the nearest faces. Two vectors collide if either emits the other's home cell. The collision
    probability is estimated by simulation and determines the number of tables. Using more lattices reduces false
    positives but requires more tables.
    """

    def __init__(self, threshold: float, lattices: int, probes: int, miss_rate: float):
        self.lattices = lattices
        self.probes = probes
        self._roots = roots()
        self._scale = _NEAR_DEVIATION / max(math.sqrt(2 - 2 * threshold), 1e-3)
        rng = np.random.default_rng(lattices)
        self._coefficients = rng.integers(-(2**63), 2**63, (lattices, 8))

        collisions = trials = 0
        while collisions < _TRIALS / 4:
            left = rng.uniform(0, 2, (_TRIALS, 8 * lattices))
            left, right = self._cells_at(left), self._cells_at(
                left + rng.normal(0, _NEAR_DEVIATION, left.shape)
            )
            collisions += (
                ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1).sum()
            )
            trials += _TRIALS
        self.tables = math.ceil(
            math.log(miss_rate) / math.log1p(-collisions / (trials + 1))
        )
        self.keys = self.tables * (probes + 1)

    @classmethod
    def fitted(
        cls,
        threshold: float,
        cosines: np.ndarray,
        num_candidates: float,
        probes: int,
        miss_rate: float,
    ) -> Self:
        """Return the lowest-cost index for ``num_candidates`` per vector, given a sample of their similarities."""
        best_index, best_cost = None, math.inf
        for lattices in range(1, _MAX_LATTICES + 1):
            index = cls(threshold, lattices, probes, miss_rate)
            if index.keys >= best_cost:
                break
            cost = (
                index.keys
                + _KEYS_PER_COLLISION
                * num_candidates
                * index._chance_to_meet(cosines).sum()
                / max(1, len(cosines))
            )
            if cost < best_cost:
                best_index, best_cost = index, cost
        return best_index

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the home cell key followed by the probed cell keys, for each unit vector and table."""
        rng = np.random.default_rng([self.lattices, unit_vectors.shape[1]])
        keys = []
        for table in range(self.tables):
            projection = rng.normal(
                0, self._scale, (unit_vectors.shape[1], 8 * self.lattices)
            )
            shift = rng.uniform(0, 2, 8 * self.lattices)
            keys.append(
                self._cells_at(unit_vectors @ projection + shift) + np.uint64(table)
            )
        return np.stack(keys, axis=1).view(np.int64)

    def _chance_to_meet(self, cosines: np.ndarray) -> np.ndarray:
        """Estimate collision probabilities. A projected difference is Gaussian, so its cell count per lattice is known."""
        num_cells = (1 + 2 * math.pi * self._scale**2 * (2 - 2 * cosines)) ** 4
        return np.minimum(
            1, self.tables * (1 + 2 * self.probes) * num_cells**-self.lattices
        )

    def _cells_at(self, projected: np.ndarray) -> np.ndarray:
        """Compute cell keys. Keys are linear in the coordinates before mixing, so each probe takes one addition."""
        nearest = nearest_points(projected.reshape(-1, 8))
        home_keys = (2 * nearest).astype(np.int64).reshape(
            projected.shape
        ) @ self._coefficients.ravel()
        key_deltas = (self._coefficients @ (2 * self._roots).astype(np.int64).T).ravel()
        face_scores = ((projected.reshape(-1, 8) - nearest) @ self._roots.T).reshape(
            len(projected), len(key_deltas)
        )
        keys = [home_keys]
        for _ in range(self.probes):
            face_idx = face_scores.argmax(axis=1)
            face_scores[np.arange(len(face_idx)), face_idx] = -np.inf
            keys.append(home_keys + key_deltas[face_idx])
        return mix64(np.column_stack(keys).view(np.uint64))
