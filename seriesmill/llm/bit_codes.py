"""One-bit quantization of rotated vectors, giving lower and upper bounds on inner products via popcount.

A vector is rotated and encoded as its signs. Its *alignment* is its inner product with the unit-norm code, and the
residual is the vector minus the scaled code (Gao and Long, "RaBitQ", SIGMOD 2024). By Cauchy-Schwarz, the residual
changes an inner product by at most its norm times the other vector's norm, so the bounds are guaranteed to hold.

A single code leaves a residual of 60% of the vector's norm, which prunes almost nothing. Additional layers therefore
quantize the residual in the same way, each with its own rotation; four layers reduce it to 13%.
"""

from typing import NamedTuple

import numpy as np

_WORD_BITS = 64
_BIT_PLANES = 5
_ROUNDING_MARGIN = 1e-9


class Codes(NamedTuple):
    """Each vector's packed sign bits and alignment per layer, and the norm of its final residual."""

    words: np.ndarray
    alignments: np.ndarray
    residuals: np.ndarray


class QuantizedQueries(NamedTuple):
    """Each query's norm and per-layer rotated values, quantized as ``lowest + step * level`` and stored as bit planes.

    ``errors`` bounds the quantization error in an inner product with a code.
    """

    lengths: np.ndarray
    planes: np.ndarray
    lowest: np.ndarray
    steps: np.ndarray
    totals: np.ndarray
    errors: np.ndarray


class BitCoder:
    """Quantizer for vectors of a fixed dimension. Each layer permutes the axes and rotates them in blocks of 64."""

    def __init__(self, dimension: int, layers: int):
        self._width = max(1, -(-dimension // _WORD_BITS)) * _WORD_BITS
        rng = np.random.default_rng(dimension)
        self._rotations = [
            (
                rng.permutation(self._width),
                np.linalg.qr(rng.normal(size=(_WORD_BITS, _WORD_BITS)))[0],
            )
            for _ in range(layers)
        ]

    def encode(self, vectors: np.ndarray) -> Codes:
        residuals = self._padded(vectors)
        words = []
        alignments = []
        margins = _ROUNDING_MARGIN * np.linalg.norm(residuals, axis=1)
        for rotation in self._rotations:
            residuals = _rotate(residuals, *rotation)
            code = np.where(residuals > 0, 1, -1) / np.sqrt(self._width)
            words.append(_pack_bits(residuals > 0))
            alignments.append((residuals * code).sum(axis=1))
            residuals -= alignments[-1][:, None] * code
        return Codes(
            np.stack(words, axis=1),
            np.column_stack(alignments),
            np.linalg.norm(residuals, axis=1) + margins,
        )

    def probe(self, queries: np.ndarray) -> QuantizedQueries:
        rotated, layers = self._padded(queries), []
        for rotation in self._rotations:
            rotated = _rotate(rotated, *rotation)
            minima = rotated.min(axis=1)
            steps = np.ptp(rotated, axis=1) / (2**_BIT_PLANES - 1)
            levels = np.rint(
                (rotated - minima[:, None]) / np.where(steps, steps, 1)[:, None]
            ).astype(np.uint8)
            dequantized = minima[:, None] + steps[:, None] * levels
            planes = np.stack(
                [_pack_bits(levels >> plane & 1) for plane in range(_BIT_PLANES)],
                axis=1,
            )
            errors = np.abs(rotated - dequantized).sum(axis=1) / np.sqrt(self._width)
            layers.append((planes, minima, steps, dequantized.sum(axis=1), errors))
        return QuantizedQueries(
            np.linalg.norm(rotated, axis=1),
            *(np.stack(field, axis=1) for field in zip(*layers))
        )

    def bounds(
        self, probes: QuantizedQueries, codes: Codes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner product of each query with each encoded vector."""
        scales = codes.alignments / np.sqrt(self._width)
        popcounts = np.bitwise_count(codes.words).sum(axis=2)
        # A query's inner product with a sign vector is twice its sum over the set bits, minus its total sum.
        estimates = (
            2 * probes.lowest @ (scales * popcounts).T - probes.totals @ scales.T
        )
        for layer in range(len(self._rotations)):
            level_sums = _sum_levels_at_set_bits(
                probes.planes[:, layer], codes.words[:, layer]
            )
            estimates += (
                2 * probes.steps[:, layer, None] * scales[:, layer] * level_sums
            )
        error_bounds = (
            np.outer(probes.lengths, codes.residuals)
            + probes.errors @ codes.alignments.T
        )
        return estimates - error_bounds, estimates + error_bounds

    def _padded(self, vectors: np.ndarray) -> np.ndarray:
        return np.pad(
            vectors.astype(np.float64), ((0, 0), (0, self._width - vectors.shape[1]))
        )


def _rotate(
    vectors: np.ndarray, permutation: np.ndarray, rotation_matrix: np.ndarray
) -> np.ndarray:
    return (vectors[:, permutation].reshape(-1, _WORD_BITS) @ rotation_matrix).reshape(
        vectors.shape
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def _sum_levels_at_set_bits(planes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each query and code, sum the query's quantization levels at the code's set bits."""
    sums = np.zeros((len(planes), len(words)), np.uint32)
    words = np.ascontiguousarray(words.T)
    for plane in reversed(range(_BIT_PLANES)):
        sums += sums
        for query_words, code_words in zip(planes[:, plane].T, words):
            sums += np.bitwise_count(query_words[:, None] & code_words)
    return sums
