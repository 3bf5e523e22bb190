"""Elias-Fano encoding of sorted integers, with random access (Vigna, "Quasi-Succinct Indices", WSDM 2013).

For ``n`` values up to ``u``, the low ``log2(u / n)`` bits of each value are bit-packed verbatim. The high bits of value
``i`` are stored by setting bit ``high + i`` of a bit vector, for a total of about ``2 + log2(u / n)`` bits per value.
To locate the ``i``-th set bit, a rank directory stores a 32-bit count of the set bits before each 512-bit block.
"""

import struct
from dataclasses import dataclass

import numpy as np

from seriesmill.llm.arrays import lengths_to_offsets

# Header fields: value count, bit vector size in bytes, low bits per value.
_HEADER = "<IIB"
_BLOCK_BYTES = 64
_ONE = np.uint64(1)


@dataclass(frozen=True, eq=False)
class EliasFano:
    """A compressed, non-decreasing sequence of fewer than 2**32 unsigned 64-bit integers."""

    count: int
    low_bits: int
    directory: np.ndarray
    highs: np.ndarray
    lows: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = values.astype(np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must not decrease")
        max_value = int(values.max(initial=0))
        low_bits = max(0, (max_value // max(1, len(values))).bit_length() - 1)
        lows = np.zeros((len(values), low_bits), np.uint8)
        for bit in range(low_bits):
            lows[:, bit] = values >> np.uint64(bit) & _ONE
        n_blocks = ((max_value >> low_bits) + len(values)) // (8 * _BLOCK_BYTES) + 1
        highs = np.zeros((n_blocks, 8 * _BLOCK_BYTES), bool)
        highs.ravel()[
            (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        ] = True
        directory = lengths_to_offsets(highs.sum(axis=1))[:-1].astype("<u4")
        return cls(
            len(values),
            low_bits,
            directory,
            *(np.packbits(bits, bitorder="little") for bits in (highs, lows)),
        )

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> "EliasFano":
        """Return a zero-copy view over the output of :meth:`to_bytes`. Values are decoded on access."""
        count, high_bytes, low_bits = struct.unpack_from(_HEADER, data)
        section_offsets = np.cumsum(
            [struct.calcsize(_HEADER), 4 * high_bytes // _BLOCK_BYTES, high_bytes]
        )
        _, directory, highs, lows = np.split(
            np.frombuffer(data, np.uint8), section_offsets
        )
        return cls(count, low_bits, directory.view("<u4"), highs, lows)

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER, self.count, len(self.highs), self.low_bits)
        return b"".join([header, self.directory, self.highs, self.lows])

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(np.array([index]))[0])

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at ``indices``. Each lookup reads one block of the bit vector and the value's low bits."""
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"There are only {self.count} values")
        values = (self._position_of_one(indices) - indices).astype(np.uint64)
        for bit in reversed(range(self.low_bits)):
            bit_offsets = indices * self.low_bits + bit
            values = values << _ONE | (
                self.lows[bit_offsets >> 3] >> (bit_offsets & 7) & 1
            ).astype(np.uint64)
        return values

    def _position_of_one(self, ranks: np.ndarray) -> np.ndarray:
        """Locate the set bit with each rank, using cumulative popcounts to find its block, then byte, then bit."""
        block_idx = (
            np.searchsorted(self.directory, ranks.astype(np.uint32), side="right") - 1
        )
        ranks, rows = ranks - self.directory[block_idx], np.arange(len(ranks))
        blocks = self.highs.reshape(-1, _BLOCK_BYTES)[block_idx]
        cumulative_popcounts = np.bitwise_count(blocks).cumsum(axis=1, dtype=np.int16)
        byte_idx = (cumulative_popcounts > ranks[:, None]).argmax(axis=1)
        ranks = (
            ranks
            - cumulative_popcounts[rows, byte_idx]
            + np.bitwise_count(blocks[rows, byte_idx])
        )
        bits = np.unpackbits(blocks[rows, byte_idx, None], axis=1, bitorder="little")
        return 8 * (block_idx * _BLOCK_BYTES + byte_idx) + (
            bits.cumsum(axis=1, dtype=np.int16) > ranks[:, None]
        ).argmax(axis=1)
