"""Ragged array and hashing utilities for the flat values-and-offsets layout shared by Arrow and NumPy."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_non_empty = offsets[1:] > offsets[:-1]
    sums[is_non_empty] = np.add.reduceat(values, offsets[:-1][is_non_empty])
    return sums


def deduplicate_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values and the new offsets. ``values`` is reordered in place."""
    is_duplicate = _sort_segments(values, offsets)
    return values[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )


def count_segment_values(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`deduplicate_segments`, but also return each value's count within its segment."""
    first_indices = np.flatnonzero(~_sort_segments(values, offsets))
    return (
        values[first_indices[:-1]],
        np.searchsorted(first_indices, offsets),
        np.diff(first_indices),
    )


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each segment in place and return a mask of its duplicates, with one trailing ``False`` sentinel."""
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_duplicate[offsets] = False
    return is_duplicate


def find_sorted_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(np.shape(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts and their offsets. Nulls are treated as empty."""
    data, offsets = get_byte_buffer(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return code_points, to_code_point_offsets(data, offsets)


def to_code_point_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return offsets - np.searchsorted(
        np.flatnonzero(~is_code_point_start(data)), offsets
    )


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that are not continuation bytes."""
    return (data & 0xC0) != 0x80


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the elements of all lists and their offsets. Nulls are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap byte segments in an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values), mask=null_mask
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


class DirectMappedCache:
    """Fixed-size, direct-mapped cache for a vectorised function of non-negative integers."""

    def __init__(
        self, function: Callable[[np.ndarray], np.ndarray], dtype: type, bits: int = 20
    ):
        self._function = function
        self._dtype = dtype
        self._bits = bits
        self._keys = self._values = None

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if self._keys is None:
            self._keys, self._values = np.full(1 << self._bits, -1), np.zeros(
                1 << self._bits, self._dtype
            )
        slots = (
            (keys.view(np.uint64) * GOLDEN_RATIO_64) >> np.uint64(64 - self._bits)
        ).view(np.int64)
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            keys, slots = keys[misses], slots[misses]
            values[misses] = computed = self._function(keys)
            self._keys[slots], self._values[slots] = keys, computed
        return values
