"""Batch word tokenization, with word and shingle hashing."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from seriesmill.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    to_code_point_offsets,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    return bytes(
        _SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


SPLIT_ON_WHITESPACE = _build_translation_table(string.whitespace)
SPLIT_ON_PUNCTUATION = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte spans of ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``.

    ``data`` holds the normalized texts, which begin at ``text_starts``. Byte offsets within each text are preserved.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize texts using one of the ``SPLIT_ON_*`` tables. A null text yields no words."""
        raw = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Pad the buffer so that an eight-byte read from the start of any word stays in bounds.
        data = np.frombuffer(
            b" ".join([b"", *raw, b" " * 8]).translate(translation_table), np.uint8
        )
        text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in raw], np.int64)) + 1
        )
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def strings(self) -> pa.Array:
        """Return all words as a binary array."""
        gaps_and_words = to_binary_array(
            self.data, np.append(0, np.column_stack([self.starts, self.ends]))
        )
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))

    def leading_bytes(self, count: int) -> np.ndarray:
        """Pack up to ``count`` leading bytes of each word into an integer. ``count`` must be at most eight."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, count))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte blocks."""
        lengths = self.ends - self.starts
        hashes = mix64(self.leading_bytes(8)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, block_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(block_counts), block_counts)
        tail_blocks = self._load(
            self.starts[word_indices] + byte_offsets,
            np.minimum(lengths[word_indices] - byte_offsets, 8),
        )
        hashes[long_words] += sum_segments(
            mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(block_counts),
        )
        return mix64(hashes)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word range in its original text, in code points."""
        if not len(first_words):
            return first_words, last_words
        byte_offsets = np.stack(
            [
                self.text_starts[self.text_of(first_words)],
                self.starts[first_words],
                self.ends[last_words],
            ]
        )
        text_start, start, end = to_code_point_offsets(self.data, byte_offsets)
        return start - text_start, end - text_start

    def _load(self, starts: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[byte_counts]


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash for each sliding window of ``width`` consecutive hashes, in order."""
    count = max(0, len(hashes) - width + 1)
    combined = hashes[:count].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return mix64(combined)
