"""Encode text as token IDs, calling the ``tokenizers`` library once per distinct word rather than once per text."""

import json
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from seriesmill.llm.arrays import to_binary_array, get_byte_buffer

_REMEMBERED_BYTES = 96 << 20
_BYTES_PER_ENTRY = 112


def _build_byte_mask(members: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_BLANK = _build_byte_mask(b" \t\n\r")
_VISIBLE = _build_byte_mask(range(0x21, 0x7F))
_STOP = _build_byte_mask(b".,;:!?")
_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# In UTF-8, all non-ASCII whitespace starts with one of these four lead bytes.
_OPENS_WORD = _LETTER | _build_byte_mask(range(0x80, 0x100)) & ~_build_byte_mask(
    b"\xc2\xe1\xe2\xe3"
)

# Matches a single word of Latin, Greek or Cyrillic letters that are classified the same in all Unicode versions.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-žΑ-ΡΣ-ώЀ-џ]+$"

# Byte-level vocabularies map printable, non-whitespace bytes to themselves and all others to U+0100 and up.
_HIDDEN = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte).isspace()
]
_BYTE_SIGNS = "".join(
    chr(256 + _HIDDEN.index(byte) if byte in _HIDDEN else byte) for byte in range(256)
)


class TokenEncoder:
    """Encodes text with any ``tokenizer.json``, without adding special tokens, truncating or padding.

    A plain byte-level tokenizer never merges across the boundaries from :func:`_find_split_points`, so its results are
    stored per word in a size-bounded cache. Any other tokenizer encodes each text as a whole.
    """

    def __init__(self, path: str):
        self._library = Tokenizer.from_str(
            config_json := Path(path).read_text(encoding="utf-8")
        )
        self._library.no_truncation()
        self._library.no_padding()
        self._splits_words = _splits_words(json.loads(config_json))
        self.largest_id = max(self._library.get_vocab().values())
        self._known, self._known_bytes = {}, 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the per-text offsets. Null text is treated as empty."""
        data, offsets = get_byte_buffer(texts)
        split_points = (
            _find_split_points(data, offsets)
            if self._splits_words
            else np.unique(offsets)
        )
        words = to_binary_array(data, split_points).dictionary_encode()
        packed_ids, byte_offsets = get_byte_buffer(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        return (
            packed_ids.view(np.uint32),
            byte_offsets[np.searchsorted(split_points, offsets)] // 4,
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        cached_ids = pa.array(
            list(map(self._known.get, words.to_numpy(zero_copy_only=False))),
            pa.large_binary(),
        )
        uncached_words = words.filter(cached_ids.is_null())
        new_ids = pa.array(list(self._learn(uncached_words)), pa.large_binary())
        self._known_bytes += (
            uncached_words.nbytes
            + new_ids.nbytes
            + _BYTES_PER_ENTRY * len(uncached_words)
        )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _learn(self, words: pa.Array) -> Iterator[bytes]:
        """Encode and cache each word, yielding its packed token IDs.

        The tokenizer also treats a run of letters as one word, so these skip preprocessing and go straight to its model.
        """
        plain_mask = pc.match_substring_regex(
            words.cast(pa.large_string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        tokenize = self._library.model.tokenize
        for word, is_plain in zip(
            words.to_numpy(zero_copy_only=False),
            (plain_mask & self._splits_words).tolist(),
        ):
            if is_plain:
                ids = [
                    token.id
                    for token in tokenize(
                        charmap_decode(word, "strict", _BYTE_SIGNS)[0]
                    )
                ]
            else:
                ids = self._library.encode(word.decode(), add_special_tokens=False).ids
            self._known[word] = packed_ids = array("I", ids).tobytes()
            yield packed_ids


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of positions where the byte-level pattern always starts a word."""
    is_split = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero((_BLANK | _STOP)[data[1:-1]]) + 1
    previous = data[candidates - 1]
    current = data[candidates]
    following = data[candidates + 1]
    is_word_start = (current == ord(" ")) & _OPENS_WORD[following]
    is_split[candidates] = (
        is_word_start
        | (_VISIBLE[previous] & _BLANK[current])
        | (_LETTER[previous] & _STOP[current])
    )
    # Don't split before a text's last byte, since its lookahead byte belongs to the next text.
    is_split[offsets - 1], is_split[offsets] = False, True
    return np.flatnonzero(is_split)


def _splits_words(config: dict) -> bool:
    """Return whether the tokenizer can safely encode text word by word.

    Added tokens are matched before pre-tokenization, so no split may fall inside one or in the whitespace before it.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    data, offsets = get_byte_buffer(
        pa.array([f"  {token['content']}aa" for token in added_tokens], pa.string())
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len(_find_split_points(data, offsets)) == len(offsets)
    )
