"""SentencePiece encoding and decoding. The library is only used to load the model and normalise text."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from seriesmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_byte_buffer,
    decode_code_points,
    flatten_lists,
    concat_ranges,
    is_code_point_start,
)
from seriesmill.llm.automaton import NO_PATTERN
from seriesmill.llm.segmentation import BpeMergeRules, Segmenter
from seriesmill.llm.tasks import share, valid_text, with_arrow_columns

# SentencePiece's whitespace marker, the decoded text of the unknown piece, and its penalty below the minimum score.
_SPACE = "\u2581"
_UNKNOWN_TEXT = " \u2047 "
_UNKNOWN_PENALTY = 10

_OUT_OF_VOCAB_CHAR = "\ud800"
_ESCAPED_BYTES_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    documents: DataFrame, model_path: str, verify: bool = False
) -> DataFrame:
    """Tokenize documents with a unigram or BPE model, adding ``token_ids`` and ``n_tokens``.

    The IDs match the SentencePiece library's, without BOS or EOS tokens. As in the library, ties between segmentations
    go to the one with the longer last piece.

    If ``verify`` is set, the IDs are decoded in the same task and ``round_trip`` records whether the result equals the
    input. It is false when the model's normalisation changes the text, for example if the text contains U+2581.

    Null text yields null IDs and 0 tokens; empty text yields an empty list. Rows are encoded independently, without
    truncation or a shuffle, so duplicate rows and empty tables need no special handling. Existing columns with the
    output names are overwritten. ``model_path`` is read on the driver.
    """
    model = share(documents.sparkSession, SentencePieceModel(model_path))
    output_schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    kernel = partial(_encode, model=model, verify=verify)
    return with_arrow_columns(documents, kernel, output_schema, valid_text())


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` into the ``text`` column.

    A null list yields null text. Control tokens are skipped, null or out-of-range IDs decode as the unknown piece, and
    each invalid UTF-8 byte becomes U+FFFD. Rows are decoded independently, with no length limit, so duplicate rows and
    empty tables need no special handling. Only the ``text`` column is overwritten.
    """
    model = share(encoded.sparkSession, SentencePieceModel(model_path))
    return with_arrow_columns(
        encoded, lambda ids: [model.value.decode(ids)], "text string", col("token_ids")
    )


def _encode(texts: pa.Array, model: Broadcast, verify: bool) -> list:
    ids = model.value.encode(texts)
    results = [ids, ids.value_lengths().fill_null(0)]
    return (
        [*results, pc.equal(model.value.decode(ids), texts).fill_null(True)]
        if verify
        else results
    )


class SentencePieceModel:
    """A SentencePiece model that splits on whitespace and has no user-defined pieces."""

    def __init__(self, path: str):
        self._library = processor = SentencePieceProcessor(model_file=path)
        self._unknown_id = processor.unk_id()
        self._leading_space = processor.normalize("a").startswith(_SPACE)
        vocab = processor.id_to_piece(list(range(processor.get_piece_size())))
        byte_ids = {
            int(piece[1:-1], 16): token_id
            for token_id, piece in enumerate(vocab)
            if processor.is_byte(token_id)
        }
        self._byte_ids = (
            np.array([byte_ids[byte] for byte in range(256)], np.int32)
            if byte_ids
            else None
        )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_ids = {
            piece: token_id
            for token_id, piece in enumerate(vocab)
            if not any(check(token_id) for check in special_checks)
        }
        if any(_SPACE in piece.lstrip(_SPACE) for piece in piece_ids):
            raise ValueError(f"{path} has pieces that run on across a space")

        id_to_bytes = {
            token_id: piece.replace(_SPACE, " ").encode()
            for piece, token_id in piece_ids.items()
        }
        id_to_bytes |= {token_id: bytes([byte]) for byte, token_id in byte_ids.items()}
        id_to_bytes[self._unknown_id] = _UNKNOWN_TEXT.encode()
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(len(vocab))],
            pa.large_binary(),
        )

        # Add a placeholder for each character that is not itself a piece. Characters outside the alphabet share one.
        alphabet = {_OUT_OF_VOCAB_CHAR, *"".join(piece_ids)}
        pieces = [*piece_ids, *sorted(alphabet - piece_ids.keys())]
        self._in_alphabet = np.zeros(0x110000, bool)
        self._in_alphabet[[ord(character) for character in alphabet]] = True
        self._ids = np.array(
            [piece_ids.get(piece, self._unknown_id) for piece in pieces], np.int32
        )
        self._segmenter = _segmenter(
            pieces, [processor.get_score(token_id) for token_id in piece_ids.values()]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token IDs. Each distinct word in the batch is segmented only once."""
        normalized = [self._library.normalize(text or "") for text in texts.to_pylist()]
        data, offsets = get_byte_buffer(pa.array(normalized, pa.large_string()))
        boundaries = _find_word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = self._encode_words(words.dictionary)
        packed, packed_offsets = get_byte_buffer(
            to_binary_array(ids, word_offsets * ids.itemsize).take(words.indices)
        )
        ids, offsets = (
            packed.view(ids.dtype),
            packed_offsets[np.searchsorted(boundaries, offsets)] // ids.itemsize,
        )
        if self._byte_ids is None:
            unknown_indices = np.flatnonzero(ids == self._unknown_id)
            repeated_unknowns = np.setdiff1d(
                unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
            )
            ids = np.delete(ids, repeated_unknowns)
            offsets = offsets - np.searchsorted(repeated_unknowns, offsets)
        return to_list_array(ids, offsets, texts.is_null())

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs into text."""
        ids, offsets = flatten_lists(token_ids)
        ids = ids.fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        data, piece_offsets = get_byte_buffer(self._spellings.take(ids))
        dummy_prefix = b" " if self._leading_space else b""
        texts = [
            _decode_utf8(raw.removeprefix(dummy_prefix))
            for raw in to_binary_array(data, piece_offsets[offsets]).to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=token_ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-word offsets. IDs are staged by byte position, since each byte has at most one."""
        code_points, offsets = decode_code_points(words)
        table = self._segmenter.prefixes(
            np.where(
                self._in_alphabet[code_points], code_points, ord(_OUT_OF_VOCAB_CHAR)
            ),
            offsets,
        )
        pieces = self._segmenter.best_pieces(table)
        piece_ends = np.flatnonzero(pieces != NO_PATTERN)
        data, offsets = get_byte_buffer(words)
        char_offsets = np.append(np.flatnonzero(is_code_point_start(data)), len(data))
        ids_by_byte = np.full(len(data), -1, np.int32)
        ids_by_byte[char_offsets[piece_ends]] = ids = self._ids[pieces[piece_ends]]
        if self._byte_ids is not None:
            unknown_indices = piece_ends[ids == self._unknown_id]
            fallback_indices = concat_ranges(
                char_offsets[unknown_indices],
                char_offsets[unknown_indices + 1] - char_offsets[unknown_indices],
            )
            ids_by_byte[fallback_indices] = self._byte_ids[data[fallback_indices]]
        token_positions = np.flatnonzero(ids_by_byte >= 0)
        return ids_by_byte[token_positions], np.searchsorted(token_positions, offsets)


def _segmenter(pieces: list[str], scores: list[float]) -> Segmenter:
    """Build a unigram or BPE segmenter. BPE models are detected by their integer scores, which are negated ranks."""
    symbols = [list(map(ord, piece)) for piece in pieces]
    if not all(score.is_integer() for score in scores):
        placeholder_scores = [min(scores) - _UNKNOWN_PENALTY] * (
            len(pieces) - len(scores)
        )
        return Segmenter(symbols, np.array(scores + placeholder_scores))
    piece_to_index = {piece: index for index, piece in enumerate(pieces)}
    merges = {
        (piece_to_index[piece[:split]], piece_to_index[piece[split:]]): (
            -score,
            piece_to_index[piece],
        )
        for piece, score in zip(pieces, scores)
        for split in range(1, len(piece))
        if piece[:split] in piece_to_index and piece[split:] in piece_to_index
    }
    decompositions = [
        [piece_to_index[character] for character in piece] for piece in pieces
    ]
    return Segmenter(
        symbols, np.full(len(pieces), -1.0), BpeMergeRules(decompositions, merges)
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a text or a run of whitespace markers starts. No piece crosses these boundaries."""
    marker = _SPACE.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == marker[0]) & (data[1:-1] == marker[1]) & (data[2:] == marker[2])
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-1) != len(marker)]] = (
        is_boundary[offsets]
    ) = True
    return np.flatnonzero(is_boundary)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTES_PATTERN.sub(
            "\ufffd", raw.decode(errors="surrogateescape")
        )
