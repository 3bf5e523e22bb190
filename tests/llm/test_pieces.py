"""Test SentencePiece encoding and decoding against the ``sentencepiece`` library."""

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from seriesmill.llm.pieces import SentencePieceModel, decode_pieces, encode_pieces
from seriesmill.llm.tables import PIECE_MODEL, get_tokenizer_path
from tests.llm.support import (
    TEXT_SCHEMA,
    conflicting_columns_preserved,
    fuzz_texts,
    random_words,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_query_plan

LONG_WORDS = ["a" * 20_000, " " * 1000 + "x", "=" * 700, "".join(random_words(0, 3000))]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(PIECE_MODEL)


def test_bpe_encoding_and_decoding_match_reference(path):
    model = SentencePieceModel(path)
    reference = SentencePieceProcessor(model_file=path)
    texts = fuzz_texts(2000) + LONG_WORDS
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert model.decode(ids).to_pylist() == reference.decode(ids.to_pylist())

    invalid_utf8_ids = reference.piece_to_id(
        ["<s>", "▁a", "<0xE2>", "<0x82>", "▁b", "<unk>", "</s>"]
    )
    assert model.decode(pa.array([invalid_utf8_ids])).to_pylist() == [
        reference.decode(invalid_utf8_ids)
    ]
    assert model.decode(pa.array([[None], [-1], [10**6]])) == model.decode(
        pa.array([[reference.unk_id()]] * 3)
    )


@pytest.mark.parametrize("step", [2**-8, 2.5], ids=["few ties", "many ties"])
def test_unigram_encoding_matches_reference(tmp_path, step):
    def encode_field(number: int, content: bytes) -> bytes:
        return bytes([number << 3 | 2, len(content)]) + content

    # Build the model protobuf by hand: each piece has a text, a score, and a type (1 = normal, 2 = unknown).
    rng = random.Random(0)
    stems = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abé", repeat=size)
    ]
    tokens = [prefix + stem for prefix in ("", "▁") for stem in stems]
    # These scores sum exactly in floating point, so rounding cannot affect tie-breaking.
    scores = {
        token: -rng.uniform(1, 9) // step * step
        for token in ["▁", "xa", *rng.sample(tokens, 60)]
    }
    pieces = [
        ("<unk>", 0.0, 2),
        *((token, score, 1) for token, score in scores.items()),
    ]
    entries = (
        encode_field(1, token.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for token, score, piece_type in pieces
    )
    path = tmp_path / "unigram.model"
    path.write_bytes(b"".join(encode_field(1, entry) for entry in entries))

    texts = ["".join(rng.choices("abé x😀", k=rng.randint(0, 20))) for _ in range(500)]
    texts.append("".join(rng.choices("abé", k=600)))
    actual = SentencePieceModel(str(path)).encode(pa.array(texts))
    expected = SentencePieceProcessor(str(path)).encode(texts)
    assert actual.to_pylist() == expected


def test_round_trip_handles_edge_case_rows(spark, path):
    rows = [
        (1, None),
        (2, ""),
        (None, " two  spaces\n"),
        *[(3, "日本 😀\0")] * 2,
        (4, " ".join(random_words(1, 500)) * 1000),
    ]
    documents = add_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, [*rows, (5, "▁")]), "token_ids"
    )
    encoded = encode_pieces(documents, path, verify=True)
    assert "Exchange" not in get_query_plan(encoded)

    decoded = decode_pieces(encoded, path).collect()
    assert conflicting_columns_preserved(decoded) and all(
        row.n_tokens == len(row.token_ids or []) for row in decoded
    )
    expected = [*((*row, True) for row in rows), (5, " ", False)]
    assert_same_rows([(*row[:2], row.round_trip) for row in decoded], expected)
    assert encode_pieces(documents.limit(0), path).collect() == []
