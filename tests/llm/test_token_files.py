"""Test token files against the ``tokenizers`` library, and Elias-Fano sequences against plain lists."""

import json
import math
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import AddedToken, Tokenizer

from seriesmill.llm import token_files, token_ids
from seriesmill.llm.elias_fano import EliasFano
from seriesmill.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from seriesmill.llm.token_files import read_token_files, write_token_files
from seriesmill.llm.token_ids import TokenEncoder
from tests.llm.support import (
    FRAGMENTS,
    TEXT_SCHEMA,
    fuzz_texts,
    random_words,
    make_texts_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(BYTE_TOKENIZER)


def reference_token_ids(path, texts):
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def expected_rows(path, rows, end_id=2):
    doc_ids, texts = zip(*sorted((doc_id, text or "") for doc_id, text in rows))
    ids = [
        [*doc_tokens, end_id] for doc_tokens in reference_token_ids(path, list(texts))
    ]
    return list(zip(doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), ids))


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=40),
    st.integers(1, 60),
)
def test_elias_fano_select_returns_all_values_after_serialization(values, repeats):
    values = sorted(values * repeats)
    restored = EliasFano.from_bytes(
        EliasFano.of(np.array(values, np.uint64)).to_bytes()
    )
    assert restored.select(np.arange(len(restored))[::-1]).tolist() == values[::-1]


@pytest.mark.parametrize("mean", [1, 30, 1000, 10**6])
def test_elias_fano_overhead_is_about_two_bits_per_value(mean):
    values = np.random.default_rng(0).geometric(1 / mean, 50_000).cumsum()
    sequence = EliasFano.of(values)
    assert 8 * len(sequence.to_bytes()) / len(values) < math.log2(mean) + 2.25
    with pytest.raises(IndexError):
        sequence[len(values)]
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.of(values[::-1])


@pytest.mark.parametrize(
    ("name", "added"),
    [
        *(
            (BYTE_TOKENIZER, added)
            for added in (
                None,
                "the end",
                "x",
                "\nx",
                "a.",
                AddedToken("<s>", lstrip=True),
            )
        ),
        (WORD_TOKENIZER, None),
    ],
)
def test_word_cache_does_not_change_token_ids(tmp_path, monkeypatch, name, added):
    monkeypatch.setattr(token_ids, "_REMEMBERED_BYTES", 100_000)
    spec = json.loads(Path(get_tokenizer_path(name)).read_text())
    if name == BYTE_TOKENIZER:
        # Add a synthetic two-space merge to detect splits within a run of spaces.
        spec["model"]["vocab"]["ĠĠ"] = len(spec["model"]["vocab"])
        spec["model"]["merges"].append(
            "Ġ Ġ" if isinstance(spec["model"]["merges"][0], str) else ["Ġ", "Ġ"]
        )
    tokenizer = Tokenizer.from_str(json.dumps(spec))
    path = str(tmp_path / name)
    tokenizer.add_tokens([added] if added else [])
    tokenizer.save(path)
    rng = random.Random(0)
    fragments = [*FRAGMENTS, *" " * 12, *".,!\r", "\u3000", "\n\n", "the end", "x"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    encoder = TokenEncoder(path)
    for batch in (texts[:2000], texts[1000:], [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(path, batch)


def test_concatenated_shards_contain_all_token_ids_in_order(spark, setting, out, path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = list(zip(random.Random(0).sample(range(-5000, 5000), 600), fuzz_texts(600)))
    manifest = write_token_files(
        make_df(spark, TEXT_SCHEMA, rows), out, path, end_id=2, shard_tokens=500
    ).orderBy("shard")
    expected = expected_rows(path, rows)

    arrays = [
        np.fromfile(f"{out}/{shard.name}.bin", "<u2") for shard in manifest.collect()
    ]
    assert len(arrays) > 10 and max(map(len, arrays)) < 550
    assert np.concatenate(arrays).tolist() == [
        token for *_, ids in expected for token in ids
    ]
    assert_same_rows(read_token_files(spark, out), expected)
    packed_subset = [
        (*row[:3], np.array(row[3], "<u4").tobytes()) for row in expected[100:250]
    ]
    assert_same_rows(
        read_token_files(
            spark, out, (packed_subset[0][0], packed_subset[-1][0]), packed=True
        ),
        packed_subset,
    )


def test_ignores_files_from_failed_task_attempts(spark, out, path, monkeypatch):
    original_write_shards = token_files._write_shards

    def fail_first_attempt(batches, **kwargs):
        yield from original_write_shards(batches, **kwargs)
        if not TaskContext.get().attemptNumber():
            raise RuntimeError("lost on purpose")

    monkeypatch.setattr(token_files, "_write_shards", fail_first_attempt)
    manifest = write_token_files(
        make_texts_df(spark, fuzz_texts(50)), out, path, end_id=2
    )
    assert len(list(Path(out).glob("*.bin"))) == 2 * manifest.count()
    assert_same_rows(
        read_token_files(spark, out), expected_rows(path, enumerate(fuzz_texts(50)))
    )


@pytest.mark.parametrize(("ending", "complaint"), [("idx", "damaged"), ("bin", "size")])
def test_truncated_file_raises_error(spark, out, path, ending, complaint):
    write_token_files(make_texts_df(spark, ["a few words"]), out, path, end_id=2)
    # Truncate the file to simulate corruption.
    (file,) = Path(out).glob(f"*.{ending}")
    file.write_bytes(file.read_bytes()[:-2])
    with pytest.raises(PythonException, match=complaint):
        read_token_files(spark, out).collect()
    assert read_token_files(spark, out, doc_ids=(1, 9)).collect() == []


def test_handles_edge_case_rows(spark, out, path):
    rows = [
        (-(2**63), None),
        (2, ""),
        *[(3, "a<|endoftext|>b")] * 2,
        (2**63 - 1, " ".join(random_words(0, 500)) * 700),
    ]
    documents = add_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, [*rows, (None, "unnamed")]), "start", "place"
    )
    manifest = write_token_files(documents, f"{out}/wide ids", path, end_id=70_000)
    assert collect_tuples(manifest.select("id_bytes").distinct()) == [(4,)]
    assert_same_rows(
        read_token_files(spark, f"{out}/wide ids"), expected_rows(path, rows, 70_000)
    )

    assert (
        write_token_files(documents.limit(0), f"{out}/empty", path, end_id=2).collect()
        == []
    )
    assert read_token_files(spark, f"{out}/empty").collect() == []


def test_bit_flip_in_token_ids_raises_checksum_error(spark, tmp_path):
    documents = make_texts_df(spark, ["One short document."])
    shard = write_token_files(
        documents, str(tmp_path), get_tokenizer_path(BYTE_TOKENIZER), 2
    ).first()
    path = tmp_path / f"{shard.name}.bin"
    data = path.read_bytes()
    assert shard.crc32 == zlib.crc32(data)

    # Flip one bit to simulate corruption.
    path.write_bytes(bytes([data[0] ^ 1]) + data[1:])
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()
