"""Test token counts by encoding every prefix with the ``tokenizers`` library."""

import random

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from seriesmill.llm import token_counts
from seriesmill.llm.long_words import RunningCount
from seriesmill.llm.tables import WORD_TOKENIZER, get_tokenizer_path
from seriesmill.llm.token_counts import (
    PrefixTokenCounter,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
    truncate_to_budget,
)
from tests.llm.support import (
    TEXT_SCHEMA,
    conflicting_columns_preserved,
    fuzz_texts,
    random_words,
    make_texts_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"
# Covers many combining classes, including marks that decompose, have class 0, or postdate the library's Unicode tables.
COMBINING_MARKS = [
    *map(chr, range(0x300, 0x370)),
    *"\u05b4\u093c\u09be\u09c7\u0f71\u0f73\u1161\u11a8\u1df6\u1abf\u07fd",
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "short_word", [token_counts._SHORT_WORD, 0], ids=["recounted", "carried"]
)
def test_prefix_counts_match_reference(path, count, monkeypatch, short_word):
    monkeypatch.setattr(token_counts, "_SHORT_WORD", short_word)
    texts = [*fuzz_texts(1500), "".join(random_words(0, 60))]
    for text, prefix_counts in zip(texts, PrefixTokenCounter(path).tables(texts)):
        assert prefix_counts.tolist() == [
            count(text[:n_chars]) for n_chars in range(len(text) + 1)
        ], ascii(text)


def test_prefix_counts_match_reference_in_long_combining_sequences(path, count):
    rng = random.Random(0)
    texts = [
        "a" + COMBINING_ACUTE * 700,
        ("e" + COMBINING_ACUTE) * 400,
        "it's " + ("\N{COMBINING DOT BELOW}" + COMBINING_ACUTE) * 200,
    ]
    bases = "", "!", "x's", "İ", "α", "Ô", "\N{HANGUL CHOSEONG KIYEOK}"
    texts += [
        base + "".join(rng.choices(COMBINING_MARKS, k=150)) + " x" for base in bases
    ]
    for text, prefix_counts in zip(texts, PrefixTokenCounter(path).tables(texts)):
        assert prefix_counts.tolist() == [
            count(text[:n_chars]) for n_chars in range(len(text) + 1)
        ], ascii(text)


def test_budget_cutoff_can_fall_inside_combining_sequence(spark, path):
    row = count_tokens(
        make_texts_df(spark, ["a" + COMBINING_ACUTE * 3000]),
        path,
        budget=2048,
        keep_table=True,
    ).first()
    assert row.fit_chars == 1025 and None not in row.prefix_tokens


def test_work_scales_linearly_with_combining_sequence_length(path, monkeypatch):
    input_lengths = []
    original_feed = RunningCount.feed
    counter = PrefixTokenCounter(path)
    monkeypatch.setattr(
        RunningCount,
        "feed",
        lambda *args: input_lengths.append(len(args[2])) or original_feed(*args),
    )

    def count_steps(n_marks):
        input_lengths.clear()
        counter.tables(
            ["a" + "".join(random.Random(0).choices(COMBINING_MARKS[20:30], k=n_marks))]
        )
        return sum(input_lengths)

    assert count_steps(8000) <= 2.2 * count_steps(4000)


def test_totals_match_reference_across_scripts_and_long_words(path, count):
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAC80),
        *range(0xF900, 0x12000),
        *range(0x1D000, 0x1F700),
    ]
    texts = [
        "".join(
            f"a{chr(code_point)}!" for code_point in code_points[start : start + 64]
        )
        for start in range(0, len(code_points), 64)
    ]
    texts += [
        "a" * 30_000,
        "e\N{COMBINING ACUTE ACCENT}" * 5000,
        "a" + "\N{COMBINING ACUTE ACCENT}" * 5000,
    ]
    assert [
        prefix_counts[-1] for prefix_counts in PrefixTokenCounter(path).tables(texts)
    ] == list(map(count, texts))


def test_truncation_and_stored_prefix_counts_match_reencoding(spark, path, count):
    texts = ["a b c internationally speaking", "short", *fuzz_texts(30)]
    cutoffs = [
        max(n_chars for n_chars in range(len(text) + 1) if count(text[:n_chars]) <= 4)
        for text in texts
    ]
    documents = make_texts_df(spark, texts)
    prefix_counts = col("prefix_tokens")

    truncated = truncate_to_budget(documents, path, 4).select("text", "fit_tokens")
    assert_same_rows(
        truncated,
        [
            (text[:n_chars], count(text[:n_chars]))
            for text, n_chars in zip(texts, cutoffs)
        ],
    )
    counted = count_tokens(documents, path, keep_table=True)
    actual = counted.select(
        longest_prefix_within(prefix_counts, 4), tokens_in_prefix(prefix_counts, 9)
    )
    assert_same_rows(
        actual, [(n_chars, count(text[:9])) for text, n_chars in zip(texts, cutoffs)]
    )


def test_handles_edge_case_rows(spark, path):
    rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        *[(3, "a<|endoftext|>b")] * 2,
        (4, "word " * 600_000),
    ]
    documents = add_conflicting_columns(make_df(spark, TEXT_SCHEMA, rows), "n_tokens")
    counted = count_tokens(documents, path, budget=0).collect()
    assert conflicting_columns_preserved(counted)
    assert [(row.n_tokens, row.fit_chars) for row in counted] == [
        (0, 0),
        (0, 0),
        (0, 2),
        (3, 0),
        (3, 0),
        (600_000, 0),
    ]
    assert count_tokens(documents.limit(0), path).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        PrefixTokenCounter(get_tokenizer_path("byte_bpe_50k.json"))
