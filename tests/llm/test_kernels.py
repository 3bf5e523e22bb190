"""Tests for the operators' array kernels against pure-Python reference implementations."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seriesmill.llm.arrays import DirectMappedCache, mix64, lengths_to_offsets
from seriesmill.llm.automaton import Automaton
from seriesmill.llm.blocking import label_local_components
from seriesmill.llm.lattice import LatticeHash, nearest_points, roots
from seriesmill.llm.minhash import band_keys, bands_needed
from seriesmill.llm.tasks import iter_slices, rebatch_by_group
from seriesmill.llm.window_automaton import WindowAutomaton
from seriesmill.llm.words import SPLIT_ON_PUNCTUATION, SPLIT_ON_WHITESPACE, Words
from tests.llm.support import ascii_lower

SYMBOLS = st.integers(0, 2)
PATTERNS = st.lists(SYMBOLS, min_size=1, max_size=5)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(PATTERNS, max_size=8), st.lists(SYMBOLS, max_size=40), st.integers(1, 9)
)
def test_automaton_finds_all_matches(patterns, text, repeats):
    text = text * repeats
    automaton = Automaton(
        np.array(sum(patterns, []), np.int64),
        lengths_to_offsets(np.array(list(map(len, patterns)), int)),
    )
    matches = automaton.matches(automaton.scan(np.array(text, np.int64)))
    expected = {
        (start + len(pattern) - 1, patterns.index(pattern))
        for pattern, start in product(patterns, range(len(text)))
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*matches)) == sorted(expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(1, 2), max_size=9), max_size=6),
    st.lists(SYMBOLS | st.integers(1, 2), max_size=40),
    st.integers(1, 9),
    st.integers(1, 5),
)
def test_window_automaton_finds_all_matches_and_source_items(
    items, text, repeats, window_size
):
    items, text = [*items, [2, 1, 2]], text * repeats
    offsets = lengths_to_offsets(np.array(list(map(len, items)), int))
    automaton = WindowAutomaton(
        WindowAutomaton.build(np.array(sum(items, [])), offsets, window_size),
        window_size,
    )
    starts, lengths, patterns = automaton.matches(np.array(text, np.int64))
    match_indices, sources = automaton.sources(patterns)
    expected = {
        (start, width, item_index)
        for item_index, item in enumerate(items)
        for item_start, start in product(range(len(item)), range(len(text)))
        if item_start + (width := min(window_size, len(item))) <= len(item)
        and text[start : start + width] == item[item_start : item_start + width]
    }
    assert set(zip(starts[match_indices], lengths[match_indices], sources)) == expected


@pytest.mark.parametrize(
    ("rule", "pattern"),
    [
        (SPLIT_ON_WHITESPACE, r"[^ \t-\r]+"),
        (SPLIT_ON_PUNCTUATION, r"[^\0-/:-`{-\x7f]+"),
    ],
)
@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.none() | st.text("aA1é😀\0\x1c_ \n", max_size=30), min_size=1, max_size=5
    )
)
def test_words_have_correct_bytes_hashes_and_spans(rule, pattern, texts):
    words = Words.of(pa.array(texts, pa.string()), rule)
    matches = [
        match for text in texts for match in re.finditer(pattern, ascii_lower(text))
    ]
    expected = [match[0].encode() for match in matches]
    word_indices = np.arange(len(matches))

    assert words.strings().to_pylist() == expected
    assert (
        len(set(zip(words.hashes(), expected)))
        == len(set(words.hashes()))
        == len(set(expected))
    )
    assert list(zip(*words.spans(word_indices, word_indices))) == [
        match.span() for match in matches
    ]


def test_cache_handles_slot_collisions():
    cached_square = DirectMappedCache(np.square, np.int64, bits=2)
    for seed in range(5):
        keys = np.random.default_rng(seed).integers(0, 20, 50)
        assert (cached_square(keys) == keys**2).all()


@pytest.mark.parametrize("union", [4, 40, 400])
def test_minhash_band_collision_rate_matches_expected_probability(union):
    shingles = mix64(np.arange(500 * union, dtype=np.uint64)).reshape(500, union)
    left_keys, right_keys = (
        band_keys(subset.ravel(), np.arange(501) * subset.shape[1], 32, 4)
        for subset in (shingles, shingles[:, union // 4 :])
    )
    for minima_or_maxima in (0, 1):
        assert (left_keys == right_keys)[
            :, minima_or_maxima::2
        ].mean() == pytest.approx(0.75**4, abs=0.02)
    assert (left_keys == right_keys).any(axis=1).all()
    assert (1 - 0.75**4) ** bands_needed(0.75, 4, 1e-5) <= 1e-5


def test_lattice_decoder_returns_nearest_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_points(points)
    assert len(np.unique(roots(), axis=0)) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ roots().T <= 1 + 1e-9).all()


@pytest.mark.parametrize("count", [10**3, 10**9])
def test_lattice_hash_collides_at_threshold_but_not_for_orthogonal_pairs(count):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(1).normal(size=(1000, 64, 2))
    )[0].transpose(2, 0, 1)
    index = LatticeHash.fitted(
        0.98, (base * orthogonal).sum(axis=1), count, probes=4, miss_rate=1e-3
    )
    base_cells, near_cells, far_cells = (
        index.cells(unit_vectors)
        for unit_vectors in (
            base,
            0.98 * base + (1 - 0.98**2) ** 0.5 * orthogonal,
            orthogonal,
        )
    )

    def compute_collision_rate(other_cells):
        return (
            (
                (base_cells == other_cells[..., :1])
                | (other_cells == base_cells[..., :1])
            )
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        compute_collision_rate(near_cells) >= 0.995
        and compute_collision_rate(far_cells) <= 0.002
    )


def test_shuffled_chain_forms_one_connected_component():
    nodes = np.array(random.Random(0).sample(range(1, 200), 199))
    assert label_local_components(201, nodes[:-1], nodes[1:]).tolist() == [
        0,
        *[1] * 199,
        200,
    ]


def test_slices_cover_all_values_without_splitting_them():
    texts = pa.array(["ab", None, "c", "long text", "", "de"])
    assert [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 3)] == [
        ["ab", None, "c"],
        ["long text"],
        ["", "de"],
    ]


def test_rebatching_never_splits_groups():
    batches = [
        pa.record_batch([pa.array(keys, pa.int64())], ["key"])
        for keys in ([None], [None, 1], [1], [1, 2, 3])
    ]
    actual = [
        (batch["key"].to_pylist(), offsets.tolist())
        for batch, offsets in rebatch_by_group(batches, ["key"])
    ]
    assert actual == [([None, None], [0, 2]), ([1, 1, 1, 2], [0, 3, 4]), ([3], [0, 1])]
