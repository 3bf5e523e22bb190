"""Detect license notices with MinHash LSH over overlapping windows, verified by exact containment.

Templates are grouped into length classes. Each class uses windows twice as long as its stride, so every notice fits
entirely in one window. This gives a lower bound on the Jaccard similarity between the window and the template. The
number of bands is derived from that bound and the requested miss rate.

Related licenses can differ by one word or number, which containment can't detect, so templates may require phrases.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seriesmill.llm.arrays import (
    to_list_array,
    get_byte_buffer,
    find_sorted_indices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from seriesmill.llm.license_notices import standard_templates
from seriesmill.llm.minhash import band_keys, bands_needed
from seriesmill.llm.tasks import share, valid_text, with_arrow_columns
from seriesmill.llm.words import SPLIT_ON_PUNCTUATION, Words, shingle_hashes

_SHINGLE_WORDS = 3
_BAND_ROWS = 2
_LENGTH_FACTOR = 1.25
_SLACK = 3
_KEYS_PER_BATCH = 1 << 20
_MATCH_FIELDS = {
    "license": "string",
    "containment": "double",
    "start": "long",
    "end": "long",
}


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_containment: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Add ``license_matches``: ``(license, containment, start, end)`` in text order, with code point offsets.

    ``templates`` are ``(license, text)`` pairs with at least three words per text, and default to the standard notices.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match contains at least
    ``min_containment`` of its template's distinct three-word shingles. A notice up to 25% longer than its template is
    missed with probability at most ``miss_rate``. Overlapping matches are resolved by the highest score (matched minus
    missing shingles), with ties broken by template order.

    A match must also contain the template's double-braced phrases verbatim, in order and with similar spacing. A
    version number at the end of a phrase must not continue in the text: 2 does not match 2.1.

    Null or empty texts have no matches. Texts of any length are scanned in full, row by row and without a shuffle, so
    duplicate rows and empty tables need no special handling. An existing ``license_matches`` column is overwritten.
    """
    index = LicenseIndex(
        standard_templates() if templates is None else templates,
        min_containment,
        miss_rate,
    )
    shared_index = share(documents.sparkSession, index)
    output_schema = f"license_matches array<struct<{', '.join(map(' '.join, _MATCH_FIELDS.items()))}>>"
    return with_arrow_columns(
        documents,
        lambda texts: [shared_index.value.scan(texts)],
        output_schema,
        valid_text(),
        slice_size=2 << 20,
    )


class _Match(NamedTuple):
    """A template match in a window: first and last word index, template ID and number of distinct matched shingles."""

    first: int
    last: int
    template: int
    found: int


class _RequiredPhrase(NamedTuple):
    """The word hashes of a required phrase, preceded by ``gap`` optional words in the template."""

    gap: int
    words: list[int]


class _TokenizedTexts:
    """A batch of tokenized texts, used to search for required phrases."""

    def __init__(self, texts: pa.Array):
        self.words, (self._data, self._offsets) = Words.of(
            texts, SPLIT_ON_PUNCTUATION
        ), get_byte_buffer(texts)
        self.hashes = self.words.hashes()

    def stretches(
        self, match: _Match, phrases: Sequence[_RequiredPhrase]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield shingle ranges ``(start, stop, template)`` that cover all phrases. The last phrase is an empty sentinel."""
        first_phrase, *other_phrases, sentinel = phrases
        for start in self._occurrences(first_phrase.words, match.first, match.last):
            stop = start + len(first_phrase.words)
            for gap, phrase_hashes in other_phrases:
                if (
                    position := next(
                        self._occurrences(
                            phrase_hashes, stop, stop + _max_match_length(gap) + _SLACK
                        ),
                        None,
                    )
                ) is None:
                    break
                stop = position + len(phrase_hashes)
            else:
                text_start, text_stop = self.words.offsets[
                    self.words.text_of(start) + np.arange(2)
                ].tolist()
                if stop <= text_stop:
                    stop = (
                        min(text_stop, stop + _max_match_length(sentinel.gap))
                        - _SHINGLE_WORDS
                        + 1
                    )
                    yield max(
                        text_start, start - _max_match_length(first_phrase.gap)
                    ), stop, match.template

    def _occurrences(
        self, phrase_hashes: list[int], first: int, last: int
    ) -> Iterator[int]:
        for position in (
            first + np.flatnonzero(self.hashes[first : last + 1] == phrase_hashes[0])
        ).tolist():
            if self.hashes[
                position : position + len(phrase_hashes)
            ].tolist() == phrase_hashes and not self._goes_on(
                position + len(phrase_hashes) - 1
            ):
                yield position

    def _goes_on(self, word_idx: int) -> bool:
        text_idx = self.words.text_of(word_idx)
        end = (
            self.words.ends[word_idx]
            - self.words.text_starts[text_idx]
            + self._offsets[text_idx]
        )
        return bool(
            re.match(
                rb"\d\.[1-9]",
                self._data[
                    end - 1 : min(end + 2, self._offsets[text_idx + 1])
                ].tobytes(),
            )
        )


class LicenseIndex:
    """An index of template shingles, with one LSH band table per length class."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_containment: float,
        miss_rate: float,
    ):
        if not templates or not 0 < min_containment <= 1:
            raise ValueError(
                "There must be a template, and min_containment must lie in (0, 1]"
            )
        self._names = pa.array([name for name, _ in templates])
        sequences = [
            _hash_shingles(Words.of(pa.array([text]), SPLIT_ON_PUNCTUATION))
            for _, text in templates
        ]
        if not all(map(len, sequences)):
            raise ValueError(f"Every template needs {_SHINGLE_WORDS} words or more")
        self._phrases = [_phrases(text) for _, text in templates]
        sets = [np.unique(sequence) for sequence in sequences]
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._needed = (
            np.ceil(self._sizes * min_containment - 1e-9).astype(np.int64).clip(1)
        )
        self._vocabulary, vocab_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._contents = (
            offsets_to_segment_ids(lengths_to_offsets(self._sizes)) << 32 | vocab_ids
        )
        strides = np.array(
            [
                2 ** math.ceil(math.log2(len(sequence) * _LENGTH_FACTOR))
                for sequence in sequences
            ]
        )
        self._classes = [
            _LengthClass(
                stride, np.flatnonzero(strides == stride), sets, self._needed, miss_rate
            )
            for stride in np.unique(strides)
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the license matches for each text."""
        tokenized = _TokenizedTexts(texts)
        words = tokenized.words
        shingles = shingle_hashes(tokenized.hashes, _SHINGLE_WORDS)
        vocab_ids = (
            pc.index_in(shingles, pa.array(self._vocabulary)).fill_null(-1).to_numpy()
        )
        known_positions = np.flatnonzero(vocab_ids >= 0)
        known_positions = known_positions[
            words.text_of(known_positions)
            == words.text_of(known_positions + _SHINGLE_WORDS - 1)
        ]
        matches = {
            match
            for length_class in self._classes
            for candidates in length_class.candidates(words, shingles, known_positions)
            for match in self._verified(*candidates, known_positions, vocab_ids)
        }
        # Re-verify templates around their required phrases. This also separates two notices in the same window.
        phrase_matches = {
            match for match in matches if len(self._phrases[match.template]) > 1
        }
        spans = {
            span
            for match in phrase_matches
            for span in tokenized.stretches(match, self._phrases[match.template])
        }
        spans = np.array(list(spans), np.int64).reshape(-1, 3)
        matches = (matches - phrase_matches).union(
            self._verified(*spans.T, known_positions, vocab_ids)
        )
        first, last, template_ids, match_counts = (
            np.array(self._best(matches, words), np.int64).reshape(-1, 4).T
        )
        fields = [
            self._names.take(template_ids),
            match_counts / self._sizes[template_ids],
            *words.spans(first, last),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(fields, list(_MATCH_FIELDS)),
            np.searchsorted(first, words.offsets),
        )

    def _verified(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        template_ids: np.ndarray,
        known_positions: np.ndarray,
        vocab_ids: np.ndarray,
    ) -> Iterator[_Match]:
        """Return a match for each candidate window whose exact shingle count meets the containment threshold."""
        low, high = np.searchsorted(known_positions, [starts, stops])
        candidate_ids = offsets_to_segment_ids(lengths_to_offsets(high - low))
        positions = known_positions[concat_ranges(low, high - low)]
        in_template = (
            find_sorted_indices(
                self._contents, template_ids[candidate_ids] << 32 | vocab_ids[positions]
            )
            >= 0
        )
        candidate_ids = candidate_ids[in_template]
        positions = positions[in_template]
        match_counts = np.bincount(
            np.unique(candidate_ids << 32 | vocab_ids[positions]) >> 32,
            minlength=len(starts),
        )
        verified_ids = np.flatnonzero(match_counts >= self._needed[template_ids])
        low, high = np.searchsorted(candidate_ids, [verified_ids, verified_ids + 1])
        columns = (
            positions[low],
            positions[high - 1] + _SHINGLE_WORDS - 1,
            template_ids[verified_ids],
            match_counts[verified_ids],
        )
        return map(_Match, *(column.tolist() for column in columns))

    def _best(self, matches: set[_Match], words: Words) -> list[_Match]:
        """Drop matches that have more than half of their words covered by higher-ranked matches."""
        matches_by_rank = defaultdict(list)
        for match in matches:
            matches_by_rank[
                self._sizes[match.template] - 2 * match.found, match.template
            ].append(match)
        is_covered = np.zeros(len(words.starts), bool)
        selected = []
        for rank in sorted(matches_by_rank):
            for match in sorted(
                matches_by_rank[rank],
                key=lambda match: (match.last - match.first, match.first),
            ):
                if is_covered[match.first : match.last + 1].mean() <= 0.5:
                    is_covered[match.first : match.last + 1] = True
                    selected.append(match)
        return sorted(selected)


class _LengthClass:
    """The LSH band table for templates whose notices fit within ``stride`` shingles."""

    def __init__(
        self,
        stride: int,
        template_ids: np.ndarray,
        sets: list[np.ndarray],
        required_counts: np.ndarray,
        miss_rate: float,
    ):
        sets, required_counts = [
            sets[template_id] for template_id in template_ids
        ], required_counts[template_ids]
        sizes = np.array([len(shingles) for shingles in sets])
        self._stride = stride
        self._fewest = required_counts.min()
        self._bands = bands_needed(
            (required_counts / (2 * stride + sizes - required_counts)).min(),
            _BAND_ROWS,
            miss_rate,
        )
        keys = band_keys(
            np.concatenate(sets), lengths_to_offsets(sizes), self._bands, _BAND_ROWS
        ).ravel()
        order = np.argsort(keys)
        self._keys, self._templates = (
            keys[order],
            np.repeat(template_ids, self._bands)[order],
        )

    def candidates(
        self, words: Words, shingles: np.ndarray, known_positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of ``(window start, window stop, template)`` where window and template share a band key."""
        all_starts, all_stops = self._windows(words, known_positions)
        batch_size = max(1, _KEYS_PER_BATCH // self._bands)
        for offset in range(0, len(all_starts), batch_size):
            starts = all_starts[offset : offset + batch_size]
            stops = all_stops[offset : offset + batch_size]
            lengths = stops - starts
            keys = band_keys(
                shingles[concat_ranges(starts, lengths)],
                lengths_to_offsets(lengths),
                self._bands,
                _BAND_ROWS,
            ).ravel()
            hits = np.flatnonzero(
                pc.is_in(keys, pa.array(self._keys)).to_numpy(zero_copy_only=False)
            )
            low, high = (
                np.searchsorted(self._keys, keys[hits], side)
                for side in ("left", "right")
            )
            pairs = (
                np.repeat(hits // self._bands, high - low) << 32
                | self._templates[concat_ranges(low, high - low)]
            )
            window_ids, template_ids = np.divmod(np.unique(pairs), 1 << 32)
            yield starts[window_ids], stops[window_ids], template_ids

    def _windows(
        self, words: Words, known_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows to hash, skipping those with too few in-vocabulary shingles to pass verification."""
        text_idx = words.text_of(known_positions)
        text_starts = words.offsets[text_idx]
        aligned_starts = (
            known_positions - (known_positions - text_starts) % self._stride
        )
        starts = np.union1d(
            aligned_starts, np.maximum(aligned_starts - self._stride, text_starts)
        )
        text_stops = words.offsets[words.text_of(starts) + 1] - _SHINGLE_WORDS + 1
        stops = np.minimum(starts + 2 * self._stride, text_stops)
        has_enough_shingles = (
            np.searchsorted(known_positions, stops)
            - np.searchsorted(known_positions, starts)
            >= self._fewest
        )
        return starts[has_enough_shingles], stops[has_enough_shingles]


def _hash_shingles(words: Words) -> np.ndarray:
    return shingle_hashes(words.hashes(), _SHINGLE_WORDS)


def _phrases(template: str) -> list[_RequiredPhrase]:
    """Parse the template's required phrases, followed by an empty sentinel phrase that marks its end."""
    parts = Words.of(
        pa.array([*re.split(r"\{\{([^\W_][^{}]*)\}\}", template), ""]),
        SPLIT_ON_PUNCTUATION,
    )
    part_hashes = np.split(parts.hashes(), parts.offsets[1:-1])
    return [
        _RequiredPhrase(len(optional), required.tolist())
        for optional, required in zip(part_hashes[::2], part_hashes[1::2])
    ]


def _max_match_length(n_words: int) -> int:
    return math.ceil(n_words * _LENGTH_FACTOR)
