"""Subword segmentation using a single Viterbi pass driven by an Aho-Corasick automaton.

At each position, the automaton's output links list the pieces that end there, and each piece relaxes the best score for
that prefix. Unigram models score pieces by log-probability. BPE models have no such scores, but a sequence of pieces is
a valid BPE encoding if and only if every adjacent pair is (van Antwerpen and Neubeck, "So many tokens, so little time",
2024). All other transitions score negative infinity, which leaves exactly one path to each prefix.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

from seriesmill.llm.arrays import (
    DirectMappedCache,
    find_sorted_indices,
    lengths_to_offsets,
    concat_ranges,
)
from seriesmill.llm.automaton import NO_PATTERN, Automaton

_BOUNDARY = 2**31 - 1
_WORD_START = 2**31 - 1
_LONG_WORD_THRESHOLD = 256
_CHUNK_SIZE = 1 << 13


class BpeMergeRules:
    """Determines which pieces can be adjacent in a BPE encoding.

    ``decompositions`` lists the base pieces that make up each piece. ``merges`` maps a pair of pieces to its merge rank
    and merged piece. Merges are applied lowest rank first, with ties going to the leftmost pair.
    """

    def __init__(
        self,
        decompositions: Sequence[Sequence[int]],
        merges: Mapping[tuple[int, int], tuple[float, int]],
    ):
        pairs = sorted(merges)
        self._pairs = np.array(
            [_pack_pair(left, right) for left, right in pairs], np.int64
        )
        self._ranks = np.array([*(merges[pair][0] for pair in pairs), np.inf])
        self._replay(
            *_flatten_sequences(decompositions),
            np.array([*(merges[pair][1] for pair in pairs), -1]),
        )
        self.allowed = DirectMappedCache(self._stay_apart, bool, bits=21)

    def _replay(
        self, base_pieces: np.ndarray, offsets: np.ndarray, merged_pieces: np.ndarray
    ) -> None:
        """Encode each piece in isolation, recording each merge's rank and the first and last parts before it."""
        sizes = np.diff(offsets)
        self._history = offsets
        self._head, self._tail = np.repeat(base_pieces[offsets[:-1]], sizes), np.repeat(
            base_pieces[offsets[1:] - 1], sizes
        )
        self._next_rank = np.full(len(base_pieces), np.inf)
        self._reachable = np.zeros(len(sizes), bool)
        for size in np.unique(sizes):
            pieces = np.flatnonzero(sizes == size)
            parts = base_pieces[offsets[pieces, None] + np.arange(size)]
            for step in range(1, size):
                merge_indices = find_sorted_indices(
                    self._pairs, _pack_pair(parts[:, :-1], parts[:, 1:])
                )
                rows = np.arange(len(pieces))
                best_positions = self._ranks[merge_indices].argmin(axis=1)
                merge_indices = merge_indices[rows, best_positions]
                self._next_rank[offsets[pieces] + step - 1] = self._ranks[merge_indices]
                parts[rows, best_positions] = merged_pieces[merge_indices]
                parts = parts[
                    np.arange(size - step + 1) != best_positions[:, None] + 1
                ].reshape(-1, size - step)
                pieces = pieces[merge_indices >= 0]
                parts = parts[merge_indices >= 0]
                (
                    self._head[offsets[pieces] + step],
                    self._tail[offsets[pieces] + step],
                ) = (parts[:, 0], parts[:, -1])
            self._reachable[pieces] = True

    def _stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Validate each pair by replaying both pieces' merges and checking that no cross-boundary merge comes first."""
        left, right = np.divmod(pairs, 1 << 32)
        is_valid = self._reachable[right]
        pending = np.flatnonzero(is_valid & (left != _WORD_START))
        left = self._history[left[pending]]
        right = self._history[right[pending]]
        while len(pending):
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            boundary_rank = self._ranks[
                find_sorted_indices(
                    self._pairs, _pack_pair(self._tail[left], self._head[right])
                )
            ]
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[pending[is_merged]] = False
            active = ~is_merged & (np.minimum(left_rank, right_rank) < np.inf)
            left_first = left_rank <= right_rank
            pending = pending[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return is_valid


@dataclass(frozen=True)
class PrefixTable:
    """Viterbi table with the automaton state, best score and last piece of the best path for each word prefix.

    The empty prefix of word ``i`` is at ``origins[i]``, immediately followed by its longer prefixes.
    """

    origins: np.ndarray
    lengths: np.ndarray
    states: np.ndarray
    scores: np.ndarray
    last: np.ndarray


class Frontier(NamedTuple):
    """The :class:`PrefixTable` entries needed to extend a word, with scores relative to the last entry."""

    state: int = 0
    scores: tuple[float, ...] = (0.0,)
    last: tuple[int, ...] = (_WORD_START,)


class Segmenter:
    """Finds the highest-scoring segmentation of each word. Every input symbol must itself be a piece."""

    def __init__(
        self,
        pieces: Sequence[Sequence[int]],
        weights: np.ndarray,
        merges: BpeMergeRules | None = None,
    ):
        self._automaton = Automaton(*_flatten_sequences(pieces))
        self._weights, self._merges = weights, merges

    def prefixes(self, symbols: np.ndarray, offsets: np.ndarray) -> PrefixTable:
        """Run a vectorized Viterbi pass over the words delimited by ``offsets``.

        Very long words are rare and are processed individually.
        """
        lengths = np.diff(offsets)
        origins = offsets[:-1] + np.arange(len(lengths))
        states = self._automaton.scan(
            np.insert(symbols.astype(np.uint32), offsets[:-1], _BOUNDARY)
        )
        table = PrefixTable(
            origins,
            lengths,
            states,
            np.full(len(states), -np.inf),
            np.full(len(states), _WORD_START),
        )
        table.scores[origins] = 0

        is_long = lengths > _LONG_WORD_THRESHOLD
        ends = origins[~is_long]
        stops = (origins + lengths)[~is_long]
        while (active := ends < stops).any():
            ends, stops = ends[active] + 1, stops[active]
            table.last[ends], table.scores[ends] = self._relax(
                table, ends, states[ends]
            )
        for origin, length in zip(origins[is_long].tolist(), lengths[is_long].tolist()):
            for start in range(origin + 1, origin + length + 1, _CHUNK_SIZE):
                self._relax_in_turn(
                    table, start, min(start + _CHUNK_SIZE, origin + length + 1)
                )
        return table

    def best_pieces(self, table: PrefixTable) -> np.ndarray:
        """Backtrack each word's best path and return the piece ending at each symbol, or ``NO_PATTERN``."""
        pieces = np.full(len(table.last), NO_PATTERN)
        ends = table.origins + table.lengths
        while len(ends := ends[table.last[ends] != _WORD_START]):
            pieces[ends] = last_pieces = table.last[ends]
            ends = ends - self._automaton.lengths[last_pieces]
        return np.delete(pieces, table.origins)

    def scores_ending_in(self, table: PrefixTable, symbol: int) -> np.ndarray:
        """Return the best score of each non-empty prefix with ``symbol`` appended."""
        ends = np.flatnonzero(table.last != _WORD_START)
        return self._relax(
            table, ends + 1, self._automaton.step(table.states[ends], symbol)
        )[1]

    def advance(self, frontier: Frontier, symbol: int) -> tuple[Frontier, float]:
        """Extend a word by one symbol and return the new frontier and the change in best score."""
        states = self._automaton.step(np.array([frontier.state]), symbol)
        scores = np.array(frontier.scores)
        last_pieces = np.array(frontier.last)
        ends = np.array([len(frontier.last)])
        (piece,), (score_delta,) = self._relax(
            PrefixTable(ends * 0, ends, states, scores, last_pieces), ends, states
        )
        lookback = slice(-1 - self._automaton.depth_of(states[0]), None)
        frontier_arrays = (
            np.append(scores - score_delta, 0)[lookback],
            np.append(last_pieces, piece)[lookback],
        )
        return (
            Frontier(
                int(states[0]), *(tuple(array.tolist()) for array in frontier_arrays)
            ),
            score_delta,
        )

    def _relax(
        self, table: PrefixTable, ends: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best last piece and score at each of ``ends``. All shorter prefixes must already be scored."""
        last_pieces = np.zeros(len(ends), np.int64)
        scores = np.full(len(ends), -np.inf)
        pending = np.arange(len(ends))
        pieces = self._automaton.longest(states).astype(np.int64)
        while len(pending):
            starts = ends[pending] - self._automaton.lengths[pieces]
            candidate_scores = table.scores[starts] + self._weights[pieces]
            if self._merges:
                should_update = self._merges.allowed(
                    _pack_pair(table.last[starts], pieces)
                )
            else:
                should_update = candidate_scores > scores[pending]
            accepted = np.flatnonzero(should_update)
            last_pieces[pending[accepted]], scores[pending[accepted]] = (
                pieces[accepted],
                candidate_scores[accepted],
            )
            pieces = self._automaton.shorter[pieces]
            if self._merges:
                pieces[accepted] = NO_PATTERN
            active = np.flatnonzero(pieces != NO_PATTERN)
            pending, pieces = pending[active], pieces[active]
        return last_pieces, scores

    def _relax_in_turn(self, table: PrefixTable, start: int, stop: int) -> None:
        """Relax consecutive positions of one word. Only the sequential score updates run in a Python loop."""
        lookback_start = max(0, start - self._automaton.depth)
        ends, pieces = self._automaton.matches(table.states[lookback_start:stop])
        order = np.argsort(ends, kind="stable")
        all_ends = ends[order] + lookback_start
        all_pieces = pieces[order]
        ends, pieces = all_ends[all_ends >= start], all_pieces[all_ends >= start]
        starts = ends - self._automaton.lengths[pieces]
        invalid_pairs = set()
        if self._merges:
            low, high = np.searchsorted(all_ends, [starts, starts + 1])
            pairs = _pack_pair(
                all_pieces[concat_ranges(low, high - low)],
                np.repeat(pieces, high - low),
            )
            pairs = np.union1d(pairs, _pack_pair(_WORD_START, pieces))
            invalid_pairs = set(pairs[~self._merges.allowed(pairs)].tolist())
        scores = memoryview(table.scores)
        last_pieces = memoryview(table.last)
        for begin, end, piece, weight in zip(
            *(array.tolist() for array in (starts, ends, pieces, self._weights[pieces]))
        ):
            if (
                scores[begin] + weight > scores[end]
                and _pack_pair(last_pieces[begin], piece) not in invalid_pairs
            ):
                scores[end], last_pieces[end] = scores[begin] + weight, piece


def _pack_pair(left, right):
    return (left << 32) | right


def _flatten_sequences(
    sequences: Sequence[Sequence[int]],
) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(sequences), np.int64), lengths_to_offsets(
        np.fromiter(map(len, sequences), np.int64)
    )
