"""An Aho-Corasick automaton over integer symbols, stored in flat arrays and vectorised across input chunks (lanes)."""

from bisect import bisect_right
from collections.abc import Callable

import numpy as np

from seriesmill.llm.arrays import DirectMappedCache, find_sorted_indices

NO_PATTERN = -1

_LANE_LENGTH = 128
_SYMBOL_BITS = 32


class Automaton:
    """Finds all occurrences of non-empty patterns of symbols below 2**32; ``offsets`` delimit the patterns.

    ``canonical`` maps each pattern to the first identical one, which is used to report matches. ``shorter`` holds the
    output links: each pattern's longest proper suffix that is also a pattern, or ``NO_PATTERN``. A state uses 16 bytes.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        self.lengths = np.diff(offsets)
        self.depth = int(self.lengths.max(initial=1))
        # Edge s leads to state s + 1. States are numbered in breadth-first order, which keeps the edges sorted.
        self._edges = np.zeros(0, np.int64)
        self._fail = np.zeros(1, np.int32)
        self._output = np.full(1, NO_PATTERN, np.int32)
        self._level_starts = []
        states = np.zeros(len(self.lengths), np.int64)
        for level in range(self.depth):
            self._level_starts.append(len(self._fail))
            active = np.flatnonzero(self.lengths > level)
            edges, edge_ids = np.unique(
                _edge(states[active], symbols[offsets[active] + level]),
                return_inverse=True,
            )
            parent, symbol = _unpack_edges(edges)
            fail = (
                self._follow(_edge(self._fail[parent], symbol))
                if level
                else np.zeros(len(edges), np.int32)
            )
            output = self._output[fail]
            is_terminal = self.lengths[active] == level + 1
            terminal_edges, first_indices = np.unique(
                edge_ids[is_terminal], return_index=True
            )
            output[terminal_edges] = active[is_terminal][first_indices]
            states[active] = len(self._fail) + edge_ids
            self._edges = np.append(self._edges, edges)
            self._fail, self._output = np.append(self._fail, fail), np.append(
                self._output, output
            )
        self.canonical = self._output[states]
        self.shorter = self._output[self._fail[states]].astype(np.int64)
        self._transitions = DirectMappedCache(self._follow, np.int32)

    def scan(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol."""
        return scan_in_lanes(
            self.step, symbols, self.depth, (1 << _SYMBOL_BITS) - 1, np.int32
        )

    def step(self, states: np.ndarray, symbols: np.ndarray | int) -> np.ndarray:
        """Return the next states after consuming one symbol each."""
        return self._transitions(_edge(states, symbols))

    def depth_of(self, state: int) -> int:
        """Return the state's trie depth: the number of trailing symbols it matches. No later match starts earlier."""
        return bisect_right(self._level_starts, state)

    def longest(self, states: np.ndarray) -> np.ndarray:
        """Return the longest pattern that ends in each state, or ``NO_PATTERN``."""
        return self._output[states]

    def matches(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and pattern of every match in a scan, longest first for equal positions."""
        patterns = self.longest(states)
        positions = np.arange(len(states))
        match_batches = [np.zeros((2, 0), np.int64)]
        while (has_match := patterns != NO_PATTERN).any():
            positions = positions[has_match]
            patterns = patterns[has_match]
            match_batches.append(np.stack([positions, patterns]))
            patterns = self.shorter[patterns]
        positions, patterns = np.concatenate(match_batches, axis=1)
        return positions, patterns

    def _follow(self, edges: np.ndarray) -> np.ndarray:
        """Return each edge's target state, following failure links until a transition exists or the root is reached."""
        targets = np.zeros(len(edges), np.int32)
        pending = np.arange(len(edges))
        while len(pending):
            targets[pending] = next_states = find_sorted_indices(self._edges, edges) + 1
            state, symbol = _unpack_edges(edges)
            retry = (next_states == 0) & (state != 0)
            pending = pending[retry]
            edges = _edge(self._fail[state[retry]], symbol[retry])
        return targets


def scan_in_lanes(
    step: Callable, symbols: np.ndarray, depth: int, pad_symbol: int, state_dtype: type
) -> np.ndarray:
    """Return the state after each symbol, for an automaton that starts in state 0 and resets on ``pad_symbol``.

    A state depends only on the last ``depth`` symbols (the longest pattern length), so overlapping the lanes
    by ``depth - 1`` symbols gives the same result as a sequential scan.
    """
    overlap = depth - 1
    num_lanes = -(-len(symbols) // _LANE_LENGTH)
    padded = np.full(overlap + num_lanes * _LANE_LENGTH, pad_symbol, np.uint32)
    padded[overlap : overlap + len(symbols)] = symbols
    states = np.zeros((overlap + _LANE_LENGTH + 1, num_lanes), state_dtype)
    for column in range(overlap + min(_LANE_LENGTH, len(symbols))):
        states[column + 1] = step(
            states[column], padded[column::_LANE_LENGTH][:num_lanes]
        )
    return states[overlap + 1 :].T.ravel()[: len(symbols)]


def _edge(states: np.ndarray, symbols: np.ndarray | int) -> np.ndarray:
    return (states.astype(np.int64) << _SYMBOL_BITS) | symbols


def _unpack_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return edges >> _SYMBOL_BITS, edges & ((1 << _SYMBOL_BITS) - 1)
