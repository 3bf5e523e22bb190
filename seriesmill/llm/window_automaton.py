"""An Aho-Corasick automaton over all sliding windows of a set of texts, using about 20 bytes per input symbol.

Storing overlapping windows separately would take one state per window and symbol. Instead, a state is encoded as the
first *position* of its symbol sequence in the texts and the sequence's length, or *depth*. Most edges are then implicit
in the texts, a failure link is ``(position + 1, depth - 1)``, and only the trie's branching edges are stored.
"""

from collections.abc import Mapping

import numpy as np

from seriesmill.llm.arrays import DirectMappedCache, find_sorted_indices, concat_ranges
from seriesmill.llm.automaton import scan_in_lanes

UNKNOWN = 0

_END = -1


class WindowAutomaton:
    """Matches any ``window`` consecutive symbols of an indexed text, and shorter texts in full. Symbols start at 1.

    It is backed entirely by the ``arrays`` returned by :meth:`build`, which may be memory-mapped.
    """

    def __init__(self, arrays: Mapping[str, np.ndarray], window: int):
        self._arrays = arrays
        self._window = window
        self._symbols = arrays["symbols"]
        self._transitions = DirectMappedCache(self._follow, np.int64)

    @classmethod
    def build(
        cls, symbols: np.ndarray, offsets: np.ndarray, window: int
    ) -> dict[str, np.ndarray]:
        """Build the automaton's arrays for the texts delimited by ``offsets``."""
        starts = offsets + np.arange(len(offsets))
        symbols = np.insert(
            symbols.astype(np.int32), np.append(offsets[1:], offsets[-1]), _END
        )
        match_lengths, first_positions = _find_earlier_occurrences(symbols, window)
        arrays = {
            "symbols": symbols,
            "starts": starts,
            "seen": match_lengths,
            "earliest": first_positions,
        }
        automaton = cls(arrays, window)
        return arrays | automaton._branches() | automaton._listed_patterns()

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, length and pattern of every match, using a single scan."""
        positions, depths = self._split(
            scan_in_lanes(self._step, symbols, self._window, UNKNOWN, np.int64)
        )
        match_ends = np.flatnonzero(depths == self._window)
        results = [(match_ends, self._state(positions[match_ends], self._window))]
        # Follow the output links: suffixes of a state that match a text shorter than the window.
        for length in self._arrays["short_lengths"].tolist():
            match_ends = np.flatnonzero(depths >= length)
            suffixes = self._state_of(
                positions[match_ends] + depths[match_ends] - length,
                np.full(len(match_ends), length),
            )
            is_pattern = find_sorted_indices(self._arrays["listed"], suffixes) >= 0
            results.append((match_ends[is_pattern], suffixes[is_pattern]))
        match_ends, patterns = np.hstack(results)
        lengths = self._split(patterns)[1]
        return match_ends + 1 - lengths, lengths, patterns

    def sources(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each index into ``patterns`` with the index of every text it comes from."""
        positions, depths = self._split(patterns)
        full_windows = np.flatnonzero(depths == self._window)
        low, high = (
            np.searchsorted(self._arrays["listed"], patterns, side)
            for side in ("left", "right")
        )
        pattern_indices = np.repeat(np.arange(len(patterns)), high - low)
        text_ids = self._arrays["listed_texts"]
        return np.append(full_windows, pattern_indices), np.append(
            self._text_at(positions[full_windows]),
            text_ids[concat_ranges(low, high - low)],
        )

    def _branches(self) -> dict[str, np.ndarray]:
        """Build the sorted branching edges, where each position's path diverges from that of an earlier position."""
        match_lengths = self._arrays["seen"]
        targets = np.flatnonzero(match_lengths < self._window).astype(np.int32)
        targets = targets[self._symbols[targets + match_lengths[targets]] != _END]
        parents = self._state(self._arrays["earliest"][targets], match_lengths[targets])
        edges = self._edge(parents, self._symbols[targets + match_lengths[targets]])
        targets = targets[np.argsort(edges)]
        edges.sort()
        return {"edges": edges, "targets": targets}

    def _listed_patterns(self) -> dict[str, np.ndarray]:
        """Index short texts and repeated windows, whose position alone doesn't identify all their source texts."""
        starts = self._arrays["starts"]
        lengths = np.diff(starts) - 1
        repeat_positions = np.flatnonzero(self._arrays["seen"] == self._window)
        short_texts = np.flatnonzero((lengths > 0) & (lengths < self._window))
        repeat_states = self._state(
            self._arrays["earliest"][repeat_positions], self._window
        )
        patterns = np.append(
            self._state_of(starts[short_texts], lengths[short_texts]), repeat_states
        )
        pairs = np.unique(
            patterns * len(starts)
            + np.append(short_texts, self._text_at(repeat_positions))
        )
        sorted_patterns, text_ids = np.divmod(pairs, len(starts))
        return {
            "listed": sorted_patterns,
            "listed_texts": text_ids.astype(np.int32),
            "short_lengths": np.unique(lengths[short_texts]),
        }

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self._transitions(self._edge(states * (symbols != UNKNOWN), symbols))

    def _follow(self, edges: np.ndarray) -> np.ndarray:
        """Return the next state for each edge, following failure links until a state has a matching transition."""
        (states, symbols), pending = np.divmod(edges, len(self._symbols)), np.arange(
            len(edges)
        )
        next_states = np.zeros(len(edges), np.int64)
        while len(pending):
            positions, depths = self._split(states)
            has_transition = (depths < self._window) & (
                self._symbols[positions + depths] == symbols
            )
            branch = find_sorted_indices(
                self._arrays["edges"], self._edge(states, symbols)
            )
            positions[branch >= 0] = self._arrays["targets"][branch[branch >= 0]]
            has_transition |= branch >= 0
            next_states[pending[has_transition]] = self._state(
                positions[has_transition], depths[has_transition] + 1
            )
            retry = ~has_transition & (depths > 0)
            pending, symbols = pending[retry], symbols[retry]
            states = self._state_of(positions[retry] + 1, depths[retry] - 1)
        return next_states

    def _state_of(self, positions: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the canonical state for each position and depth by tracing back to the first occurrence."""
        positions = positions * (depths > 0)
        pending = np.flatnonzero(depths)
        while len(
            pending := pending[
                self._arrays["seen"][positions[pending]] >= depths[pending]
            ]
        ):
            positions[pending] = self._arrays["earliest"][positions[pending]]
        return self._state(positions, depths)

    def _state(self, positions: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        return positions.astype(np.int64) * (self._window + 1) + depths

    def _split(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(states, self._window + 1)

    def _edge(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return states * len(self._symbols) + symbols

    def _text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._arrays["starts"], positions, side="right") - 1


def _find_earlier_occurrences(
    symbols: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each position's longest earlier match, capped at ``window``, and where it first occurs.

    Positions are grouped by successively longer prefixes, and dropped once their prefix is unique.
    """
    match_lengths = np.zeros(len(symbols), np.min_scalar_type(window))
    first_positions = np.zeros(len(symbols), np.int32)
    active = np.flatnonzero(symbols != _END).astype(np.int32)
    group_first = np.zeros_like(active)
    for depth in range(1, window + 1):
        keys = group_first.astype(np.int64) << 32 | symbols[active + depth - 1]
        active = active[np.argsort(keys, kind="stable")]
        keys.sort()
        equals_previous = np.zeros(len(active) + 1, bool)
        equals_previous[1:-1] = keys[1:] == keys[:-1]
        is_repeat = equals_previous[:-1]
        group_first = active[~is_repeat][np.cumsum(~is_repeat, dtype=np.int32) - 1]
        match_lengths[active[is_repeat]], first_positions[active[is_repeat]] = (
            depth,
            group_first[is_repeat],
        )
        still_active = (is_repeat | equals_previous[1:]) & (
            symbols[active + depth] != _END
        )
        active = active[still_active]
        group_first = group_first[still_active]
    return match_lengths, first_positions
