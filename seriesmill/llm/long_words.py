"""Count tokens in linear time for prefixes that end inside a combining character sequence of a very long word.

Each such prefix is normalised separately: its marks are sorted by combining class, and the first few may compose with
the base character. The result isn't a prefix of the normalised text, and recounting each one from the start of the word
would take quadratic time. Instead, the dynamic programming state is updated incrementally. There are few distinct
states, so the marks of each combining class are processed only once per state reached by the preceding classes.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

from tokenizers import normalizers

from seriesmill.llm.segmentation import Frontier, Segmenter

UNSEEN, SPACE, LETTER, DIGIT, SIGN = range(5)
END_SYMBOL = 256

# Marks with the highest and lowest combining class. Normalisation reorders them unless a starter (class 0) separates them.
_LAST_MARK = "\N{COMBINING GREEK YPOGEGRAMMENI}"
_FIRST_MARK = "\N{COMBINING TILDE OVERLAY}"
_TRANSITION_CACHE_SIZE = 1 << 16


class WordState(NamedTuple):
    """The state needed to resume counting. ``ending`` is the change in token count if the word ends here."""

    kind: int = SPACE
    contraction: str = ""
    frontier: Frontier = Frontier()
    ending: int = 0


class RunningCount:
    """An incremental token counter. ``classify`` maps a character to ``(normalised character, kind)`` pairs."""

    def __init__(
        self,
        segmenter: Segmenter,
        classify: Callable[[str], list[tuple[str, int]]],
        contractions: Sequence[str],
    ):
        self._segmenter = segmenter
        self._classify = classify
        self._contractions = contractions
        self._composing = normalizers.NFC()
        self._decomposing = normalizers.NFD()
        self._steps = {}

    def feed(
        self, state: WordState, characters: Iterable[str]
    ) -> tuple[WordState, int]:
        """Consume characters that normalise independently, and return the new state and the token count delta."""
        total = 0
        for character in characters:
            state, delta = self._steps.get((state, character)) or self._learn(
                state, character
            )
            total += delta
        return state, total

    def changes_inside(self, state: WordState, cluster: str) -> Iterator[int]:
        """Yield the token count delta for each proper prefix of ``cluster``, relative to the count at ``state``."""
        base_char = ""
        marks_by_class = {}
        progress_cache = {}
        prefix_delta = 0
        for character in cluster[:-1]:
            for decomposed_char in self._decomposing.normalize_str(character):
                if combining_class := self._class_of(decomposed_char):
                    marks_by_class.setdefault(combining_class, []).append(
                        decomposed_char
                    )
                else:
                    *completed_chars, base_char = self._composing.normalize_str(
                        "".join(
                            [
                                base_char,
                                *chain(*marks_by_class.values()),
                                decomposed_char,
                            ]
                        )
                    )
                    state, delta = self.feed(state, completed_chars)
                    marks_by_class = {}
                    progress_cache = {}
                    prefix_delta = prefix_delta + delta
            yield prefix_delta + self._change(
                state, base_char, marks_by_class, progress_cache
            )

    def _change(
        self,
        state: WordState,
        base_char: str,
        marks_by_class: dict[int, list[str]],
        progress_cache: dict,
    ) -> int:
        """Return the token count delta for a base character and its marks, caching progress per class and start state."""
        composed_counts = dict.fromkeys(sorted(marks_by_class), 0)
        for combining_class in composed_counts if base_char else ():
            for mark in marks_by_class[combining_class]:
                if len(composed := self._composing.normalize_str(base_char + mark)) > 1:
                    break
                base_char, composed_counts[combining_class] = (
                    composed,
                    composed_counts[combining_class] + 1,
                )
        state, total = self.feed(state, base_char)
        for combining_class, n_composed in composed_counts.items():
            marks = marks_by_class[combining_class]
            cache_key = (combining_class, n_composed, state)
            n_consumed, state, cached_delta = progress_cache.get(
                cache_key, (n_composed, state, 0)
            )
            state, delta = self.feed(state, marks[n_consumed:])
            progress_cache[cache_key] = len(marks), state, cached_delta + delta
            total += cached_delta + delta
        return total

    def _class_of(self, character: str) -> int:
        """Return the canonical combining class, or 0 for marks newer than the Unicode tables in ``tokenizers``."""
        probe = _LAST_MARK + character + _FIRST_MARK
        return (
            0
            if self._decomposing.normalize_str(probe) == probe
            else unicodedata.combining(character)
        )

    def _learn(self, state: WordState, character: str) -> tuple[WordState, int]:
        if len(self._steps) > _TRANSITION_CACHE_SIZE:
            self._steps.clear()
        next_state, total = state, 0
        for normalized_char, kind in self._classify(character):
            next_state, delta = self._step(next_state, normalized_char, kind)
            total += delta
        self._steps[state, character] = next_state, total
        return next_state, total

    def _step(
        self, state: WordState, character: str, kind: int
    ) -> tuple[WordState, int]:
        contraction_prefix = state.contraction + character
        if contraction_prefix in self._contractions:
            # A complete contraction is one token, but its earlier characters were counted as one token each.
            return WordState(), 1 - len(state.contraction)
        if kind == SPACE:
            return WordState(), 0
        is_word_start = kind != state.kind or kind == DIGIT
        if not state.contraction or not any(
            contraction.startswith(contraction_prefix)
            for contraction in self._contractions
        ):
            contraction_prefix = "'" if is_word_start and character == "'" else ""
        word_state = WordState() if is_word_start else state
        frontier = word_state.frontier
        delta = -word_state.ending
        for byte in character.encode():
            frontier, gain = self._segmenter.advance(frontier, byte)
            delta -= round(gain)
        end_delta = -round(self._segmenter.advance(frontier, END_SYMBOL)[1])
        return (
            WordState(kind, contraction_prefix, frontier, end_delta),
            delta + end_delta,
        )
