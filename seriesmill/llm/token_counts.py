"""Exact token counts for every prefix of a text, using dynamic programming instead of encoding each prefix.

A prefix's count can't be derived from the full text's tokens: a truncated word is tokenized differently and may need
more tokens than the whole word. Each word therefore has two rows in the DP table. The first holds the token count up to
each byte assuming the word continues; the second, derived from the first, assumes the word ends there.
"""

import json
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, get, least, lit, size, transform, when
from tokenizers import Tokenizer

from seriesmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_byte_buffer,
    lengths_to_offsets,
    sum_segments,
    is_code_point_start,
    to_code_point_offsets,
)
from seriesmill.llm.long_words import (
    DIGIT,
    END_SYMBOL,
    LETTER,
    SIGN,
    SPACE,
    UNSEEN,
    RunningCount,
    WordState,
)
from seriesmill.llm.segmentation import BpeMergeRules, Segmenter
from seriesmill.llm.tasks import share, iter_slices, valid_text, with_arrow_columns

# The supported tokenizer configuration: normalizers, pre-tokenizer pattern and end-of-word suffix.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_WORD_END = "</w>"

# Up to this many characters into a word, recounting prefixes in batches is faster than counting incrementally.
_SHORT_WORD = 48
_RECOUNTS_AT_ONCE = 4096


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    budget: int | None = None,
    keep_table: bool = False,
) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library for a BPE vocabulary with an end-of-word suffix.

    No special tokens are added, and one that appears in a text counts as a single token. If ``budget`` is set,
    ``fit_chars`` and ``fit_tokens`` give the size of the longest prefix within it. If ``keep_table`` is set,
    ``prefix_tokens`` holds the count for every prefix length in code points, starting at 0, and can be stored for
    :func:`tokens_in_prefix` and :func:`longest_prefix_within`. All counts are exact, even for prefixes that end between
    a letter and its combining marks.

    Null text is treated as empty. Texts of any length are counted in full, row by row and without a shuffle, so
    duplicate rows and empty inputs need no special handling. Existing columns with the output names are replaced.
    ``tokenizer_path`` is read on the driver.
    """
    if budget is not None and budget < 0:
        raise ValueError("budget must not be negative")
    fields = ["n_tokens long"]
    fields += [] if budget is None else ["fit_chars long", "fit_tokens long"]
    fields += ["prefix_tokens array<int>"] if keep_table else []
    counter = share(documents.sparkSession, PrefixTokenCounter(tokenizer_path))
    kernel = partial(
        _count_batch_tokens, counter=counter, budget=budget, keep_table=keep_table
    )
    return with_arrow_columns(
        documents, kernel, ", ".join(fields), valid_text(), slice_size=2 << 20
    )


def truncate_to_budget(
    documents: DataFrame, tokenizer_path: str, budget: int
) -> DataFrame:
    """Truncate ``text`` to its longest prefix of at most ``budget`` tokens and add the :func:`count_tokens` columns."""
    counted_df = count_tokens(documents, tokenizer_path, budget)
    return counted_df.withColumn(
        "text", F.left(valid_text(), col("fit_chars").cast("int"))
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Look up the token count of a text's first ``n_chars`` code points in ``prefix_tokens``."""
    return get(prefix_tokens, least(lit(n_chars), size(prefix_tokens) - 1).cast("int"))


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix within ``budget`` tokens, using ``prefix_tokens``."""
    return array_max(
        transform(
            prefix_tokens, lambda n_tokens, n_chars: when(n_tokens <= budget, n_chars)
        )
    )


def _count_batch_tokens(
    texts: pa.Array, counter: Broadcast, budget: int | None, keep_table: bool
) -> list:
    tables = counter.value.tables(texts.fill_null("").to_pylist())
    columns = [[table[-1] for table in tables]]
    if budget is not None:
        fit_chars = [np.flatnonzero(table <= budget)[-1] for table in tables]
        columns += [
            fit_chars,
            [table[n_chars] for table, n_chars in zip(tables, fit_chars)],
        ]
    if keep_table:
        columns.append(
            to_list_array(
                np.concatenate(tables), lengths_to_offsets(list(map(len, tables)))
            )
        )
    return columns


class _NormalizedSpan(NamedTuple):
    """A multi-character span that is normalized as a unit.

    ``start`` is its offset in the original text and ``place`` its offset in the normalized text. ``anchor`` is a word
    start at least two characters before ``place``, so no contraction can invalidate it. ``known`` is the token count
    before ``anchor``.
    """

    original: str
    start: int
    place: int
    anchor: int
    known: int


class PrefixTokenCounter:
    """Counts prefix tokens for a ``tokenizer.json``, using ``tokenizers`` only to normalize and classify characters."""

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        if not _is_supported(config):
            raise ValueError(
                f"{path} isn't a lower-casing byte-level BPE tokenizer with word ends"
            )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._segmenter = _segmenter(config["model"]["merges"])
        self._specials = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        patterns = [regex.escape(token) for token in self._specials]
        self._special = regex.compile("|".join(patterns) or "(?!)")
        self._special_or_cluster = regex.compile(
            "|".join([*patterns, r"(?s:.)?[\p{M}\u1160-\u11FF]+", r"[^\0-\x7F]"])
        )
        self._kinds = np.zeros(0x110000, np.uint8)
        self._normal = np.zeros(0x110000, np.uint32)
        self._running = RunningCount(self._segmenter, self._normal_forms, _CONTRACTIONS)

    def tables(self, texts: list[str]) -> list[np.ndarray]:
        """Return one array of token counts per text, indexed by prefix length in code points."""
        replacements_by_text = [list(self._rewrites(text)) for text in texts]
        normalized_texts = [
            _apply_normalized_spans(text, spans)
            for text, spans in zip(texts, replacements_by_text)
        ]
        deltas, is_word_start, offsets = self._steps(normalized_texts)
        tables, recounts = [], []
        for index, (start, stop) in enumerate(pairwise(offsets.tolist())):
            table = lengths_to_offsets(deltas[start:stop])
            if replacements := replacements_by_text[index]:
                prefix_offsets = _map_prefix_offsets(len(texts[index]), replacements)
                word_starts = np.flatnonzero(is_word_start[start : stop + 1])
                short_spans, long_spans = self._anchored(
                    texts[index], replacements, prefix_offsets, word_starts, table
                )
                table = table[prefix_offsets]
                self._carry_through(long_spans, normalized_texts[index], table)
                recounts += [
                    (span, normalized_texts[index], table) for span in short_spans
                ]
            tables.append(table)
        self._recount(recounts)
        return tables

    def _recount(self, recounts: list[tuple[_NormalizedSpan, str, np.ndarray]]) -> None:
        """Batch-recount prefixes that end inside a span, adding the tokens after its anchor to the count before it."""
        prefixes = (
            (
                table,
                start + n_chars,
                base_count,
                normalized[anchor:offset]
                + self._normalizer.normalize_str(original[:n_chars]),
            )
            for (
                original,
                start,
                offset,
                anchor,
                base_count,
            ), normalized, table in recounts
            for n_chars in range(1, len(original))
        )
        while batch := list(islice(prefixes, _RECOUNTS_AT_ONCE)):
            for row_slice in iter_slices(
                pa.array([tail for *_, tail in batch], pa.large_string())
            ):
                deltas, _, offsets = self._steps(
                    [tail for *_, tail in batch[row_slice]]
                )
                for (table, n_chars, base_count, _), n_tokens in zip(
                    batch[row_slice], sum_segments(deltas, offsets)
                ):
                    table[n_chars] = base_count + n_tokens

    def _carry_through(
        self, spans: list[_NormalizedSpan], normalized_text: str, table: np.ndarray
    ) -> None:
        """Incrementally count prefixes that end inside the spans of long words, in a single pass over each word."""
        state, count, position = WordState(), 0, 0
        for original, start, offset, anchor, base_count in spans:
            if anchor > position:
                state = WordState()
                count = base_count
                position = anchor
            state, delta = self._running.feed(state, normalized_text[position:offset])
            count, position = count + delta, offset
            span_deltas = np.fromiter(
                self._running.changes_inside(state, original), np.int64
            )
            table[start + 1 : start + len(original)] = count + span_deltas

    def _rewrites(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Yield ``(start, stop, replacement)`` for spans that can't be normalized one character at a time.

        Special tokens are replaced with a digit, which likewise counts as one token and acts as a word boundary.
        """
        is_simple = unicodedata.is_normalized("NFC", text) and "\u0130" not in text
        for match in (
            self._special if is_simple else self._special_or_cluster
        ).finditer(text):
            if match[0] in self._specials:
                yield *match.span(), "0"
            elif (normalized := self._normalizer.normalize_str(match[0])) != match[0]:
                yield *match.span(), normalized

    def _anchored(
        self,
        text: str,
        replacements: list,
        prefix_offsets: np.ndarray,
        word_starts: np.ndarray,
        counts: np.ndarray,
    ) -> tuple[list[_NormalizedSpan], list[_NormalizedSpan]]:
        """Return multi-character spans in two lists: those in special tokens or short words, and those in long words."""
        short_spans, long_spans = [], []
        for start, stop, _ in replacements:
            if stop - start > 1:
                offset = prefix_offsets[start]
                anchor = word_starts[
                    np.searchsorted(word_starts, max(offset - 2, 0), side="right") - 1
                ]
                is_short = (
                    text[start:stop] in self._specials
                    or offset - anchor + stop - start <= _SHORT_WORD
                )
                (short_spans if is_short else long_spans).append(
                    _NormalizedSpan(
                        text[start:stop], start, offset, anchor, counts[anchor]
                    )
                )
        return short_spans, long_spans

    def _steps(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-character token count deltas, the word-start mask and the text offsets."""
        offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
        points, kinds = self._classified(
            np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        )
        is_word_start, contraction_midpoints = _find_word_starts(points, kinds, offsets)

        in_word = kinds != SPACE
        data = np.frombuffer(str(points[in_word], "utf-32-le").encode(), np.uint8)
        word_offsets = np.append(
            np.flatnonzero(is_code_point_start(data))[is_word_start[:-1][in_word]],
            len(data),
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        deltas = np.zeros(len(points), np.int32)
        deltas[in_word] = get_byte_buffer(
            self._word_steps(words.dictionary).take(words.indices)
        )[0].view(np.int32)
        # A truncated contraction splits into two words of one token each.
        deltas[contraction_midpoints + 1] += deltas[contraction_midpoints] - 1
        deltas[contraction_midpoints] = 1
        return deltas, is_word_start, offsets

    def _word_steps(self, words: pa.Array) -> pa.Array:
        """Return each word's per-character token count deltas, packed as 32-bit integers."""
        data, offsets = get_byte_buffer(words)
        counts = -self._segmenter.scores_ending_in(
            self._segmenter.prefixes(data, offsets), END_SYMBOL
        )
        counts = counts[np.roll(is_code_point_start(data), -1)].astype(np.int32)
        offsets = to_code_point_offsets(data, offsets)
        deltas = counts - np.roll(counts, 1)
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return to_binary_array(deltas, offsets * deltas.itemsize)

    def _classified(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized form and character class of each code point, caching the tokenizer lookups."""
        kinds = self._kinds[points]
        for code_point in (uncached := np.unique(points[kinds == UNSEEN])):
            normalized = self._normalizer.normalize_str(chr(code_point))
            self._normal[code_point], self._kinds[code_point] = ord(
                normalized
            ), self._kind_of(normalized)
        return self._normal[points], self._kinds[points] if len(uncached) else kinds

    def _normal_forms(self, character: str) -> list[tuple[str, int]]:
        return [
            (normalized, self._kind_of(normalized))
            for normalized in self._normalizer.normalize_str(character)
        ]

    def _kind_of(self, character: str) -> int:
        pre_tokenize = self._splitter.pre_tokenize_str
        if not pre_tokenize(character):
            return SPACE
        if len(pre_tokenize(f"a{character}")) == 1:
            return LETTER
        return SIGN if len(pre_tokenize(f"!{character}")) == 1 else DIGIT


def _find_word_starts(
    points: np.ndarray, kinds: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of word and whitespace starts per ``_WORD_PATTERN``, and the midpoints of 3-character contractions."""
    is_start = np.ones(len(points) + 1, bool)
    is_start[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
    is_start[offsets] = True
    apostrophes = np.flatnonzero((points == ord("'")) & is_start[:-1])
    remaining_chars = (
        offsets[np.searchsorted(offsets, apostrophes, side="right")] - apostrophes
    )
    midpoints = []
    for contraction in _CONTRACTIONS:
        starts = apostrophes[remaining_chars >= len(contraction)]
        for shift, character in enumerate(contraction):
            starts = starts[points[starts + shift] == ord(character)]
        is_start[starts + 1], is_start[starts + len(contraction)] = False, True
        if len(contraction) == 3:
            midpoints.append(starts + 1)
    return is_start, np.concatenate(midpoints)


def _apply_normalized_spans(text: str, replacements: list[tuple[int, int, str]]) -> str:
    parts, position = [], 0
    for start, stop, replacement in replacements:
        parts += [text[position:start], replacement]
        position = stop
    return "".join([*parts, text[position:]])


def _map_prefix_offsets(
    length: int, replacements: list[tuple[int, int, str]]
) -> np.ndarray:
    """Map each prefix to its end offset in the normalized text. A prefix ending inside a span maps to the span's start."""
    widths = np.ones(length, np.int64)
    for start, stop, replacement in replacements:
        widths[start : stop - 1], widths[stop - 1] = 0, len(replacement)
    return lengths_to_offsets(widths)


def _is_supported(config: dict) -> bool:
    normalizers = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    patterns = [
        step.get("pattern")
        for step in (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    return (
        normalizers == _NORMALIZERS
        and patterns == [{"Regex": _WORD_PATTERN}, None]
        and config["model"].get("end_of_word_suffix") == _WORD_END
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _segmenter(merge_list: list) -> Segmenter:
    """Build a BPE segmenter that scores every token -1, so a prefix's best score is its negated token count."""
    # Byte-level vocabularies map printable, non-whitespace bytes to themselves and all others to U+0100 and up.
    remapped_bytes = [
        byte
        for byte in range(256)
        if not chr(byte).isprintable() or chr(byte).isspace()
    ]
    char_to_byte = {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge for merge in merge_list
    ]
    tokens = dict.fromkeys(
        [
            *char_to_byte,
            *(char + _WORD_END for char in char_to_byte),
            *map("".join, pairs),
        ]
    )
    vocab = {token: index for index, token in enumerate(tokens)}
    symbols, base_token_ids = [], []
    for token in tokens:
        chars = token.removesuffix(_WORD_END)
        symbols.append(
            [char_to_byte[char] for char in chars] + [END_SYMBOL] * (chars != token)
        )
        base_token_ids.append(
            [*(vocab[char] for char in chars[:-1]), vocab[token[len(chars) - 1 :]]]
        )
    merges = {
        (vocab[left], vocab[right]): (rank, vocab[left + right])
        for rank, (left, right) in enumerate(pairs)
    }
    return Segmenter(
        symbols, np.full(len(tokens), -1.0), BpeMergeRules(base_token_ids, merges)
    )
