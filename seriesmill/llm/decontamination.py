"""Detect benchmark questions and answers in a corpus with a word-level Aho-Corasick automaton."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, octet_length, pmod, struct, xxhash64

from seriesmill.llm.arrays import (
    to_list_array,
    flatten_lists,
    find_sorted_indices,
    concat_ranges,
)
from seriesmill.llm.shared_files import (
    distribute,
    mapped_arrays,
    qualify_path,
    write_arrays,
)
from seriesmill.llm.tasks import share, valid_text, with_arrow_columns
from seriesmill.llm.window_automaton import WindowAutomaton
from seriesmill.llm.words import SPLIT_ON_PUNCTUATION, Words
from seriesmill.storage.scratch import new_scratch_path

_SPAN_FIELDS = ("start", "end", "first_word", "n_words")
_SPANS = f"array<struct<{', '.join(f'{name} long' for name in _SPAN_FIELDS)}>>"
_FIELDS = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS}"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_columns: Sequence[str] = ("text",),
    max_benchmark_bytes: int = 256 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` columns in a single scan with no shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The patterns are all word
    n-grams of length ``window`` in each of the benchmark's ``text_columns`` (e.g. question and answer); a shorter text
    is a single pattern. ``n_hit`` counts the words covered by any match. ``item_ids`` lists the matched items as sorted
    strings, and ``spans`` lists the runs of matched words with their code point offsets in the original text.

    The automaton uses about 3.5 bytes per benchmark byte, in a file that the workers memory-map. Building it uses about
    10 bytes per benchmark byte on the machine that submits the job. The benchmark is therefore measured first and, if
    it exceeds ``max_benchmark_bytes``, built in shards of that size. All shards are applied in the same scan, and
    sharding doesn't change the result.

    Null or empty text in either input has no words. Items with a null ``item_id`` still match but aren't listed, and
    duplicate items are listed once. Duplicate documents each get a result, an empty benchmark matches nothing, and
    existing columns with the output names are replaced.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select(
        col("item_id").cast("string"),
        explode(F.array(*map(valid_text, text_columns))).alias("text"),
    )
    n_shards = max(
        1,
        -(
            -(items.agg(F.sum(octet_length("text"))).first()[0] or 0)
            // max_benchmark_bytes
        ),
    )
    spark = documents.sparkSession
    shard_id = pmod(xxhash64("item_id", "text"), n_shards)
    scratch_dir = qualify_path(spark, new_scratch_path(spark, "benchmark"))
    files = (
        write_arrays(
            scratch_dir, _build_automaton_arrays(items.where(shard_id == i), window)
        )
        for i in range(n_shards)
    )
    scanner = share(
        spark, _Scanner([distribute(spark, file) for file in files], window)
    )
    return with_arrow_columns(
        documents,
        lambda texts: scanner.value.scan(texts),
        _FIELDS,
        valid_text(),
        slice_size=2 << 20,
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the rows where :func:`find_contamination` finds no match, with all columns unchanged."""
    scanned = find_contamination(
        documents.select("text", struct("*").alias("row")), benchmark, **options
    )
    return scanned.where(col("n_hit") == 0).select("row.*")


def _build_automaton_arrays(items: DataFrame, window: int) -> dict:
    """Build the automaton's arrays. Symbols are 1-based indices into the sorted, distinct word hashes."""

    def hash_words(texts: pa.Array) -> list:
        words = Words.of(texts, SPLIT_ON_PUNCTUATION)
        return [to_list_array(words.hashes().view(np.int64), words.offsets)]

    table = with_arrow_columns(
        items.distinct(), hash_words, "text array<long>", col("text")
    ).toArrow()
    hashes, offsets = flatten_lists(table["text"].combine_chunks())
    encoded = hashes.dictionary_encode()
    vocabulary, vocab_idx = np.unique(encoded.dictionary, return_inverse=True)
    symbols = (vocab_idx + 1).astype(np.int32)[encoded.indices]
    lookup_arrays = {
        "vocabulary": vocabulary,
        "item_ids": table["item_id"].combine_chunks(),
    }
    return WindowAutomaton.build(symbols, offsets, window) | lookup_arrays


@dataclass
class _Scanner:
    """Scanner over a benchmark's distributed automaton files, which each worker memory-maps on first use."""

    files: list[str]
    window: int

    @cached_property
    def _parts(self) -> list[tuple[WindowAutomaton, np.ndarray, pa.Array]]:
        shards = []
        for arrays in map(mapped_arrays, self.files):
            item_ids = arrays.pop("item_ids")
            numpy_arrays = {name: array.to_numpy() for name, array in arrays.items()}
            shards.append(
                (
                    WindowAutomaton(numpy_arrays, self.window),
                    numpy_arrays["vocabulary"],
                    item_ids,
                )
            )
        return shards

    def scan(self, texts: pa.Array) -> tuple:
        words = Words.of(texts, SPLIT_ON_PUNCTUATION)
        encoded = pa.array(words.hashes().view(np.int64)).dictionary_encode()
        hit_mask = np.zeros(len(encoded), bool)
        matched_ids = [set() for _ in range(len(texts))]
        for automaton, vocabulary, item_ids in self._parts:
            symbols = (
                find_sorted_indices(vocabulary, encoded.dictionary.to_numpy()) + 1
            )[encoded.indices]
            starts, lengths, patterns = automaton.matches(symbols)
            text_idx = words.text_of(starts)
            in_bounds = starts + lengths <= words.offsets[text_idx + 1]
            hit_mask[concat_ranges(starts[in_bounds], lengths[in_bounds])] = True

            patterns, text_idx = _distinct_pairs(
                patterns[in_bounds], text_idx[in_bounds], len(texts)
            )
            match_idx, item_idx = automaton.sources(patterns)
            item_idx, text_idx = _distinct_pairs(
                item_idx, text_idx[match_idx], len(texts)
            )
            for i, item_id in zip(
                text_idx.tolist(), item_ids.take(item_idx).to_pylist()
            ):
                matched_ids[i].add(item_id)
        hit_idx = np.flatnonzero(hit_mask)
        n_hit = np.diff(np.searchsorted(hit_idx, words.offsets))
        return (
            np.diff(words.offsets),
            n_hit,
            [sorted(ids - {None}) for ids in matched_ids],
            _spans(words, hit_idx),
        )


def _distinct_pairs(
    values: np.ndarray, text_idx: np.ndarray, text_count: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(values * text_count + text_idx), text_count)


def _spans(words: Words, hit_idx: np.ndarray) -> pa.Array:
    """Merge consecutive matched words into spans for each text."""
    text_idx = words.text_of(hit_idx)
    # Adding the text index creates a gap at each text boundary, so a run never spans two texts.
    run_starts = np.flatnonzero(np.diff(hit_idx + text_idx, prepend=-2) > 1)
    first_word = hit_idx[run_starts]
    text_idx = text_idx[run_starts]
    counts = np.diff(run_starts, append=len(hit_idx))
    fields = [
        *words.spans(first_word, first_word + counts - 1),
        first_word - words.offsets[text_idx],
        counts,
    ]
    offsets = np.searchsorted(text_idx, np.arange(len(words.offsets)))
    return to_list_array(pa.StructArray.from_arrays(fields, _SPAN_FIELDS), offsets)
