"""Interpolated Kneser-Ney character models, estimated with Spark aggregations and scored from sorted hash arrays.

An n-gram is packed into one long at 16 bits per character. No character is 0, so n-grams of different orders never
collide. Dropping the low bits gives the context, and dropping the high bits gives the next lower-order n-gram.

N-grams are never pruned. Models are sharded by context. Tasks write the shards to files and workers memory-map all of
them, so models of any size can score a corpus in one scan without being loaded into a single machine's memory.
"""

import math
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    shiftrightunsigned,
    struct,
)

from seriesmill.llm.arrays import (
    to_list_array,
    decode_code_points,
    find_sorted_indices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)
from seriesmill.llm.shared_files import (
    distribute,
    mapped_arrays,
    qualify_path,
    write_arrays,
)
from seriesmill.llm.tasks import iter_slices, with_arrow_columns
from seriesmill.storage.scratch import checkpoint_and_compact, new_scratch_path

MAX_ORDER = 4

_SYMBOL_BITS = 16
_SEPARATOR = ord(" ")
_COUNT_COLUMNS = ["key", "gram", "count"]
_MAX_PENDING_COUNTS = 1 << 20
_SCORING_BATCH_BYTES = 2 << 20


class NGramExtractor:
    """Extracts n-grams of lowercased letters and marks. Each run of other characters collapses to one separator."""

    def __init__(self, order: int):
        if not 2 <= order <= MAX_ORDER:
            raise ValueError(f"order must be between 2 and {MAX_ORDER}")
        self.order = order
        characters = map(chr, range(1 << _SYMBOL_BITS))
        normalized = (
            (
                ord(char.lower()[0])
                if unicodedata.category(char)[0] in "LM"
                else _SEPARATOR
            )
            for char in characters
        )
        self._symbols = np.fromiter(normalized, np.uint16)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each symbol, including a trailing separator, and the per-text offsets."""
        code_points, offsets = decode_code_points(texts)
        symbols = self._symbols.take(code_points, mode="clip")
        # Hash letters outside the 16-bit range into the 2,048 surrogate code points, which never occur in valid text.
        non_bmp_idx = np.flatnonzero(code_points >> _SYMBOL_BITS)
        non_bmp_idx = non_bmp_idx[np.char.isalpha(code_points[non_bmp_idx].view("U1"))]
        symbols[non_bmp_idx] = 0xD800 + code_points[non_bmp_idx] % 0x800

        symbols = np.insert(symbols, offsets[1:], _SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        is_separator = symbols == _SEPARATOR
        repeated = is_separator & np.append(True, is_separator[:-1])
        symbols = symbols[~repeated]
        offsets = offsets - np.searchsorted(np.flatnonzero(repeated), offsets)

        pad_width = MAX_ORDER - 1
        lengths = np.diff(offsets)
        padded = np.insert(symbols, np.repeat(offsets, pad_width), _SEPARATOR).astype(
            ">u2"
        )
        windows = np.ndarray(
            len(padded) - pad_width, ">u8", padded, strides=(2,)
        ).astype(np.uint64)
        starts = lengths_to_offsets(lengths + pad_width)
        grams = np.delete(
            windows,
            concat_ranges(starts[1:] - pad_width, np.full(len(lengths), pad_width)),
        )
        return grams & np.uint64(_mask(self.order)), offsets


class CharacterModel(NamedTuple):
    """``P(c | h) = weight(hc) + backoff(h) * P(c | shorter h)``, with both tables keyed by sorted hashes.

    The last entry of each table is the default value for a missing hash.
    """

    grams: np.ndarray
    weights: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, weights: np.ndarray) -> "CharacterModel":
        """Build a model. All n-grams of a context are required, as its backoff is the remaining probability mass."""
        sort_idx = np.argsort(hashes := mix64(grams))
        grams = grams[sort_idx]
        weights = weights[sort_idx]
        contexts, context_idx = np.unique(
            mix64(grams >> np.uint64(_SYMBOL_BITS)), return_inverse=True
        )
        backoffs = np.append(1 - np.bincount(context_idx, weights), 1).clip(
            np.finfo(float).eps
        )
        return cls(hashes[sort_idx], np.append(weights, 0), contexts, backoffs)

    def interpolate(
        self,
        gram_hashes: np.ndarray,
        context_hashes: np.ndarray,
        lower_order_probs: np.ndarray,
    ) -> np.ndarray:
        """Return n-gram probabilities interpolated with those of the next lower order."""
        backoffs = self.backoffs[find_sorted_indices(self.contexts, context_hashes)]
        return (
            self.weights[find_sorted_indices(self.grams, gram_hashes)]
            + backoffs * lower_order_probs
        )


@dataclass
class SharedModels:
    """Models distributed as one file per non-empty shard. Iteration yields the model keys in score column order."""

    keys: list[str]
    shard_count: int
    files: dict[int, str]

    def __iter__(self) -> Iterator[str]:
        return iter(self.keys)

    def __reduce__(self):
        return SharedModels, (self.keys, self.shard_count, self.files)

    @cached_property
    def shards(self) -> dict[int, list[CharacterModel]]:
        """The partial models in each shard, memory-mapped on first access."""

        def load_models(arrays: dict[str, pa.Array]) -> list[CharacterModel]:
            tables = (
                [entry.values.to_numpy() for entry in arrays[name]]
                for name in CharacterModel._fields
            )
            return list(map(CharacterModel, *tables))

        return {
            shard: load_models(mapped_arrays(name))
            for shard, name in self.files.items()
        }


def cross_entropies(
    texts: pa.Array, grams: NGramExtractor, models: SharedModels
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cross-entropy in bits per symbol for each text and model, and each text's symbol count."""
    ngrams, offsets = grams.of(texts)
    encoded = pa.array(ngrams).dictionary_encode()
    gram_idx = encoded.indices.to_numpy().astype(np.intp)
    lengths = np.diff(offsets)
    bits = np.zeros((len(texts), len(models.keys)))
    for model_idx, probs in enumerate(
        probabilities(encoded.dictionary.to_numpy(), grams.order, models)
    ):
        bits[:, model_idx] = sum_segments(-np.log2(probs)[gram_idx], offsets)
    return bits / np.maximum(lengths, 1)[:, None], lengths


def with_scores(
    df: DataFrame,
    text: Column,
    grams: NGramExtractor,
    models: SharedModels,
    postprocess: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Add the ``schema`` columns by applying ``postprocess`` to the :func:`cross_entropies` of ``text`` (no shuffle)."""

    def score_batch(batch: pa.Array) -> Sequence:
        return postprocess(*cross_entropies(batch, grams, models))

    return with_arrow_columns(
        df, score_batch, schema, text, slice_size=_SCORING_BATCH_BYTES
    )


def as_columns(entropies: np.ndarray, lengths: np.ndarray) -> tuple:
    """Convert the output of :func:`cross_entropies` to a list column of entropies and a length column."""
    return (
        to_list_array(
            entropies.ravel(), np.arange(len(lengths) + 1) * entropies.shape[1]
        ),
        lengths,
    )


def probabilities(
    grams: np.ndarray, order: int, models: SharedModels
) -> Iterator[np.ndarray]:
    """Yield, for each model, the probability of each n-gram's last character given its context."""
    levels = []
    for length in range(order, 0, -1):
        suffixes, suffix_idx = np.unique(
            grams & np.uint64(_mask(length - 1)), return_inverse=True
        )
        levels.append((list(_iter_shard_lookups(grams, models)), suffix_idx))
        grams = suffixes
    for model_idx in range(len(models.keys)):
        probs = np.full(1, 2.0**-_SYMBOL_BITS)
        for lookups, suffix_idx in reversed(levels):
            probs = probs[suffix_idx]
            for shard_models, gram_idx, *hashes in lookups:
                probs[gram_idx] = shard_models[model_idx].interpolate(
                    *hashes, probs[gram_idx]
                )
        yield probs


def count_ngrams(texts_df: DataFrame, grams: NGramExtractor) -> DataFrame:
    """Return partial n-gram counts ``(key, gram, count)`` for ``(key, text)`` rows, pre-aggregated within each task."""
    return texts_df.mapInArrow(
        partial(_count_partition_ngrams, grams=grams),
        "key string, gram long, count long",
    )


def estimate_models(counts_df: DataFrame, order: int) -> DataFrame:
    """Estimate an unpruned model for each ``key`` from :func:`count_ngrams`, as ``(key, gram, weight)`` rows."""
    top_order_df = checkpoint_and_compact(
        counts_df.groupBy("key", "gram").agg(F.sum("count").alias("count"))
    )
    gram = col("gram")
    suffixes = [gram.bitwiseAND(_mask(length)) for length in range(1, order)] + [gram]
    suffix_structs = [
        struct(
            lit(length).alias("order"),
            suffixes[length - 1].alias("gram"),
            suffixes[length].alias("longer"),
        )
        for length in range(1, order)
    ]
    # Lower orders use continuation counts: the number of distinct characters seen before the n-gram.
    lower_order_df = (
        top_order_df.select("key", inline(array(*suffix_structs)))
        .groupBy("key", "order", "gram")
        .agg(count_distinct("longer").alias("count"))
    )
    # Window partitions are bounded: a context has at most one row per character.
    context_window = Window.partitionBy("key", shiftrightunsigned("gram", _SYMBOL_BITS))
    entries_df = lower_order_df.unionByName(
        top_order_df.withColumn("order", lit(order))
    )
    entries_df = checkpoint_and_compact(
        entries_df.withColumn("total", F.sum("count").over(context_window))
    )
    n1, n2 = (count_if(col("count") == frequency) for frequency in (1, 2))
    discounts_df = entries_df.groupBy("key", "order").agg(
        ((n1 + 1) / (n1 + 2 * n2 + 2)).alias("discount")
    )
    weight = (col("count") - col("discount")) / col("total")
    return checkpoint_and_compact(
        entries_df.join(broadcast(discounts_df), ["key", "order"]).select(
            "key", gram, weight.alias("weight")
        )
    )


def share_models(entries_df: DataFrame, grams_per_shard: int) -> SharedModels:
    """Write :func:`estimate_models` output in shards of about ``grams_per_shard`` and distribute them to executors."""
    spark = entries_df.sparkSession
    sizes = dict(entries_df.groupBy("key").count().collect())
    # Use an odd modulus so that every character of a context affects its shard assignment.
    keys = sorted(sizes)
    shard_count = math.ceil(sum(sizes.values()) / grams_per_shard) | 1
    output_dir = qualify_path(spark, new_scratch_path(spark, "languages"))

    def write_shard(shard: pa.Table) -> pa.Table:
        tables = (shard.filter(pc.equal(shard["key"], key)) for key in keys)
        models = [
            CharacterModel.of(
                table["gram"].to_numpy().view(np.uint64), table["weight"].to_numpy()
            )
            for table in tables
        ]
        location = write_arrays(
            output_dir, dict(zip(CharacterModel._fields, map(pa.array, zip(*models))))
        )
        return pa.table({"shard": shard["shard"][:1], "location": [location]})

    sharded_df = entries_df.select(
        "key",
        "gram",
        "weight",
        (shiftrightunsigned("gram", _SYMBOL_BITS) % shard_count).alias("shard"),
    )
    shard_files = (
        sharded_df.groupBy("shard")
        .applyInArrow(write_shard, "shard long, location string")
        .collect()
    )
    return SharedModels(
        keys,
        shard_count,
        {shard: distribute(spark, location) for shard, location in shard_files},
    )


def _iter_shard_lookups(grams: np.ndarray, models: SharedModels) -> Iterator[tuple]:
    """Yield each shard's partial models, the indices of its n-grams, and their n-gram and context hashes."""
    contexts = grams >> np.uint64(_SYMBOL_BITS)
    shard_ids = (contexts % np.uint64(models.shard_count)).astype(np.int64)
    sort_idx = np.argsort(shard_ids)
    offsets = lengths_to_offsets(np.bincount(shard_ids, minlength=models.shard_count))
    for shard, shard_models in models.shards.items():
        if len(gram_idx := sort_idx[offsets[shard] : offsets[shard + 1]]):
            yield shard_models, gram_idx, mix64(grams[gram_idx]), mix64(
                contexts[gram_idx]
            )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], grams: NGramExtractor
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        for key in batch["key"].unique():
            texts = batch["text"].filter(pc.equal(batch["key"], key))
            for span in iter_slices(texts):
                unique_grams, counts = np.unique(
                    grams.of(texts[span])[0], return_counts=True
                )
                pending.append(
                    pa.table(
                        [
                            pa.repeat(key, len(counts)),
                            unique_grams.view(np.int64),
                            counts,
                        ],
                        _COUNT_COLUMNS,
                    )
                )
                if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                    yield from _merge_counts(pending)
                    pending = []
    if pending:
        yield from _merge_counts(pending)


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    sums = (
        pa.concat_tables(counts)
        .group_by(["key", "gram"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return (
        sums.select(["key", "gram", "count_sum"])
        .rename_columns(_COUNT_COLUMNS)
        .to_batches()
    )


def _mask(length: int) -> int:
    return (1 << _SYMBOL_BITS * length) - 1
