"""Hard negative mining for contrastive training: find rows with other labels that score just below an anchor's positives.

Two top-k searches run over the same tile grid, first for positives and then for negatives. Each tile keeps a block of
anchors in memory and streams a block of rows. One-bit codes give lower and upper bounds on each pair's score. The exact
integer score is computed only if those bounds overlap a target score band and could improve the tile's current top k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from seriesmill.llm.arrays import (
    get_byte_buffer,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from seriesmill.llm.bit_codes import BitCoder, Codes
from seriesmill.llm.tasks import split_batches_by_key, iter_slices, with_arrow_columns
from seriesmill.storage.scratch import checkpointed, compact_with_metrics

_LARGEST_SCORE = 2**62
_ANCHORS_AT_ONCE = 64
_ROWS_AT_ONCE = 512
_VALUES_AT_ONCE = 1 << 16
_FOUND = {
    "anchor_id": pa.int64(),
    "band": pa.int64(),
    "id": pa.int64(),
    "score": pa.int64(),
}


@dataclass(frozen=True)
class MiningConfig:
    """Selection, quantization and partitioning settings for hard negative mining.

    Each anchor gets up to ``positives`` rows with the same label. Each positive gets up to ``negatives`` rows with
    other labels that score between ``lowest_percent`` and ``highest_percent`` of its score. The upper bound excludes
    likely mislabelled positives. Components are multiplied by ``scale`` and rounded down. Codes have ``layers`` bits
    per component. A tile holds about ``block_anchors`` anchors and streams about ``block_rows`` rows.
    """

    positives: int = 5
    negatives: int = 10
    lowest_percent: int = 30
    highest_percent: int = 90
    scale: float = 256.0
    layers: int = 4
    block_anchors: int = 1 << 14
    block_rows: int = 1 << 18

    def __post_init__(self):
        if (
            min(
                self.positives,
                self.negatives,
                self.layers,
                self.block_anchors,
                self.block_rows,
            )
            < 1
        ):
            raise ValueError(
                "positives, negatives, layers and the block sizes must be at least 1"
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` from labelled embeddings.

    ``is_anchor`` selects the anchors from the ``(vec_id, embedding, label)`` rows. A score is the integer inner product
    with the anchor. Rows are ranked by descending score, then ascending ``vec_id``; ``rank`` starts at 1 for each
    anchor and positive. The result is exact. A positive with a negative score has an empty band and yields no rows.

    A row is dropped if its ID, label or vector is null, a component is null or non-finite, or its scaled norm reaches
    2**31, beyond which scores could overflow. Only vectors of equal dimension are compared. Rows are deduplicated by
    ``vec_id``, keeping the maximum ``(label, vector)``; the result is an anchor if any duplicate is. Other columns are
    ignored, and empty input returns no rows.
    """
    encoded_df, metrics = compact_with_metrics(
        _encode_embeddings(embeddings, is_anchor, config), anchors=count_if("is_anchor")
    )
    anchor_blocks = max(1, math.ceil((metrics["anchors"] or 0) / config.block_anchors))
    min_row_blocks = math.ceil(
        encoded_df.sparkSession.sparkContext.defaultParallelism / anchor_blocks
    )
    grid = _TileGrid(
        encoded_df,
        anchor_blocks,
        max(math.ceil(metrics["count"] / config.block_rows), min_row_blocks),
        config,
    )
    anchors = encoded_df.where("is_anchor").select("id", "label", "vector")

    unbounded_bands = array(_band(lit(-_LARGEST_SCORE), lit(_LARGEST_SCORE)))
    positives = checkpointed(
        grid.best(
            anchors.withColumn("bands", unbounded_bands),
            config.positives,
            same_label=True,
        )
    )
    one_percent = col("score").cast("decimal(19, 0)") / 100
    band = _band(
        ceil(one_percent * config.lowest_percent),
        floor(one_percent * config.highest_percent),
    )
    bands = positives.groupBy(col("anchor_id").alias("id")).agg(
        sort_array(collect_list(struct("rank", band.alias("band"))))["band"].alias(
            "bands"
        )
    )
    negatives = grid.best(anchors.join(bands, "id"), config.negatives, same_label=False)
    positives = positives.selectExpr(
        "anchor_id", "rank - 1 AS band", "id AS positive_id", "score AS positive_score"
    )
    return negatives.join(positives, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _encode_embeddings(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig
) -> DataFrame:
    """Return the quantized vector and bit codes of each valid ID. Null or non-finite values fail the norm check."""
    scaled = transform("embedding", lambda x: x.cast("double") * config.scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2)
    row = struct("label", transform(scaled, lambda x: floor(x)).alias("vector"))
    deduplicated_df = (
        embeddings.where(
            col("vec_id").isNotNull()
            & col("label").isNotNull()
            & (squared_norm < _LARGEST_SCORE)
        )
        .select(
            col("vec_id").cast("long").alias("id"),
            row.alias("row"),
            is_anchor.alias("is_anchor"),
        )
        .groupBy("id")
        .agg(F.max("row").alias("row"), bool_or("is_anchor").alias("is_anchor"))
        .select(
            "id",
            col("row.label").cast("string").alias("label"),
            "row.vector",
            "is_anchor",
        )
    )
    kernel = partial(_encode, layers=config.layers)
    schema = "code binary, alignments array<double>, residual double"
    return with_arrow_columns(
        deduplicated_df, kernel, schema, col("vector"), slice_size=_VALUES_AT_ONCE
    )


def _band(low: Column, high: Column) -> Column:
    low, high = (
        greatest(least(bound, lit(_LARGEST_SCORE)), lit(-_LARGEST_SCORE))
        for bound in (low, high)
    )
    return struct(low.cast("long").alias("low"), high.cast("long").alias("high"))


@dataclass(frozen=True, eq=False)
class _TileGrid:
    """A block partitioning of encoded rows that assigns every anchor-row pair to exactly one tile."""

    rows: DataFrame
    anchor_blocks: int
    row_blocks: int
    mining: MiningConfig

    def best(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return ``(anchor_id, band, id, score, rank)`` for the top ``count`` rows in each of the anchors' ``bands``."""
        num_tiles = self.anchor_blocks * self.row_blocks
        row_blocks = self.row_blocks
        id_hash = xxhash64("id")
        first_tile = pmod(id_hash, self.anchor_blocks) * row_blocks
        anchors = anchors.withColumn(
            "tile", explode(sequence(first_tile, first_tile + row_blocks - 1))
        )
        row_tiles = sequence(
            pmod(id_hash, row_blocks), lit(num_tiles - 1), lit(row_blocks)
        )
        rows = self.rows.drop("is_anchor").withColumn("tile", explode(row_tiles))
        # Sorting by label lets a same-label search skip whole slices. In a cross-label search it would only delay
        # the high-scoring results that tighten the pruning threshold.
        sort_keys = (
            "tile",
            "dimension",
            col("bands").isNull(),
            "label" if same_label else id_hash,
        )
        search = partial(
            _search_tiles, count=count, same_label=same_label, layers=self.mining.layers
        )
        candidates_df = (
            anchors.unionByName(rows, allowMissingColumns=True)
            .withColumn("dimension", size("vector"))
            .repartitionById(num_tiles, col("tile").cast("int"))
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(search, ", ".join(f"{name} long" for name in _FOUND))
        )
        rank = row_number().over(
            Window.partitionBy("anchor_id", "band").orderBy(desc("score"), "id")
        )
        return candidates_df.withColumn("rank", rank).where(col("rank") <= count)


def _encode(vectors: pa.Array, layers: int) -> tuple:
    dimensions = vectors.value_lengths().to_numpy()
    encoded = [None] * len(vectors)
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        for idx, words, *stats in zip(
            indices,
            *BitCoder(dimension, layers).encode(_to_matrix(vectors.take(indices))),
        ):
            encoded[idx] = words.tobytes(), *stats
    return tuple(zip(*encoded))


def _search_tiles(
    batches: Iterator[pa.RecordBatch], count: int, same_label: bool, layers: int
) -> Iterator[pa.RecordBatch]:
    """Run a top-k search per tile and dimension. Anchors must precede candidate rows within each group."""
    for (_, dimension), runs in groupby(
        split_batches_by_key(batches, ["tile", "dimension"]), lambda run: run[0]
    ):
        coder, collectors = BitCoder(dimension, layers), []
        for _, batch in runs:
            num_anchors = len(batch) - batch["bands"].null_count
            anchor_chunks = _parts(batch[:num_anchors], _ANCHORS_AT_ONCE)
            collectors += [
                _TopKCandidates(anchors, coder, count, same_label)
                for anchors in anchor_chunks
            ]
            for chunk in _parts(batch[num_anchors:], _ROWS_AT_ONCE):
                rows = _Vectors(chunk)
                codes = _extract_codes(chunk, layers)
                for collector in collectors:
                    collector.offer(rows, codes)
        yield from (collector.results() for collector in collectors)


def _parts(batch: pa.RecordBatch, max_rows: int) -> Iterator[pa.RecordBatch]:
    for span in iter_slices(batch["vector"], _VALUES_AT_ONCE):
        yield from (
            batch[start : min(start + max_rows, span.stop)]
            for start in range(span.start, span.stop, max_rows)
        )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _extract_codes(rows: pa.RecordBatch, layers: int) -> Codes:
    words = (
        get_byte_buffer(rows["code"])[0].view(np.uint64).reshape(len(rows), layers, -1)
    )
    return Codes(words, _to_matrix(rows["alignments"]), rows["residual"].to_numpy())


class _Vectors:
    """A batch of vectors of equal dimension. ``labels`` are dictionary-encoded as indices into ``names``."""

    def __init__(self, rows: pa.RecordBatch):
        encoded = rows["label"].dictionary_encode()
        self.ids = rows["id"].to_numpy()
        self.values = _to_matrix(rows["vector"])
        self.labels = encoded.indices.to_numpy()
        self.names = encoded.dictionary.to_pylist()
        self._positions = {name: position for position, name in enumerate(self.names)}

    def labelled_like(self, other: "_Vectors") -> np.ndarray:
        label_mapping = np.array(
            [other._positions.get(name, -1) for name in self.names]
        )
        return label_mapping[self.labels, None] == other.labels


class _TopKCandidates:
    """Tracks the top k rows per band for a batch of anchors. A full band's lowest score becomes its lower bound."""

    def __init__(
        self, anchors: pa.RecordBatch, coder: BitCoder, count: int, same_label: bool
    ):
        self._anchors = _Vectors(anchors)
        self._coder = coder
        self._count = count
        self._same_label = same_label
        self._probes = coder.probe(self._anchors.values)
        bands, self._offsets = flatten_lists(anchors["bands"])
        self._floors, self._ceilings = (
            np.array(bands.field(bound)) for bound in ("low", "high")
        )
        self._best = np.zeros((3, 0), np.int64)

    def offer(self, rows: _Vectors, codes: Codes) -> None:
        eligible = (self._anchors.labelled_like(rows) == self._same_label) & (
            self._anchors.ids[:, None] != rows.ids
        )
        if not eligible.any():
            return
        lower_bounds, upper_bounds = self._coder.bounds(self._probes, codes)
        floors = np.minimum.reduceat(self._floors, self._offsets[:-1])
        ceilings = np.maximum.reduceat(self._ceilings, self._offsets[:-1])
        anchor_idx, row_idx = np.nonzero(
            eligible
            & (upper_bounds >= floors[:, None])
            & (lower_bounds <= ceilings[:, None])
        )
        scores = _integer_scores(self._anchors.values[anchor_idx], rows.values[row_idx])

        band_counts = np.diff(self._offsets)[anchor_idx]
        band_idx = concat_ranges(self._offsets[anchor_idx], band_counts)
        pair_idx = offsets_to_segment_ids(lengths_to_offsets(band_counts))
        in_band = (self._floors[band_idx] <= scores[pair_idx]) & (
            scores[pair_idx] <= self._ceilings[band_idx]
        )
        self._admit(
            np.stack(
                [
                    band_idx[in_band],
                    rows.ids[row_idx[pair_idx[in_band]]],
                    scores[pair_idx[in_band]],
                ]
            )
        )

    def results(self) -> pa.RecordBatch:
        bands, ids, scores = self._best
        anchor_idx = offsets_to_segment_ids(self._offsets)[bands]
        columns = (
            self._anchors.ids[anchor_idx],
            bands - self._offsets[anchor_idx],
            ids,
            scores,
        )
        return pa.record_batch(list(columns), pa.schema(_FOUND))

    def _admit(self, candidates: np.ndarray) -> None:
        bands, ids, scores = merged = np.hstack([self._best, candidates])
        bands, ids, scores = merged = merged[:, np.lexsort((ids, -scores, bands))]
        ranks = np.arange(len(bands)) - np.searchsorted(bands, bands)
        is_kth = ranks == self._count - 1
        self._best, self._floors[bands[is_kth]] = (
            merged[:, ranks < self._count],
            scores[is_kth],
        )


def _integer_scores(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", one, other)
