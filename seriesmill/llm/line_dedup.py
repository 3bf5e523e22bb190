"""Remove boilerplate lines that occur in many documents, such as menus, footers and cookie notices.

Only 128-bit line hashes are sorted. They are range-partitioned by hash, document and position, so a line that occurs
in every document is spread over many tasks, and each task streams through its partition. The result is a compressed
bitmap for each document that has lines to remove.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    length,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from seriesmill.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from seriesmill.llm.tasks import (
    join_to_wide_rows,
    iter_slices,
    get_unique_column_name,
    valid_text,
    with_arrow_columns,
)
from seriesmill.storage.scratch import checkpointed, compact_with_metrics

_LINE_KEYS = ["high", "low"]
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_OCCURRENCE_COLUMNS = [*_LINE_KEYS, *_DOCUMENT_KEYS, "position"]
_OCCURRENCE_SCHEMA = ", ".join(f"{name} long" for name in _OCCURRENCE_COLUMNS)
_MAX_DOC_ID = 2**63 - 1
# Size in a join's hash table of one bitmap with its key, and of each bitmap word.
_BITMAP_BYTES, _WORD_BYTES = 88, 32


def dedup_lines(
    documents: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    min_chars: int = 1,
) -> DataFrame:
    """Remove shared lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lower-cased. If a key
    has at least ``min_chars`` code points and occurs in at least ``min_documents`` documents, all its occurrences are
    removed. With ``keep_first``, the first occurrence by ``doc_id`` and position is kept.

    A null or empty text counts as one empty line and is unchanged. Rows with the same ``doc_id`` and text count as one
    document and get the same result; rows that share only the ``doc_id`` are separate documents, ordered by text hash.
    A null ``doc_id`` sorts last. Existing output columns are overwritten, and empty input produces empty output.
    """
    return apply_keep_bitmaps(
        documents, build_keep_bitmaps(documents, min_documents, keep_first, min_chars)
    )


def drop_shared_lines(documents: DataFrame, **options) -> DataFrame:
    """Apply :func:`dedup_lines` without adding columns, and drop documents that become blank.

    Documents with no removed lines are unchanged. For the rest, ``n_chars`` is recomputed if the column exists.
    """
    row_without_text = struct("*").withField("text", lit(""))
    deduped = dedup_lines(
        documents.select("doc_id", "text", row_without_text.alias("row")), **options
    )
    is_unchanged = col("n_dropped") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        )
    return (
        deduped.where(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def build_keep_bitmaps(
    documents: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    min_chars: int = 1,
) -> DataFrame:
    """Return ``(doc_id, text_hash, keep_bitmap)`` for each document that :func:`dedup_lines` removes lines from.

    A set bit marks a line to keep. The bitmap is split into 64-bit words, and only words with at least one cleared
    bit are stored, as ``(word, bits)``.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    texts = documents.select(
        *(key.alias(name) for name, key in _document_key().items()),
        valid_text().alias("text"),
    )
    # Range partitioning needs a separate sampling pass. Checkpoint so that it reads hashes rather than texts.
    occurrences = checkpointed(
        texts.mapInArrow(partial(_hash_lines, min_chars=min_chars), _OCCURRENCE_SCHEMA)
    )
    sorted_occurrences = occurrences.repartitionByRange(
        *_OCCURRENCE_COLUMNS
    ).sortWithinPartitions(*_OCCURRENCE_COLUMNS)
    flag_duplicates = partial(
        _flag_partition_duplicates, min_documents=min_documents, keep_first=keep_first
    )
    flagged = checkpointed(
        sorted_occurrences.mapInArrow(
            flag_duplicates, f"{_OCCURRENCE_SCHEMA}, dropped boolean"
        )
    )
    boundary_duplicates = _find_boundary_duplicates(
        flagged.where(~col("dropped")), min_documents, keep_first
    )
    duplicates = (
        flagged.where("dropped")
        .select(*_DOCUMENT_KEYS, "position")
        .unionByName(boundary_duplicates)
    )
    return (
        duplicates.repartition(*_DOCUMENT_KEYS)
        .groupBy(*_DOCUMENT_KEYS, shiftright("position", 6).alias("word"))
        .agg(
            bitwise_not(bit_or(expr("shiftleft(1L, int(position % 64))"))).alias("bits")
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_list(struct("word", "bits"))).alias("keep_bitmap"))
    )


def apply_keep_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines using the bitmaps from :func:`build_keep_bitmaps`.

    The bitmaps are broadcast if their measured size is small enough. Otherwise the join shuffles the texts once.
    """
    total_bytes = F.sum(_BITMAP_BYTES + _WORD_BYTES * size("keep_bitmap").cast("long"))
    bitmaps, metrics = compact_with_metrics(
        bitmaps, bytes=coalesce(total_bytes, lit(0))
    )
    bitmap_col = get_unique_column_name(documents, "keep_bitmap")
    joined = join_to_wide_rows(
        documents,
        bitmaps.withColumnRenamed("keep_bitmap", bitmap_col),
        _document_key(),
        metrics["bytes"],
    )
    output_schema = "text string, n_lines long, n_dropped long"
    return with_arrow_columns(
        joined, _filter_lines, output_schema, valid_text(), col(bitmap_col)
    ).drop(bitmap_col)


def _document_key() -> dict[str, Column]:
    return {
        "doc_id": coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)),
        "text_hash": xxhash64("text"),
    }


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return flatten_lists(pc.split_pattern(texts.fill_null(""), "\n"))


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            lines, offsets = _split_lines(batch["text"][row_slice])
            keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
            eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
            digests = b"".join(
                map(xxh3_128_digest, keys.cast(pa.large_binary()).to_pylist())
            )
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2)[eligible_idx].T
            row_idx = offsets_to_segment_ids(offsets)[eligible_idx]
            document_keys = [
                batch[name][row_slice].take(row_idx) for name in _DOCUMENT_KEYS
            ]
            yield pa.record_batch(
                [high, low, *document_keys, eligible_idx - offsets[row_idx]],
                _OCCURRENCE_COLUMNS,
            )


def _flag_partition_duplicates(
    batches: Iterator[pa.RecordBatch], min_documents: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's duplicates, flagged as ``dropped``, and the occurrences it can't resolve locally.

    The first and last line keys may continue in adjacent partitions, so their first ``min_documents`` documents are
    left unresolved. The same limit applies to what is buffered between batches.
    """
    buffered_rows = np.zeros((0, len(_OCCURRENCE_COLUMNS)), np.int64)
    first_key = None
    for batch in batches:
        rows = np.vstack(
            [
                buffered_rows,
                np.column_stack([column.to_numpy() for column in batch.columns]),
            ]
        )
        first_key = rows[0, : len(_LINE_KEYS)] if first_key is None else first_key
        rows = rows[_differs_from_previous(rows)]
        is_new_key = _differs_from_previous(rows[:, : len(_LINE_KEYS)])
        key_idx = np.cumsum(is_new_key) - 1
        is_new_document = _differs_from_previous(rows[:, :-1])
        document_rank = np.cumsum(is_new_document)
        exceeds_threshold = (
            document_rank - document_rank[is_new_key][key_idx] >= min_documents
        )
        is_shared = np.bincount(key_idx[is_new_document])[key_idx] >= min_documents
        is_first_key = (rows[:, : len(_LINE_KEYS)] == first_key).all(axis=1)
        is_last_key = key_idx == key_idx[-1]

        drop_mask = exceeds_threshold | (
            is_shared & ~is_first_key & ~is_last_key & ~(is_new_key & keep_first)
        )
        emit_mask = drop_mask | (is_first_key & ~is_last_key)
        buffered_rows = rows[is_last_key & ~drop_mask]
        yield pa.record_batch(
            [*rows[emit_mask].T, drop_mask[emit_mask]],
            [*_OCCURRENCE_COLUMNS, "dropped"],
        )
    yield pa.record_batch(
        [*buffered_rows.T, np.zeros(len(buffered_rows), bool)],
        [*_OCCURRENCE_COLUMNS, "dropped"],
    )


def _differs_from_previous(rows: np.ndarray) -> np.ndarray:
    return np.append(True, (rows[1:] != rows[:-1]).any(axis=1))


def _find_boundary_duplicates(
    unresolved: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Find duplicates at partition boundaries. Each partition has at most two such keys, so they can be broadcast."""
    location = struct(*_DOCUMENT_KEYS, "position")
    shared_lines = (
        unresolved.groupBy(*_LINE_KEYS)
        .agg(
            count_distinct(*_DOCUMENT_KEYS).alias("documents"),
            F.min(location).alias("first"),
        )
        .where(col("documents") >= min_documents)
    )
    duplicates = unresolved.join(broadcast(shared_lines), _LINE_KEYS)
    return (
        duplicates.where(location != col("first")) if keep_first else duplicates
    ).select(*_DOCUMENT_KEYS, "position")


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> tuple:
    lines, offsets = _split_lines(texts)
    words, word_offsets = flatten_lists(bitmaps)
    word_idx, bit_idx = np.nonzero(
        ~words.field("bits").to_numpy()[:, None] >> np.arange(64) & 1
    )
    row_idx = offsets_to_segment_ids(word_offsets)[word_idx]
    keep_mask = np.ones(len(lines), bool)
    keep_mask[
        offsets[row_idx] + 64 * words.field("word").to_numpy()[word_idx] + bit_idx
    ] = False
    n_lines = np.diff(offsets)
    n_dropped = np.bincount(row_idx, minlength=len(texts))
    filtered_lines = to_list_array(
        lines.filter(keep_mask),
        lengths_to_offsets(n_lines - n_dropped),
        texts.is_null(),
    )
    return (
        pc.binary_join(filtered_lines, pa.scalar("\n", lines.type)),
        n_lines,
        n_dropped,
    )
