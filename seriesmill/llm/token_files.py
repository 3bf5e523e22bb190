"""Read and write token IDs as flat binary files for training, with Elias-Fano encoded document boundaries.

A folder contains two files per shard and a Parquet ``manifest`` with one row per shard, in document order.

- ``NAME.bin`` contains only token IDs, as little-endian unsigned integers of ``id_bytes`` bytes, so it can be
  memory-mapped. Its ``crc32`` is stored in the manifest.
- ``NAME.idx`` contains a header and two Elias-Fano sequences: the document offsets, including the final end offset, and
  each ``doc_id`` as a delta from the shard's first.

Each task attempt writes to unique file names, and Spark commits the manifest. Files not listed in the manifest are
orphans from failed or speculative attempts and are never read.
"""

import struct
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, row_number, xxhash64

from seriesmill.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from seriesmill.llm.elias_fano import EliasFano
from seriesmill.llm.shared_files import create_file, open_file, qualify_path
from seriesmill.llm.tasks import share, iter_slices, valid_text
from seriesmill.llm.token_ids import TokenEncoder
from seriesmill.storage.files import read_records, write_records

# Index header: magic bytes, CRC-32 of the body, and byte length of the first sequence.
_HEADER = "<8sII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_MAGIC = b"TOKENEF1"

_SHARD = "name string, id_bytes long, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, crc32 long"
_MANIFEST = f"shard int, start long, {_SHARD}"
_ALL_IDS = (-(2**63), 2**63 - 1)
_SHARD_DOCUMENTS = 1 << 20
_DOCUMENTS_AT_ONCE = 1 << 13
_TOKENS_AT_ONCE = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Write the token IDs of each ``text``, followed by ``end_id``, in ``doc_id`` order and return the manifest.

    IDs match the ``tokenizers`` library with no special tokens added; one that appears in a text is encoded as its own
    ID. A shard is closed after the document that brings it to ``shard_tokens``, or when its task ends. ``folder`` must
    not already contain a manifest and must be on a file system that PyArrow can access from every node.

    Null or empty text produces only ``end_id``, and a document is never split across shards. Rows are not
    deduplicated; ties on ``doc_id`` are ordered by a hash of the text. Rows with a null ``doc_id`` are dropped, other
    columns are ignored, and empty input produces an empty manifest.
    """
    if not 0 <= end_id < 2**31 or shard_tokens < 1:
        raise ValueError(
            "end_id must lie in [0, 2**31) and shard_tokens must be at least 1"
        )
    spark = documents.sparkSession
    encoder = TokenEncoder(tokenizer_path)
    id_bytes = 2 if max(encoder.largest_id, end_id) < 2**16 else 4
    layout = _ShardLayout(qualify_path(spark, folder), end_id, id_bytes, shard_tokens)
    sort_keys = "doc_id", xxhash64("text")
    shards_df = (
        documents.where(col("doc_id").isNotNull())
        .select(col("doc_id").cast("long"), valid_text().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_shards, encoder=share(spark, encoder), layout=layout), _SHARD
        )
        .withColumn("place", monotonically_increasing_id())
    )
    # This single-partition window is cheap because it processes only one small row per shard.
    window = Window.partitionBy("id_bytes").orderBy("place")
    start = F.sum("n_tokens").over(window) - col("n_tokens")
    manifest_df = shards_df.select(
        (row_number().over(window) - 1).alias("shard"), start.alias("start"), "*"
    )
    return write_records(manifest_df.drop("place"), f"{folder}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: tuple[int, int] = _ALL_IDS,
    packed: bool = False,
) -> DataFrame:
    """Read the output of :func:`write_token_files` from ``folder`` as ``(doc_id, start, n_tokens, token_ids)``.

    ``start`` is the total token count of all preceding documents. ``token_ids`` includes the end ID and is an array, or
    a binary value of little-endian unsigned 32-bit integers if ``packed`` is set. ``doc_ids`` is an inclusive
    ``(min, max)`` range; only the matching shards and byte ranges are read. A corrupt index or truncated file raises an
    error. Corrupt token IDs are detected only when a shard is read in full.
    """
    min_doc_id, max_doc_id = doc_ids
    shards_df = read_records(spark, f"{folder}/manifest", _MANIFEST)
    shards_df = shards_df.where(
        (col("last_doc_id") >= min_doc_id) & (col("first_doc_id") <= max_doc_id)
    )
    read_partition = partial(
        _read_shards, folder=qualify_path(spark, folder), doc_ids=doc_ids, packed=packed
    )
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return shards_df.repartitionById(max(1, shards_df.count()), "shard").mapInArrow(
        read_partition, schema
    )


@dataclass(frozen=True)
class _ShardLayout:
    folder: str
    end_id: int
    id_bytes: int
    shard_tokens: int


class _ShardWriter:
    """Streams token IDs to one shard, buffering only document IDs and lengths until it is closed."""

    def __init__(self, layout: _ShardLayout):
        self._layout = layout
        self._name = uuid.uuid4().hex
        self._file = create_file(f"{layout.folder}/{self._name}.bin")
        self._doc_ids = []
        self._lengths = []
        self._n_documents = 0
        self._n_tokens = 0
        self._checksum = 0

    @property
    def is_full(self) -> bool:
        return (
            self._n_tokens >= self._layout.shard_tokens
            or self._n_documents >= _SHARD_DOCUMENTS
        )

    def take(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> int:
        """Write documents until the shard is full and return the number written."""
        n_within_limit = np.searchsorted(
            offsets[:-1] - offsets[0], self._layout.shard_tokens - self._n_tokens
        )
        count = min(int(n_within_limit), _SHARD_DOCUMENTS - self._n_documents)
        payload = ids[offsets[0] : offsets[count]].astype(f"<u{self._layout.id_bytes}")
        self._file.write(payload)
        self._checksum = zlib.crc32(payload, self._checksum)
        self._doc_ids.append(doc_ids[:count].copy())
        self._lengths.append(np.diff(offsets[: count + 1]))
        self._n_documents += count
        self._n_tokens += int(offsets[count] - offsets[0])
        return count

    def close(self) -> pa.RecordBatch:
        """Close the data file, write the index and return the shard's manifest row."""
        self._file.close()
        doc_ids = np.concatenate(self._doc_ids)
        boundaries = EliasFano.of(
            lengths_to_offsets(np.concatenate(self._lengths))
        ).to_bytes()
        body = (
            boundaries + EliasFano.of((doc_ids - doc_ids[0]).view(np.uint64)).to_bytes()
        )
        with create_file(f"{self._layout.folder}/{self._name}.idx") as index_file:
            index_file.write(
                struct.pack(_HEADER, _MAGIC, zlib.crc32(body), len(boundaries)) + body
            )
        stats = (
            doc_ids[0],
            doc_ids[-1],
            self._n_documents,
            self._n_tokens,
            self._checksum,
        )
        row = self._name, self._layout.id_bytes, *stats
        return pa.record_batch(
            [[value] for value in row],
            [field.split()[0] for field in _SHARD.split(", ")],
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, layout: _ShardLayout
) -> Iterator[pa.RecordBatch]:
    writer = None
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], 4 << 20)
    ):
        doc_ids, (ids, offsets) = rows["doc_id"].to_numpy(), encoder.value.encode(
            rows["text"]
        )
        ids = np.insert(ids, offsets[1:], layout.end_id)
        offsets = offsets + np.arange(len(offsets))
        while len(doc_ids):
            writer = writer or _ShardWriter(layout)
            n_written = writer.take(doc_ids, ids, offsets)
            doc_ids = doc_ids[n_written:]
            offsets = offsets[n_written:]
            if writer.is_full:
                yield writer.close()
                writer = None
    if writer:
        yield writer.close()


def _read_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    doc_ids: tuple[int, int],
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        path = f"{folder}/{shard['name']}"
        base_id = shard["first_doc_id"]
        width = shard["id_bytes"]
        boundaries, id_deltas = _read_index(f"{path}.idx")
        doc_range = range(
            bisect_left(id_deltas, doc_ids[0] - base_id),
            bisect_right(id_deltas, doc_ids[1] - base_id),
        )
        checksum = 0
        with open_file(f"{path}.bin") as file:
            if file.size() != boundaries[len(id_deltas)] * width:
                raise ValueError(f"{path}.bin hasn't the size that its index gives")
            for doc_indices, offsets in _iter_read_chunks(boundaries, doc_range):
                ids = np.frombuffer(
                    file.read_at(
                        (offsets[-1] - offsets[0]) * width, offsets[0] * width
                    ),
                    f"<u{width}",
                )
                checksum = zlib.crc32(ids, checksum)
                columns = {
                    "doc_id": id_deltas.select(doc_indices).view(np.int64) + base_id,
                    "start": offsets[:-1] + shard["start"],
                    "n_tokens": np.diff(offsets),
                    "token_ids": _to_arrow_column(ids, offsets - offsets[0], packed),
                }
                yield pa.record_batch(columns)
        if len(doc_range) == len(id_deltas) and checksum != shard["crc32"]:
            raise ValueError(f"{path}.bin hasn't the checksum that the manifest gives")


def _read_index(path: str) -> tuple[EliasFano, EliasFano]:
    with open_file(path) as file:
        data = memoryview(file.read().ljust(_HEADER_BYTES))
    (magic, checksum, size), body = (
        struct.unpack_from(_HEADER, data),
        data[_HEADER_BYTES:],
    )
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError(f"{path} is damaged or no token index")
    return EliasFano.from_bytes(body[:size]), EliasFano.from_bytes(body[size:])


def _iter_read_chunks(
    boundaries: EliasFano, doc_range: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document indices and token offsets for ``doc_range``, in chunks sized for a single read."""
    for start in doc_range[::_DOCUMENTS_AT_ONCE]:
        doc_indices = np.arange(
            start, min(start + _DOCUMENTS_AT_ONCE, doc_range.stop) + 1
        )
        offsets = boundaries.select(doc_indices).view(np.int64)
        while len(doc_indices) > 1:
            count = np.searchsorted(offsets[:-1], offsets[0] + _TOKENS_AT_ONCE)
            yield doc_indices[:count], offsets[: count + 1]
            doc_indices = doc_indices[count:]
            offsets = offsets[count:]


def _to_arrow_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    ids = ids.astype("<i4")
    return (
        to_binary_array(ids, offsets * ids.itemsize).cast(pa.binary())
        if packed
        else to_list_array(ids, offsets)
    )
