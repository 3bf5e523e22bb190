"""Utilities for running vectorised code in Spark tasks, on slices small enough to bound worker memory."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from seriesmill.skew.joins import MAX_BROADCAST_BYTES

SLICE_SIZE = 1 << 20


def with_arrow_columns(
    rows: DataFrame,
    kernel: Callable[..., Sequence],
    fields: str,
    *inputs: Column,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add or replace the columns in the DDL string ``fields`` using an Arrow UDF. Only ``inputs`` leave the JVM.

    ``kernel`` takes one Arrow array per input and returns one array per field. Each call receives about ``slice_size``
    bytes or elements of the first input.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(batches):
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0], slice_size):
                results = kernel(*(column[row_slice] for column in columns))
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    result_col = get_unique_column_name(rows, "result")
    # Mark the UDF as nondeterministic so the optimizer doesn't re-evaluate it for every filter on its result.
    kernel_udf = arrow_udf(apply_kernel, schema).asNondeterministic()
    result_df = rows.withColumn(result_col, kernel_udf(struct(*inputs)))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def iter_with_memory_release(batches: Iterable) -> Iterator:
    """Yield a task's batches, releasing freed memory to the OS before the first and after the last.

    Workers are reused, and both the Arrow and libc allocators retain freed memory. Without this, a worker would hold
    the sum of both allocators' peak usage for the lifetime of the application.
    """
    _release_freed_memory()
    yield from batches
    _release_freed_memory()


def _release_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def valid_text(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def get_unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def join_to_wide_rows(
    rows: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column], lookup_bytes: int
) -> DataFrame:
    """Left-join a narrow ``lookup_df`` to wide ``rows``. ``keys`` maps each join key to an expression on ``rows``.

    Uses a broadcast join if the measured ``lookup_bytes`` is within the broadcast limit, which avoids shuffling the
    wide rows. Otherwise uses a shuffle hash join that streams them, so they are shuffled once and never sorted.
    """
    key_aliases = {key: get_unique_column_name(rows, key) for key in keys}
    keyed_df = rows.withColumns({key_aliases[key]: expr for key, expr in keys.items()})
    keyed_df = keyed_df.drop(
        *(column for column in lookup_df.columns if column not in keys)
    )
    strategy = "broadcast" if lookup_bytes <= MAX_BROADCAST_BYTES else "shuffle_hash"
    joined_df = keyed_df.join(
        lookup_df.withColumnsRenamed(key_aliases).hint(strategy),
        list(key_aliases.values()),
        "left",
    )
    return joined_df.drop(*key_aliases.values())


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes or elements over a string or list array, without splitting any value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, size + (ends[start - 1] if start else 0), side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans batches, yielding ``(batch, group_offsets)``.

    The caller is responsible for bounding the group size.
    """
    pending_group = None
    for batch in batches:
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        offsets = _find_group_starts(rows, keys)
        pending_group = rows.slice(offsets[-1])
        if len(offsets) > 1:
            yield rows.slice(0, offsets[-1]), offsets
    if pending_group is not None and pending_group.num_rows:
        yield pending_group, np.array([0, pending_group.num_rows])


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever ``keys`` change, yielding ``(key_values, sub_batch)``. Groups may be of any size."""
    for batch in filter(len, batches):
        for start, stop in pairwise([*_find_group_starts(batch, keys), len(batch)]):
            yield tuple(batch[key][start].as_py() for key in keys), batch[start:stop]


def _find_group_starts(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.zeros(max(0, rows.num_rows - 1), bool)
    for key in keys:
        previous, current = rows[key][:-1], rows[key][1:]
        differs = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        key_changed |= differs.to_numpy(zero_copy_only=False)
    return np.append(0, np.flatnonzero(key_changed) + 1)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size model with its code. It is deserialized once per Python worker, not once per task."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
