"""Track the latest current rows of each series in Spark's state store."""

import json
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seriesmill.functions.dates import from_epoch_micros, to_epoch_micros
from seriesmill.functions.numbers import decimal_number
from seriesmill.functions.text import or_empty

# Field order defines the sort order: the greatest row for a date is its current version.
_ROW_FIELDS = {
    "date": "string",
    "fetched_at": "bigint",
    "record_id": "bigint",
    "value_raw": "string",
}
_STATE_SCHEMA = ", ".join(
    f"{name} array<{dtype}>" for name, dtype in _ROW_FIELDS.items()
)
_OUTPUT_COLUMNS = pd.Index(["series_id", *_ROW_FIELDS])


def stream_latest_rows(history: DataFrame, limit: int) -> DataFrame:
    """Return an update-mode stream that emits all ``limit`` latest current rows of a series whenever they change.

    Dates are never deleted, so an evicted date cannot re-enter the top ``limit`` and no other state is needed.
    Duplicate and stale rows never overwrite the state. The limit is also applied to each Arrow batch before the
    shuffle, which reduces skew from frequently fetched series.
    """
    observations_df = history.select(
        "series_id",
        or_empty("date_raw").alias("date"),
        to_epoch_micros(col("fetched_at")).alias("fetched_at"),
        "record_id",
        "value_raw",
    )
    series_schema = f"series_id string, {_STATE_SCHEMA}"
    # Spark converts each group to pandas column by column, so one JSON string is several times cheaper than four arrays.
    state_df = (
        observations_df.mapInArrow(
            lambda batches: (_preaggregate_batch(batch, limit) for batch in batches),
            series_schema,
        )
        .select("series_id", to_json(struct(*_ROW_FIELDS)).alias("offer"))
        .groupBy("series_id")
        .applyInPandasWithState(
            partial(_update_state, limit=limit),
            series_schema,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return state_df.select(
        "series_id", posexplode(arrays_zip(*_ROW_FIELDS)).alias("index", "row")
    ).select(
        "series_id",
        (col("index") + 1).alias("pos"),
        "row.date",
        decimal_number(col("row.value_raw")).alias("value"),
        "row.record_id",
        from_epoch_micros(col("row.fetched_at")).alias("fetched_at"),
    )


def _preaggregate_batch(batch: pa.RecordBatch, limit: int) -> pa.RecordBatch:
    """Aggregate an Arrow batch to one row per series, with its latest ``limit`` current rows as list columns."""

    def group_start_mask(column: pa.Array) -> np.ndarray:
        return np.append(True, pc.not_equal(column[1:], column[:-1]))

    rows = batch.sort_by([(name, "descending") for name in batch.schema.names[:-1]])
    rows = rows.filter(
        group_start_mask(rows["series_id"]) | group_start_mask(rows["date"])
    )
    starts = np.flatnonzero(group_start_mask(rows["series_id"]))
    counts = np.diff(starts, append=len(rows))
    top_rows = rows.filter(np.arange(len(rows)) - np.repeat(starts, counts) < limit)
    offsets = pa.array(np.append(0, counts.clip(max=limit).cumsum()), pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, top_rows[name]) for name in _ROW_FIELDS
    }
    return pa.record_batch(
        {"series_id": rows["series_id"].take(starts), **list_columns}
    )


def _update_state(
    key: tuple, offers: Iterator[pd.DataFrame], state: GroupState, limit: int
) -> Iterator[pd.DataFrame]:
    state_rows = previous_rows = list(zip(*state.get)) if state.exists else []
    for pdf in offers:
        rows_by_date = {row[0]: row for row in state_rows}
        for _, candidates_json in pdf.to_numpy():
            for row in zip(*json.loads(candidates_json).values()):
                if row[0] not in rows_by_date or _version_key(row) > _version_key(
                    rows_by_date[row[0]]
                ):
                    rows_by_date[row[0]] = row
        state_rows = [
            rows_by_date[date] for date in sorted(rows_by_date, reverse=True)[:limit]
        ]
    if state_rows != previous_rows:
        columns = tuple(map(list, zip(*state_rows)))
        state.update(columns)
        # Use an object array and a prebuilt column index to avoid type inference and index creation for every series.
        yield pd.DataFrame(
            np.array([(*key, *columns)], dtype=object),
            columns=_OUTPUT_COLUMNS,
            dtype=object,
        )


def _version_key(row: tuple) -> tuple:
    """Return the sort key for rows with the same date. Nulls sort first, as in Spark."""
    _, fetched_at, record_id, _ = row
    return -math.inf if fetched_at is None else fetched_at, (
        -math.inf if record_id is None else record_id
    )
