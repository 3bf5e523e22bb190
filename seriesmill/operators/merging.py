"""Upsert raw rows and landed payloads into the stored history and catalog. Older rows never overwrite newer ones."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from seriesmill.functions.numbers import decimal_number
from seriesmill.functions.text import or_empty
from seriesmill.operators.payloads import extract_metadata_rows
from seriesmill.schemas import CATALOG_SCHEMA, CATALOG_FIELDS, TABLE_SCHEMAS
from seriesmill.skew.portions import KeyPartitioner

INSERTED = "inserted"
UPDATED = "updated"
CONFIRMED = "confirmed"
KEPT = "kept"

# Row origin, used as a tiebreaker. The higher value wins between otherwise equal rows, making merges idempotent.
_UPDATE, _RAW, _STORED = range(3)


@dataclass(frozen=True)
class TableLayout:
    """Layout of a stored table: the input table's columns plus each row's source ``payload_id``, if any.

    ``keys`` are the merge keys, ``fields`` are the value columns, and ``time`` is the version timestamp column.
    ``ties`` are the remaining columns, which break ties between raw rows with the same timestamp.
    """

    schema: str
    keys: Sequence[str]
    fields: Sequence[str]
    time: str
    ties: Sequence[str] = ()


HISTORY_LAYOUT = TableLayout(
    f"{TABLE_SCHEMAS['raw_observations']}, value double, payload_id bigint",
    keys=("series_id", "date_raw"),
    fields=("value",),
    time="fetched_at",
    ties=("record_id", "value_raw"),
)
CATALOG_LAYOUT = TableLayout(
    f"{CATALOG_SCHEMA}, payload_id bigint",
    keys=("series_id",),
    fields=CATALOG_FIELDS,
    time="updated_at",
)


def clean_history(history: DataFrame) -> DataFrame:
    """Raw observations with a date text that is never null, and their ``value``."""
    return history.withColumns(
        {"date_raw": or_empty("date_raw"), "value": decimal_number(col("value_raw"))}
    )


def observation_updates(judged: DataFrame) -> DataFrame:
    """Explode valid payloads into one row per record, with the history table's columns.

    ``record_id`` is a hash of the payload ID plus the record's position, so later records in a payload win ties.
    """
    return judged.select(
        "series_id", "fetched_at", "payload_id", posexplode("observations")
    ).withColumns(
        {
            "record_id": shiftright(xxhash64("payload_id"), 1) + col("pos"),
            "date_raw": col("col.date"),
            "value": col("col.value"),
            "value_raw": col("col.value").cast("string"),
        }
    )


def catalog_updates(judged: DataFrame) -> DataFrame:
    """Return valid metadata payloads as rows with the catalog table's columns."""
    return extract_metadata_rows(judged).withColumnRenamed("fetched_at", "updated_at")


def plan_merge_partitions(*sources: DataFrame) -> KeyPartitioner:
    """Build a ``series_id`` partitioner for merging the given DataFrames."""
    return KeyPartitioner.of(
        reduce(DataFrame.union, (df.select("series_id") for df in sources)), "series_id"
    )


def merge_latest_records(
    stored: DataFrame,
    raw: DataFrame,
    updates: DataFrame,
    layout: TableLayout,
    partitioner: KeyPartitioner | None = None,
) -> DataFrame:
    """Return the latest row per key in a single shuffle. By default, ``partitioner`` is computed from the inputs.

    On equal timestamps, raw rows take precedence over payload rows, then the higher ``payload_id`` wins. ``action``
    records the effect of the updates: inserted, updated, confirmed or kept. ``changed`` flags rows that differ from
    the stored version.
    """
    non_key_columns = [layout.time, "payload_id", *layout.ties, *layout.fields]
    precedence = (
        layout.time,
        isnull("payload_id").alias("is_raw"),
        "payload_id",
        *layout.ties,
    )
    sources = {
        _STORED: stored,
        _RAW: raw.withColumn("payload_id", lit(None).cast("bigint")),
        _UPDATE: updates,
    }
    candidate_dfs = (
        df.select(
            *layout.keys,
            struct(*precedence, lit(origin).alias("origin"), *layout.fields).alias(
                "offer"
            ),
        )
        for origin, df in sources.items()
    )
    candidate = col("offer")
    existing = col("held")
    latest = col("latest")
    fields_match = struct(*(existing[name] for name in layout.fields)) == struct(
        *(latest[name] for name in layout.fields)
    )
    action = (
        when(latest["origin"] != _UPDATE, KEPT)
        .when(existing.isNull(), INSERTED)
        .when(fields_match, CONFIRMED)
    )
    agg_exprs = F.max(candidate).alias("latest"), F.max(
        when(candidate["origin"] != _UPDATE, candidate)
    ).alias("held")
    partitioner = partitioner or plan_merge_partitions(stored, raw, updates)
    latest_per_key = partitioner.reduce(
        reduce(DataFrame.union, candidate_dfs),
        lambda df: df.groupBy(*layout.keys).agg(*agg_exprs),
    )
    return latest_per_key.select(
        *layout.keys,
        *(latest[name].alias(name) for name in non_key_columns),
        action.otherwise(UPDATED).alias("action"),
        (latest["origin"] != _STORED).alias("changed"),
    )
