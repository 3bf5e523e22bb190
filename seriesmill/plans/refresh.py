"""Incrementally refresh the history and catalog tables from raw rows and landed payloads.

A refresh is atomic and idempotent: it writes only changed rows in a single commit, so an interrupted or repeated
run leaves the table unchanged. After the initial load, the input can be limited to newly arrived rows. Only the
stored rows of the affected series are then shuffled, unless there are too many series to broadcast.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seriesmill.operators import merging
from seriesmill.operators.merging import CATALOG_LAYOUT, HISTORY_LAYOUT, TableLayout
from seriesmill.operators.payloads import validate_and_split_payloads
from seriesmill.schemas import METADATA, OBSERVATIONS, PAYLOAD_SCHEMA
from seriesmill.skew.joins import narrowed
from seriesmill.skew.portions import KeyPartitioner
from seriesmill.sources.stored import StoredSource
from seriesmill.storage.scratch import checkpointed
from seriesmill.storage.tables import AppendTable, KeyedTable


class PlannedMerge(NamedTuple):
    """A merge plan with validated payloads and measured input sizes that has not been committed yet."""

    table: KeyedTable
    rows: DataFrame
    unsound: DataFrame
    portions: KeyPartitioner


def history_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The cleaned history, one row per series and date, that :func:`merge_observations` keeps in ``folder``."""
    return KeyedTable(
        spark,
        f"{folder}/history",
        f"{HISTORY_LAYOUT.schema}, action string",
        HISTORY_LAYOUT.keys,
    )


def catalog_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the catalog table maintained by :func:`upsert_catalog` in ``folder``."""
    return KeyedTable(
        spark,
        f"{folder}/catalog",
        f"{CATALOG_LAYOUT.schema}, action string",
        CATALOG_LAYOUT.keys,
    )


def quarantine_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the quarantine table in ``folder``, which stores invalid payloads in full with their failure reasons."""
    return AppendTable(
        spark,
        f"{folder}/quarantine",
        f"{PAYLOAD_SCHEMA}, status string, reason string, detail string",
    )


def refreshed_source(spark: SparkSession, folder: str) -> StoredSource:
    """Load the tables in ``folder`` as a source for fetches, reports and analytics."""
    tables = catalog_table(spark, folder), history_table(spark, folder)
    if any(table.is_new() for table in tables):
        raise ValueError(f"{folder} holds no refreshed catalog and history")
    return StoredSource(
        *(table.read().drop("value", "payload_id", "action") for table in tables)
    )


def refresh_store(
    source: StoredSource,
    payloads: DataFrame,
    folder: str,
    plan: PlannedMerge | None = None,
) -> StoredSource:
    """Bring both tables in ``folder`` up to date, and return them. ``planned`` is for :func:`merge_observations`."""
    upsert_catalog(source.catalog, payloads, folder)
    merge_observations(source.history, payloads, folder, plan)
    return refreshed_source(payloads.sparkSession, folder)


def plan_history_merge(
    history: DataFrame, payloads: DataFrame, folder: str
) -> PlannedMerge:
    """Prepare :func:`merge_observations`. The plan holds until the history table is next written to."""
    table = history_table(history.sparkSession, folder)
    source_rows = merging.clean_history(history)
    return _plan_merge(
        table,
        HISTORY_LAYOUT,
        source_rows,
        merging.observation_updates,
        _exclude_kind(METADATA, payloads),
    )


def merge_observations(
    history: DataFrame,
    payloads: DataFrame,
    folder: str,
    plan: PlannedMerge | None = None,
) -> DataFrame:
    """Upsert the raw ``history`` and the records of the sound observations payloads into the history table.

    Returns the table with what this run's payloads did to each row as ``action``: inserted, updated, confirmed or kept.
    A caller that has run :func:`plan_history_merge` on the same arguments passes its result as ``planned``.
    """
    merged = _execute_merge(
        plan or plan_history_merge(history, payloads, folder), folder
    )
    return merged.select(
        "series_id", col("date_raw").alias("date"), "value", "fetched_at", "action"
    )


def upsert_catalog(catalog: DataFrame, payloads: DataFrame, folder: str) -> DataFrame:
    """Upsert ``catalog`` and each series' latest valid metadata into the catalog table.

    Returns the table with this run's ``action`` for each row.
    """
    table = catalog_table(catalog.sparkSession, folder)
    payloads = _exclude_kind(OBSERVATIONS, payloads)
    return _execute_merge(
        _plan_merge(table, CATALOG_LAYOUT, catalog, merging.catalog_updates, payloads),
        folder,
    ).drop("payload_id")


def _exclude_kind(kind: str, payloads: DataFrame) -> DataFrame:
    """Filter out the ``kind`` handled by the other refresh. Unknown kinds are kept so either can quarantine them."""
    return payloads.where(col("kind") != kind)


def _plan_merge(
    table: KeyedTable,
    layout: TableLayout,
    source_rows: DataFrame,
    extract_updates: Callable[[DataFrame], DataFrame],
    payloads: DataFrame,
) -> PlannedMerge:
    valid_payloads, invalid_payloads = validate_and_split_payloads(payloads)
    existing_rows = table.read()
    updates = extract_updates(valid_payloads)
    if table.is_new():
        partitioner = merging.plan_merge_partitions(existing_rows, source_rows, updates)
    else:
        affected_series = checkpointed(
            source_rows.select("series_id")
            .union(valid_payloads.select("series_id"))
            .distinct()
        )
        # Size partitions from all committed rows, since excluding superseded rows would require a join.
        partitioner = merging.plan_merge_partitions(
            narrowed(table.written_since(0), affected_series), source_rows, updates
        )
        existing_rows = narrowed(existing_rows, affected_series)
    return PlannedMerge(
        table,
        merging.merge_latest_records(
            existing_rows, source_rows, updates, layout, partitioner
        ),
        invalid_payloads,
        partitioner,
    )


def _execute_merge(plan: PlannedMerge, folder: str) -> DataFrame:
    table = plan.table
    quarantine = quarantine_table(table.spark, folder)
    quarantine.commit(plan.unsound.join(quarantine.read(), "payload_id", "left_anti"))

    if table.is_new():
        return table.commit(plan.rows)
    existing_rows = table.read()
    changed_rows = table.commit(plan.rows.where("changed"))
    unchanged_rows = existing_rows.join(changed_rows, table.keys, "left_anti")
    return changed_rows.unionByName(
        unchanged_rows.withColumn("action", lit(merging.KEPT))
    )
