"""Resumable bulk fetch that avoids spending API quota on calls that already succeeded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from seriesmill.limits import FETCH_LIMIT, NEWEST_FIRST, check_selection
from seriesmill.operators.payloads import sound_payloads, mask_credentials
from seriesmill.operators.requests import get_requested_series
from seriesmill.schemas import METADATA, OBSERVATIONS, PAYLOAD_SCHEMA
from seriesmill.skew.dividing import split_into_batches, ensure_scan_parallelism
from seriesmill.sources.replies import ResponseSource
from seriesmill.storage.scratch import checkpointed
from seriesmill.storage.tables import AppendTable

_PAYLOAD_ID_COLUMNS = {
    METADATA: "metadata_payload_id",
    OBSERVATIONS: "observations_payload_id",
}


def read_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read all responses landed in ``folder`` using the ``source_payloads`` schema."""
    return AppendTable(spark, folder, PAYLOAD_SCHEMA).read()


def land_responses(responses: DataFrame, folder: str) -> DataFrame:
    """Append new, deduplicated payloads to ``folder`` and return them. Calls without a payload are skipped."""
    table = AppendTable(responses.sparkSession, folder, PAYLOAD_SCHEMA)
    payloads = responses.where(col("payload_id").isNotNull()).dropDuplicates(
        ["payload_id"]
    )
    return table.commit(
        mask_credentials(payloads).join(table.read(), "payload_id", "left_anti")
    )


def resume_fetch(
    requests: DataFrame,
    source: ResponseSource,
    folder: str,
    limit: int = FETCH_LIMIT,
    sort_order: str = NEWEST_FIRST,
    instalments: int = 1,
) -> DataFrame:
    """Make only the calls that have no valid response in ``folder`` yet, and land their responses there.

    Run on an empty folder to start a fetch, and rerun to resume after an interruption. Each kind of call is committed
    in ``instalments`` batches. Returns one row per requested series with the ``calls`` made in this run, the stored
    payload IDs, and whether the series is ``complete``.
    """
    check_selection(limit, sort_order)
    landed = ensure_scan_parallelism(
        read_landed_responses(requests.sparkSession, folder), "payload_id"
    )
    progress = checkpointed(
        get_requested_series(requests).join(
            _get_latest_valid_payload_ids(landed), "series_id", "left"
        )
    )
    progress = progress.withColumn("calls", lit(0))

    has_metadata, has_observations = (
        col(name).isNotNull() for name in _PAYLOAD_ID_COLUMNS.values()
    )
    stages = (
        (METADATA, ~has_metadata, {}),
        (
            OBSERVATIONS,
            has_metadata & ~has_observations,
            {"limit": limit, "sort_order": sort_order},
        ),
    )
    for kind, is_pending, parameters in stages:
        responses = landed.limit(0)
        for batch in split_into_batches(
            progress.where(is_pending).select("series_id", "account_id"),
            "series_id",
            instalments,
        ):
            responses = responses.union(
                land_responses(source.ask(batch, kind, **parameters), folder)
            )
        new_payload_ids = checkpointed(
            sound_payloads(responses).select("series_id", "payload_id")
        )
        updated_columns = {
            "calls": col("calls") + is_pending.cast("int"),
            _PAYLOAD_ID_COLUMNS[kind]: coalesce(
                _PAYLOAD_ID_COLUMNS[kind], "payload_id"
            ),
        }
        progress = (
            progress.join(new_payload_ids, "series_id", "left")
            .withColumns(updated_columns)
            .drop("payload_id")
        )
    return progress.select(
        "series_id",
        "calls",
        *_PAYLOAD_ID_COLUMNS.values(),
        (has_metadata & has_observations).alias("complete")
    )


def _get_latest_valid_payload_ids(landed: DataFrame) -> DataFrame:
    """Return the ID of the latest valid payload of each kind for each series."""
    sort_key = struct("fetched_at", "payload_id")
    latest_ids = (
        F.max(when(col("kind") == kind, sort_key))["payload_id"].alias(name)
        for kind, name in _PAYLOAD_ID_COLUMNS.items()
    )
    return sound_payloads(landed).groupBy("series_id").agg(*latest_ids)
