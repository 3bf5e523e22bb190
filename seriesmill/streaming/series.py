"""Serving and maintaining series as requests, payloads and observations arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from seriesmill import status
from seriesmill.limits import FETCH_LIMIT
from seriesmill.operators.observations import current_rows, top_observations
from seriesmill.operators.payloads import (
    judge_payloads,
    prepare_for_quarantine,
    top_records,
)
from seriesmill.operators.requests import request_outcomes, validate_requests
from seriesmill.plans.refresh import quarantine_table
from seriesmill.schemas import DOCUMENT_SCHEMA, METADATA, OBSERVATIONS
from seriesmill.skew.joins import narrowed
from seriesmill.sources.stored import StoredSource
from seriesmill.storage.scratch import checkpointed
from seriesmill.storage.tables import AppendTable, KeyedTable
from seriesmill.streaming.latest_rows import stream_latest_rows
from seriesmill.streaming.runner import (
    RunningJob,
    StreamOptions,
    deduplicate_stream,
    start,
)

_ANSWER_SCHEMA = (
    "request_id bigint, series_id string, status string, ref_code int, title string, observation_count bigint, "
    "latest_date string, latest_value double"
)
_PROGRESS_SCHEMA = (
    "series_id string, metadata_payload_id bigint, observations_payload_id bigint, title string, "
    "observation_count bigint, complete boolean, rejected bigint"
)
_LATEST_SCHEMA = "series_id string, pos int, date string, value double, record_id bigint, fetched_at timestamp_ntz"


def answer_requests(
    requests: DataFrame,
    source: StoredSource,
    options: StreamOptions,
    limit: int = FETCH_LIMIT,
) -> RunningJob:
    """Write one response per request to the ``answers`` table, using a snapshot of the series taken at job start."""
    table = AppendTable(
        requests.sparkSession, f"{options.folder}/answers", _ANSWER_SCHEMA
    )
    observation_stats_df = (
        top_observations(
            current_rows(source.history).select("series_id", "date", "value"), limit
        )
        .groupBy("series_id")
        .agg(
            count("*").alias("observation_count"),
            F.max("date").alias("latest_date"),
            max_by("value", "date").alias("latest_value"),
        )
    )
    series_df = source.catalog.select("series_id", "title").join(
        observation_stats_df, "series_id", "left"
    )
    ok_columns = {
        "status": lit(status.OK),
        "ref_code": lit(status.RESPONSE_CODES[status.OK]),
        "detail": lit(None),
    }
    results_df = checkpointed(series_df.fillna(0, ["observation_count"])).withColumns(
        ok_columns
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = checkpointed(validate_requests(batch_df))
        table.commit(
            request_outcomes(
                validated_df, narrowed(results_df, validated_df.select("series_id"))
            ),
            batch_id,
        )

    deduplicated_df = deduplicate_stream(
        requests.select("request_id", "series_id"), ["request_id"], options
    )
    return RunningJob(start(deduplicated_df, write_batch, options), table.read)


def documents_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that :func:`ingest_payloads` maintains in ``folder``, with one document per complete series."""
    return KeyedTable(spark, f"{folder}/documents", DOCUMENT_SCHEMA, ["series_id"])


def ingest_payloads(
    payloads: DataFrame, options: StreamOptions, limit: int = FETCH_LIMIT
) -> RunningJob:
    """Maintain one document per series from its latest valid payloads, regardless of arrival order.

    Writes the ``documents``, ``quarantine`` and ``progress`` tables. The job's result is ``progress``, which lists the
    current payload IDs and rejection count for each series. The latest payloads are kept as the state of an aggregation
    by series. Each rejected payload also forms its own group in that aggregation, so each body is parsed only once.
    """
    spark = payloads.sparkSession
    folder = options.folder
    progress = KeyedTable(spark, f"{folder}/progress", _PROGRESS_SCHEMA, ["series_id"])
    documents = documents_table(spark, folder)
    quarantine = quarantine_table(spark, folder)
    metadata = col(METADATA)
    observations = col(OBSERVATIONS)
    rejection = col("rejection")
    series_columns = {
        "metadata_payload_id": metadata["payload_id"],
        "observations_payload_id": observations["payload_id"],
        "series_info": metadata["content"],
        "title": metadata["content"]["title"],
        "observations": observations["content"],
        "observation_count": array_size(observations["content"]),
        "complete": metadata.isNotNull() & observations.isNotNull(),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpointed(batch_df)
        series_df = batch_df.where(rejection.isNull()).withColumns(series_columns)
        quarantine.commit(
            batch_df.where(rejection.isNotNull()).select("rejection.*"), batch_id
        )
        documents.commit(series_df.where("complete"), batch_id)
        progress.commit(series_df, batch_id)

    validated_df = prepare_for_quarantine(
        judge_payloads(deduplicate_stream(payloads, ["payload_id"], options))
    )
    latest_aggs = (
        F.max(name).alias(name) for name in (METADATA, OBSERVATIONS, "rejection")
    )
    series_state = _payloads_to_state_rows(
        validated_df, quarantine.schema.names, limit
    ).groupBy("series_id", "rejected_id")
    series_state = series_state.agg(
        *latest_aggs, count_if("is_rejected").alias("rejected")
    )
    return RunningJob(
        start(series_state, write_batch, options, "update"), progress.read
    )


def track_latest_observations(
    history: DataFrame, options: StreamOptions, limit: int = FETCH_LIMIT
) -> RunningJob:
    """Upsert the latest ``limit`` current rows into the ``latest`` table for each series that a batch changes."""
    table = KeyedTable(
        history.sparkSession, f"{options.folder}/latest", _LATEST_SCHEMA, ["series_id"]
    )
    return RunningJob(
        start(stream_latest_rows(history, limit), table.commit, options, "update"),
        table.read,
    )


def _payloads_to_state_rows(
    validated_df: DataFrame, quarantine_columns: list[str], limit: int
) -> DataFrame:
    """Map each payload to a candidate state row for its series, plus a row keyed by payload ID if it was rejected."""

    def build_candidate(kind: str, content: Column) -> Column:
        payload = struct("fetched_at", "payload_id", content.alias("content"))
        return when(status.is_ok() & (col("kind") == kind), payload).alias(kind)

    group_keys = array_distinct(
        array(lit(None), when(~status.is_ok(), col("payload_id")))
    )
    return validated_df.withColumn("rejected_id", explode(group_keys)).select(
        *("series_id", "rejected_id"),
        build_candidate(METADATA, col("series_info")),
        build_candidate(OBSERVATIONS, top_records(col("observations"), limit)),
        (~status.is_ok()).alias("is_rejected"),
        when(col("rejected_id").isNotNull(), struct(*quarantine_columns)).alias(
            "rejection"
        ),
    )
