"""Fetch jobs that build one document per requested series and record the reason for each failed request."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, first, lit, struct, when

from seriesmill import status
from seriesmill.limits import FETCH_LIMIT, NEWEST_FIRST, check_selection
from seriesmill.operators.documents import attach_metadata, nest_observations
from seriesmill.operators.observations import current_rows, top_observations
from seriesmill.operators.payloads import (
    judge_payloads,
    sound_payloads,
    top_records,
    mask_credentials,
)
from seriesmill.operators.requests import (
    request_outcomes,
    get_requested_series,
    select_series,
    validate_requests,
)
from seriesmill.schemas import DOCUMENT_COLUMNS, METADATA, OBSERVATIONS
from seriesmill.skew.dividing import ensure_scan_parallelism
from seriesmill.skew.joins import estimate_broadcast_bytes
from seriesmill.sources.replies import ResponseSource
from seriesmill.sources.stored import StoredSource
from seriesmill.storage.files import JSON, write_records
from seriesmill.storage.scratch import checkpointed, checkpoint_with_metrics

Source = ResponseSource | StoredSource

REQUEST_STAGE = "request"

_OUTCOME_COLUMNS = ("status", "ref_code", "stage", "payload_id", "detail")


class FetchOutput(NamedTuple):
    """The DataFrames written by a fetch job."""

    documents: DataFrame
    failures: DataFrame


def fetch_series(
    requests: DataFrame,
    source: Source,
    folder: str,
    limit: int = FETCH_LIMIT,
    sort_order: str = NEWEST_FIRST,
) -> FetchOutput:
    """Fetch every requested series once and publish it as a nested JSON document.

    Writes ``documents``, ``failures`` (one row per request that produced no document), and any raw ``replies``.
    """
    results = fetch_results(
        get_requested_series(requests), source, f"{folder}/replies", limit, sort_order
    )
    # Documents and failures both need the responses, and checkpointing is far cheaper than parsing them twice.
    # A stored series' outcome depends only on the catalog, so its document is written without a checkpoint.
    if not isinstance(source, StoredSource):
        results = checkpointed(results)
    documents = write_records(
        results.where(status.is_ok()).select(*DOCUMENT_COLUMNS),
        f"{folder}/documents",
        JSON,
    )
    failures = write_records(
        _build_outcomes(requests, results).where(~status.is_ok()), f"{folder}/failures"
    )
    return FetchOutput(documents, failures)


def write_request_outcomes(
    requests: DataFrame, source: Source, folder: str
) -> DataFrame:
    """Write ``outcomes``: one status per request, with the first ``stage`` that failed and a readable ``detail``."""
    results = fetch_results(get_requested_series(requests), source, f"{folder}/replies")
    return write_records(_build_outcomes(requests, results), f"{folder}/outcomes")


def fetch_results(
    requested_series: DataFrame,
    source: Source,
    folder: str,
    limit: int = FETCH_LIMIT,
    sort_order: str = NEWEST_FIRST,
) -> DataFrame:
    """Return each requested series' outcome and, on success, its document. A stored source omits unknown series.

    Raw responses are written to ``folder`` before they are read, so no call is made twice.
    """
    check_selection(limit, sort_order)
    if isinstance(source, StoredSource):
        documents = _build_stored_documents(
            requested_series, source, limit, sort_order
        ).withColumn("verdict", _success_outcome())
    else:
        documents = _fetch_documents(
            requested_series, source, folder, limit, sort_order
        )
    return documents.select(*DOCUMENT_COLUMNS, "verdict.*")


def scan_series_metadata(
    requested_series: DataFrame, source: ResponseSource, folder: str
) -> DataFrame:
    """Fetch metadata once per requested series and write the raw responses to ``folder/metadata``."""
    return _write_raw_responses(
        source.ask(requested_series, METADATA), f"{folder}/{METADATA}"
    )


def scan_observations(
    metadata: DataFrame,
    source: ResponseSource,
    folder: str,
    limit: int = FETCH_LIMIT,
    sort_order: str = NEWEST_FIRST,
) -> DataFrame:
    """Ask for the observations of the series whose metadata reply is sound, landing ``folder/observations``."""
    check_selection(limit, sort_order)
    return _fetch_observations(
        sound_payloads(metadata), source, folder, limit, sort_order
    )


def _fetch_observations(
    valid_metadata: DataFrame,
    source: ResponseSource,
    folder: str,
    limit: int,
    sort_order: str,
) -> DataFrame:
    requested_series = valid_metadata.select("series_id", "account_id")
    return _write_raw_responses(
        source.ask(requested_series, OBSERVATIONS, limit=limit, sort_order=sort_order),
        f"{folder}/{OBSERVATIONS}",
    )


def _build_stored_documents(
    requested_series: DataFrame, source: StoredSource, limit: int, sort_order: str
) -> DataFrame:
    matched_series = checkpointed(
        source.catalog.join(requested_series, "series_id", "left_semi")
    )
    latest_rows = current_rows(select_series(source.history, matched_series)).select(
        "series_id", "date", "value"
    )
    return attach_metadata(
        matched_series,
        nest_observations(top_observations(latest_rows, limit, sort_order)),
    )


def _fetch_documents(
    requested_series: DataFrame,
    source: ResponseSource,
    folder: str,
    limit: int,
    sort_order: str,
) -> DataFrame:
    def parse_responses(responses: DataFrame) -> DataFrame:
        columns = {
            "stage": col("kind"),
            "observations": top_records(col("observations"), limit, sort_order),
        }
        decoded = judge_payloads(responses).withColumns(columns)
        return decoded.select(
            "series_id", "account_id", "series_info", "observations", *_OUTCOME_COLUMNS
        )

    metadata = checkpointed(
        parse_responses(scan_series_metadata(requested_series, source, folder))
    )
    observations = _fetch_observations(
        metadata.where(status.is_ok()), source, folder, limit, sort_order
    )
    parsed_responses = metadata.unionByName(
        parse_responses(ensure_scan_parallelism(observations, "series_id"))
    )
    # Each series has at most two responses and at most one failure, because no calls are made after a failure.
    failure = when(~status.is_ok(), struct(*_OUTCOME_COLUMNS))
    return (
        parsed_responses.groupBy("series_id")
        .agg(
            first("series_info", ignorenulls=True).alias("series_info"),
            first("observations", ignorenulls=True).alias("observations"),
            coalesce(first(failure, ignorenulls=True), _success_outcome()).alias(
                "verdict"
            ),
        )
        .withColumn("observation_count", array_size("observations").cast("bigint"))
    )


def _success_outcome() -> Column:
    values = {"status": status.OK, "ref_code": status.RESPONSE_CODES[status.OK]}
    types = {"ref_code": "int", "payload_id": "bigint"}
    return struct(
        *(
            lit(values.get(name)).cast(types.get(name, "string")).alias(name)
            for name in _OUTCOME_COLUMNS
        )
    )


def _build_outcomes(requests: DataFrame, results: DataFrame) -> DataFrame:
    series_outcomes = results.select("series_id", *_OUTCOME_COLUMNS)
    series_outcomes, metrics = checkpoint_with_metrics(
        series_outcomes, table_bytes=estimate_broadcast_bytes(series_outcomes.columns)
    )
    validated = validate_requests(requests.select("request_id", "series_id"))
    stage = (
        when(col("status") == status.INVALID_REQUEST, REQUEST_STAGE)
        .when(col("status") == status.NOT_FOUND, METADATA)
        .otherwise(col("stage"))
    )
    outcomes = request_outcomes(validated, series_outcomes, **metrics).withColumn(
        "stage", stage
    )
    return outcomes.select("request_id", "requested_id", "series_id", *_OUTCOME_COLUMNS)


def _write_raw_responses(responses: DataFrame, folder: str) -> DataFrame:
    call_status = when(status.http_succeeded(), status.OK).otherwise(
        status.SOURCE_ERROR
    )
    return write_records(mask_credentials(responses), folder).withColumn(
        "status", call_status
    )
