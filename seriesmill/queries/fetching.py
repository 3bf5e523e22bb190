"""Queries for request validation and series fetching."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seriesmill.functions.dates import utc_timestamp_literal
from seriesmill.operators import requests
from seriesmill.operators.documents import flatten_documents
from seriesmill.plans import fetch, landing, screening
from seriesmill.schemas import CATALOG_FIELDS
from seriesmill.skew.portions import KeyPartitioner
from seriesmill.sources.replies import RecordedSource
from seriesmill.sources.tables import Tables
from seriesmill.storage.scratch import new_scratch_path

DOCUMENT_ROW = (
    "series_id",
    "pos",
    *CATALOG_FIELDS,
    "observation_count",
    "date",
    "value",
)
REPLY_ROW = ("series_id", "status", "payload_id", "http_status", "body", "error_text")


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase each request's series ID, flagging blank and changed IDs."""
    normalized = requests.normalize_requests(
        Tables(spark, data_dir).requests().select("request_id", "series_id")
    )
    return normalized.select("request_id", "series_id", "is_blank", "changed")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's series ID, quarantining invalid requests with a reason."""
    written = screening.screen_requests(
        Tables(spark, data_dir).requests(), new_scratch_path(spark, "requests")
    )
    return written.select("request_id", "series_id", "status", "reason")


def find_unknown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested IDs missing from the catalog, with their request counts and times."""
    tables = Tables(spark, data_dir)
    return requests.find_unknown_series(tables.requests(), tables.catalog())


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated stored records for the requested series."""
    tables = Tables(spark, data_dir)
    history = tables.history()
    selected = requests.select_series(
        history, requests.get_requested_series(tables.requests())
    )
    records = selected.select(
        "record_id", "series_id", "date_raw", "value_raw", "fetched_at"
    )
    return KeyPartitioner.of(history, "record_id").reduce(
        records, lambda df: df.distinct()
    )


def scan_series_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw metadata response from the recorded source for each requested series."""
    tables = Tables(spark, data_dir)
    requested_series = requests.get_requested_series(tables.requests())
    responses = fetch.scan_series_metadata(
        requested_series, tables.recorded_source(), new_scratch_path(spark, "replies")
    )
    return responses.select(*REPLY_ROW)


def scan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw observations reply for every requested series with sound metadata, landed from the recorded source."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "replies")
    source = tables.recorded_source()
    metadata = fetch.scan_series_metadata(
        requests.get_requested_series(tables.requests()), source, folder
    )
    return fetch.scan_observations(metadata, source, folder).select(*REPLY_ROW)


def fetch_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the requested series' documents from the recorded source, flattened to one row per observation."""
    tables = Tables(spark, data_dir)
    fetched = fetch.fetch_series(
        tables.requests(), tables.recorded_source(), new_scratch_path(spark, "fetch")
    )
    return flatten_documents(fetched.documents).select(*DOCUMENT_ROW)


def fetch_stored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the requested series' documents from the stored history, flattened to one row per observation."""
    tables = Tables(spark, data_dir)
    fetched = fetch.fetch_series(
        tables.requests(), tables.stored_source(), new_scratch_path(spark, "fetch")
    )
    return flatten_documents(fetched.documents).select(*DOCUMENT_ROW)


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status and response code against the recorded source, set by the first failing stage."""
    tables = Tables(spark, data_dir)
    outcomes = fetch.write_request_outcomes(
        tables.requests(), tables.recorded_source(), new_scratch_path(spark, "fetch")
    )
    return outcomes.select(
        "request_id", "series_id", "status", "ref_code", "stage", "payload_id"
    )


def resume_fetch(
    spark: SparkSession, data_dir: str, stopped_at: datetime = datetime(2025, 6, 8)
) -> DataFrame:
    """Resume a fetch from ``stopped_at``, treating earlier payloads as landed and replaying the rest for new calls."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "landed")
    payloads = tables.payloads()
    is_landed = col("fetched_at") < utc_timestamp_literal(stopped_at)
    landing.land_responses(payloads.where(is_landed), folder)
    return landing.resume_fetch(
        tables.requests(), RecordedSource(payloads.where(~is_landed)), folder
    )
