"""Schemas for the input tables and published records. All timestamps are UTC."""

METADATA = "metadata"
OBSERVATIONS = "observations"

ATTRIBUTES = ("units", "frequency", "seasonal_adjustment")
INFO_FIELDS = ("id", "title", *ATTRIBUTES)
CATALOG_FIELDS = ("reported_id", "title", *ATTRIBUTES)

SERIES_INFO_TYPE = "struct<id: string, title: string, units: string, frequency: string, seasonal_adjustment: string>"
OBSERVATION_LIST_TYPE = "array<struct<date: string, value: double>>"

DOCUMENT_COLUMNS = ("series_id", "series_info", "observations", "observation_count")
DOCUMENT_SCHEMA = f"series_id string, series_info {SERIES_INFO_TYPE}, observations {OBSERVATION_LIST_TYPE}, observation_count bigint"

PAYLOAD_SCHEMA = (
    "payload_id bigint, series_id string, kind string, account_id bigint, fetched_at timestamp_ntz, "
    "http_status int, body string, error_text string"
)

CATALOG_SCHEMA = (
    "series_id string, reported_id string, title string, units string, frequency string, "
    "seasonal_adjustment string, updated_at timestamp_ntz"
)

TABLE_SCHEMAS = {
    "fetch_requests": "request_id bigint, series_id string, account_id bigint, requested_at timestamp_ntz",
    "source_payloads": PAYLOAD_SCHEMA,
    "series_catalog": CATALOG_SCHEMA,
    "raw_observations": (
        "record_id bigint, series_id string, date_raw string, value_raw string, fetched_at timestamp_ntz"
    ),
    "series_documents": f"document_id bigint, {DOCUMENT_SCHEMA}, saved_at timestamp_ntz",
    "summary_requests": "summary_id bigint, received_at timestamp_ntz, body string",
    "model_calls": (
        "call_id bigint, summary_id bigint, document_id bigint, model_name string, "
        "finished_at timestamp_ntz, reply_text string, error_text string"
    ),
    "api_responses": (
        "response_id bigint, endpoint string, received_at timestamp_ntz, http_status int, body string"
    ),
}
