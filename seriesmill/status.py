"""Request statuses. Failures are reported as rows with one of these statuses, never raised as exceptions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

OK = "ok"
INVALID_REQUEST = "invalid_request"
SOURCE_ERROR = "source_error"
NOT_FOUND = "not_found"
BAD_PAYLOAD = "bad_payload"
MODEL_AUTH_ERROR = "model_auth_error"
MODEL_ERROR = "model_error"

# Outcomes of a request's recorded model calls.
ANSWERED = "answered"
FAILED = "failed"
UNANSWERED = "unanswered"

# HTTP status codes returned by a service in front of these jobs, included in outputs as ``ref_code``.
RESPONSE_CODES = {
    OK: 200,
    INVALID_REQUEST: 422,
    SOURCE_ERROR: 500,
    NOT_FOUND: 404,
    BAD_PAYLOAD: 500,
    MODEL_AUTH_ERROR: 500,
    MODEL_ERROR: 500,
}

TOO_MANY_REQUESTS = 429


def is_ok() -> Column:
    """Return a predicate that is true when ``status`` is ok."""
    return col("status") == OK


def response_code(status: Column) -> Column:
    """Map a request status to its HTTP status code."""
    return coalesce(
        *(when(status == name, code) for name, code in RESPONSE_CODES.items())
    )


def http_succeeded() -> Column:
    """Return a predicate that is true when ``http_status`` is 2xx. It is false if no response was received."""
    return col("http_status").isNotNull() & col("http_status").between(200, 299)
