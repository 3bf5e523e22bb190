"""Normalize and validate the series IDs in fetch requests, and resolve each request's outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    struct,
    translate,
    upper,
    when,
)

from seriesmill import status
from seriesmill.functions.ids import (
    id_rejection,
    is_valid_id,
    normalized_id,
    not_found_detail,
)
from seriesmill.functions.text import or_empty
from seriesmill.skew.joins import semi_join, skew_join


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Trim and upper-case ``series_id`` as an input form would, adding ``is_blank`` and ``changed``."""
    raw_id = col("series_id")
    clean_id = normalized_id(raw_id)
    return requests.distinct().withColumns(
        {
            "is_blank": or_empty(clean_id) == "",
            "changed": ~clean_id.eqNullSafe(raw_id),
            "series_id": clean_id,
        }
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each raw ID, adding ``status`` and ``reason``. Valid IDs are upper-cased."""
    is_valid = col("reason").isNull()
    return (
        requests.distinct()
        .withColumn("reason", id_rejection(col("series_id")))
        .withColumn(
            "status", when(is_valid, status.OK).otherwise(status.INVALID_REQUEST)
        )
        .withColumn(
            "series_id", when(is_valid, upper("series_id")).otherwise(col("series_id"))
        )
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct requests whose raw ID is valid, with the ID upper-cased."""
    return _filter_valid_ids(requests).distinct()


def get_requested_series(requests: DataFrame) -> DataFrame:
    """Return each distinct valid ``series_id`` with the ``account_id`` that requested it first."""
    return get_accepted_series(_filter_valid_ids(requests))


def get_accepted_series(valid_requests: DataFrame) -> DataFrame:
    """Like :func:`get_requested_series`, but for requests that have already passed validation."""
    first_account = min_by("account_id", struct("requested_at", "request_id"))
    return valid_requests.groupBy("series_id").agg(first_account.alias("account_id"))


def select_series(history: DataFrame, series_ids: DataFrame | list[str]) -> DataFrame:
    """The stored observations of a few named series, or of those in a table of ``series_id`` of any size."""
    if isinstance(series_ids, list):
        return history.where(col("series_id").isin(series_ids))
    return semi_join(history, series_ids.select("series_id"), identity=["record_id"])


def find_unknown_series(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return valid requested IDs missing from the catalog, with request counts and first and last request times."""
    return (
        valid_requests(requests)
        .groupBy("series_id")
        .agg(
            count("*").alias("request_count"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .join(catalog, "series_id", "left_anti")
        .withColumn("detail", not_found_detail("series_id"))
    )


def request_outcomes(
    validated: DataFrame, results: DataFrame, **size_hints: int
) -> DataFrame:
    """Join each validated request to the result for its series, or report its validation error.

    ``results`` has one row per series with at least ``status``, ``ref_code`` and ``detail``, so each series is
    processed once however often it is requested. Series missing from ``results`` are reported as not found.
    Rejected requests have a null ``series_id``, and every request keeps its ID in ``requested_id``.
    ``size_hints`` are optional precomputed sizes, passed through to :func:`skew_join`.
    """
    requests = validated.select(
        "request_id",
        col("series_id").alias("requested_id"),
        when(status.is_ok(), col("series_id")).alias("series_id"),
        col("reason").alias("_rejection"),
    )
    is_rejected = col("_rejection").isNotNull()
    is_unknown = col("status").isNull()
    rejection_message = concat(
        lit("Invalid series ID: "), translate("_rejection", "_", " ")
    )
    detail = (
        when(is_rejected, rejection_message)
        .when(is_unknown, not_found_detail("series_id"))
        .otherwise(col("detail"))
    )
    outcome = (
        when(is_rejected, status.INVALID_REQUEST)
        .when(is_unknown, status.NOT_FOUND)
        .otherwise(col("status"))
    )
    return (
        skew_join(requests, results, "series_id", ["request_id"], **size_hints)
        .withColumns({"detail": detail, "status": outcome})
        .withColumn(
            "ref_code", coalesce("ref_code", status.response_code(col("status")))
        )
        .drop("_rejection")
    )


def _filter_valid_ids(requests: DataFrame) -> DataFrame:
    return requests.where(is_valid_id(col("series_id"))).withColumn(
        "series_id", upper("series_id")
    )
