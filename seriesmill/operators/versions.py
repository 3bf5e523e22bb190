"""Version history for values and metadata, and point-in-time queries over stored observations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from seriesmill.functions.dates import utc_timestamp_literal
from seriesmill.functions.numbers import decimal_number
from seriesmill.functions.text import or_empty
from seriesmill.operators.observations import current_rows, filter_valid_dates
from seriesmill.operators.payloads import judge_payloads, extract_metadata_rows
from seriesmill.operators.requests import valid_requests
from seriesmill.schemas import CATALOG_FIELDS, METADATA
from seriesmill.skew.joins import skew_join
from seriesmill.skew.ordering import (
    OrderedGroups,
    lead,
    lag,
    running_count,
    running_max,
)
from seriesmill.storage.scratch import checkpointed


def revision_history(history: DataFrame) -> DataFrame:
    """Return one row per published value of each observation with a valid date, including its validity interval."""
    snapshots = filter_valid_dates(history).select(
        "series_id",
        "obs_date",
        "fetched_at",
        "record_id",
        struct(decimal_number(col("value_raw")).alias("value")).alias("state"),
    )
    return _build_versions(snapshots, ["series_id", "obs_date"], "record_id").select(
        "series_id",
        "obs_date",
        "version_no",
        "state.value",
        (col("state.value") - col("state_before.value")).alias("revision"),
        "valid_from",
        "valid_to",
    )


def metadata_history(payloads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of series metadata from valid payloads, with a validity interval per version."""
    snapshots = extract_metadata_rows(
        judge_payloads(payloads.where(col("kind") == METADATA))
    ).select(
        "series_id", "fetched_at", "payload_id", struct(*CATALOG_FIELDS).alias("state")
    )
    versions = _build_versions(checkpointed(snapshots), ["series_id"], "payload_id")
    return versions.select(
        "series_id", "version_no", "state.*", "valid_from", "valid_to"
    )


def observations_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest row per series and date fetched at or before ``as_of``, including invalid date strings.

    ``revised_at`` is the time of the first later fetch that changed the value, or null if it was never revised.
    """
    keys = ["series_id", "date"]
    was_fetched = col("fetched_at") <= utc_timestamp_literal(as_of)
    snapshot = checkpointed(
        current_rows(history.where(was_fetched)).select(
            *keys, "value", "record_id", "fetched_at"
        )
    )
    later_fetches = (
        history.where(~was_fetched)
        .groupBy(
            "series_id",
            or_empty("date_raw").alias("date"),
            col("fetched_at").alias("revised_at"),
        )
        .agg(max_by(decimal_number(col("value_raw")), "record_id").alias("revised"))
    )
    revisions = (
        skew_join(
            later_fetches,
            snapshot.select(*keys, "value"),
            keys,
            ["revised_at"],
            "inner",
        )
        .where(~col("revised").eqNullSafe(col("value")))
        .groupBy(*keys)
        .agg(F.min("revised_at").alias("revised_at"))
    )
    return snapshot.join(revisions, keys, "left")


def request_time_values(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest dated observation available to each valid request, with its value as of the request time.

    This as-of join avoids generating request-fetch pairs: each fetch is reduced to its latest observation, fetches
    and requests are unioned into one timeline per series, and a running maximum carries the latest observation
    forward to each request.
    """
    observation = struct("obs_date", "fetched_at", "record_id", "value_raw")
    fetch_events = (
        filter_valid_dates(history)
        .groupBy("series_id", col("fetched_at").alias("moment"))
        .agg(F.max(observation).alias("observation"))
    )
    request_events = valid_requests(requests).select(
        "series_id", col("requested_at").alias("moment"), "request_id"
    )
    # Fetches have a null request_id, so they sort before requests with the same timestamp.
    timeline = checkpointed(
        fetch_events.unionByName(request_events, allowMissingColumns=True)
    )
    groups = OrderedGroups.of(timeline, ["series_id"], ["moment", "request_id"])
    return (
        groups.scan(held=running_max(col("observation")))
        .rows()
        .where(col("request_id").isNotNull())
        .select(
            "request_id",
            "series_id",
            "held.record_id",
            "held.obs_date",
            "held.fetched_at",
            decimal_number(col("held.value_raw")).alias("value"),
        )
    )


def _build_versions(
    snapshots: DataFrame, keys: Sequence[str], tie_breaker: str
) -> DataFrame:
    """Build one version per change in a key's ``state``. Timestamp ties resolve to the highest ``tie_breaker``."""
    last_state = max_by("state", tie_breaker).alias("state")
    return (
        OrderedGroups.of(
            snapshots.withColumnRenamed("fetched_at", "valid_from"),
            keys,
            ["valid_from"],
            last_state,
        )
        .scan(state_before=lag(col("state")))
        .where(~col("state").eqNullSafe(col("state_before")))
        .scan(version_no=running_count(), valid_to=lead(col("valid_from")))
        .rows()
        .withColumn("version_no", col("version_no").cast("int"))
    )
