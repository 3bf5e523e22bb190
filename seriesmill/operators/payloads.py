"""Validate the envelopes and records of raw source responses, and decode the valid payloads.

A metadata body is ``{"seriess": [{...}]}`` and an observations body is ``{"observations": [{...}, ...]}``. A
payload is valid if its envelope and all its records pass validation; one bad record fails the whole payload.
Validation and decoding are row-level operations, and each body is parsed once.
"""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    format_string,
    get,
    nullifzero,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from seriesmill import status
from seriesmill.functions.ids import not_found_detail
from seriesmill.functions.json import PARSED, Json, parsed_body, with_parsed_body
from seriesmill.functions.json_shapes import TEXT, Shape
from seriesmill.functions.text import non_empty, or_empty, redacted
from seriesmill.limits import FETCH_LIMIT, NEWEST_FIRST, check_selection
from seriesmill.schemas import ATTRIBUTES, INFO_FIELDS, METADATA, OBSERVATIONS
from seriesmill.storage.scratch import checkpointed

# JSON key of the record array in each kind of body. "seriess" matches the source's spelling.
SERIES_KEY = "seriess"
OBSERVATIONS_KEY = "observations"

_ENVELOPE_SHAPE = Shape(
    members=dict.fromkeys((SERIES_KEY, OBSERVATIONS_KEY), Shape(size=True))
)
_CONTENT_SHAPE = Shape(
    members={
        SERIES_KEY: Shape(size=True, records=dict.fromkeys(INFO_FIELDS, TEXT), first=1),
        OBSERVATIONS_KEY: Shape(size=True, records={"date": TEXT, "value": TEXT}),
    }
)


class PayloadSplit(NamedTuple):
    """Valid payloads to merge (``sound``) and invalid payloads to quarantine (``unsound``)."""

    sound: DataFrame
    unsound: DataFrame


def check_payloads(payloads: DataFrame) -> DataFrame:
    """Validate each envelope, adding ``status``, ``reason`` and, if it is valid, the record count ``entries``."""
    return _deduplicate_payloads(
        _validate_envelopes(payloads, _ENVELOPE_SHAPE).drop(PARSED)
    )


def check_records(payloads: DataFrame) -> DataFrame:
    """Validate the records in valid envelopes, adding ``checked``, ``violations``, ``first_bad_pos`` and ``status``."""
    valid_flags = col("passes")
    validated = _validate_records(_validate_envelopes(payloads).where(status.is_ok()))
    counts = {
        "checked": size(valid_flags),
        "violations": size(array_remove(valid_flags, True)),
    }
    return _deduplicate_payloads(validated.withColumns(counts).drop(PARSED, "passes"))


def judge_payloads(payloads: DataFrame) -> DataFrame:
    """Validate envelopes and records, and decode valid payloads. Rows are not filtered or deduplicated.

    Adds ``status``, ``reason``, ``ref_code`` and a human-readable ``detail``. A valid payload also gets its
    ``series_info`` or its ``observations``, cleaned and in source order.
    """
    is_valid = status.is_ok()
    validated = _validate_records(_validate_envelopes(payloads))
    return validated.withColumns(
        {
            "ref_code": _response_code(),
            "detail": _detail(),
            "series_info": when(is_valid & _is_metadata(), _series_info()),
            "observations": when(is_valid & ~_is_metadata(), _observations()),
        }
    ).drop(PARSED, "passes", "first_bad_pos", "entries")


def sound_payloads(payloads: DataFrame) -> DataFrame:
    """Return the payloads that pass envelope and record validation, unchanged."""
    return _parse_valid_payloads(payloads).select(*payloads.columns)


def validate_and_split_payloads(payloads: DataFrame) -> PayloadSplit:
    """Run :func:`judge_payloads` eagerly and split the result into valid and invalid payloads.

    Only invalid payloads are deduplicated and keep their body. Valid duplicates are left for the merge to resolve,
    which avoids an extra shuffle of every record.
    """
    validated = checkpointed(prepare_for_quarantine(judge_payloads(payloads)))
    return PayloadSplit(
        validated.where(status.is_ok()),
        validated.where(~status.is_ok()).dropDuplicates(["payload_id"]),
    )


def prepare_for_quarantine(validated: DataFrame) -> DataFrame:
    """Keep the body only for invalid payloads, and mask credentials in error messages."""
    return mask_credentials(validated).withColumn(
        "body", when(~status.is_ok(), col("body"))
    )


def mask_credentials(payloads: DataFrame) -> DataFrame:
    """Mask API keys in URLs that appear in error messages."""
    return payloads.withColumn("error_text", redacted("error_text"))


def decode_series_metadata(payloads: DataFrame) -> DataFrame:
    """Return one catalog row per valid metadata payload, with its ``payload_id`` and ``fetched_at``."""
    return extract_metadata_rows(
        judge_payloads(payloads.where(_is_metadata()))
    ).distinct()


def extract_metadata_rows(validated: DataFrame) -> DataFrame:
    """Extract the catalog fields from valid metadata payloads. The input must already be validated."""
    valid_metadata = validated.where(status.is_ok() & _is_metadata())
    return valid_metadata.select(
        "payload_id", "series_id", "fetched_at", "series_info.*"
    ).withColumnRenamed("id", "reported_id")


def decode_observations(payloads: DataFrame) -> DataFrame:
    """One row per record of each sound observations payload, with its list position ``src_pos`` from 1."""
    valid_payloads = _parse_valid_payloads(
        payloads.where(col("kind") == OBSERVATIONS).dropDuplicates(["payload_id"])
    )
    date = Json(col("record.date"))
    value = Json(col("record.value"))
    return valid_payloads.select(
        "payload_id", "series_id", posexplode(_records()).alias("index", "record")
    ).select(
        "payload_id",
        (col("index") + 1).alias("src_pos"),
        "series_id",
        or_empty(date.text()).alias("date"),
        value.string().alias("value_raw"),
        value.number().alias("value"),
    )


def top_records(
    observations: Column, limit: int = FETCH_LIMIT, sort_order: str = NEWEST_FIRST
) -> Column:
    """Sort an array by date string and return the first ``limit`` entries. Ties keep their source order.

    The order and limit are also requested from the source, but it can't be relied on to apply them.
    """
    check_selection(limit, sort_order)
    descending = sort_order == NEWEST_FIRST

    def with_sort_key(entry: Column, index: Column) -> Column:
        return struct(
            entry["date"], -index if descending else index, entry.alias("entry")
        )

    return F.slice(
        sort_array(transform(observations, with_sort_key), asc=not descending), 1, limit
    )["entry"]


def _is_metadata() -> Column:
    return col("kind") == METADATA


def _first_series() -> Column:
    return get(parsed_body()[SERIES_KEY].records(), 0)


def _series_fields() -> dict[str, Json]:
    series = _first_series()
    return {name: Json(series[name]) for name in INFO_FIELDS}


def _records() -> Column:
    return parsed_body()[OBSERVATIONS_KEY].records()


def _parse_valid_payloads(payloads: DataFrame) -> DataFrame:
    """Parse payloads and keep the valid ones by filtering on ``passes``, which is null for an invalid envelope.

    Filtering on ``status`` instead would re-evaluate the record checks for every reference to them.
    """
    return _validate_records(_validate_envelopes(payloads)).where(
        ~array_contains("passes", False)
    )


def _validate_envelopes(
    payloads: DataFrame, shape: Shape = _CONTENT_SHAPE
) -> DataFrame:
    body = parsed_body()
    entry_count = col("entries")
    series = body[SERIES_KEY]
    observations = body[OBSERVATIONS_KEY]
    reason = (
        when(col("http_status").isNull(), "no_reply")
        .when(~status.http_succeeded(), "http_error")
        .when(~col("kind").isin(METADATA, OBSERVATIONS), "unknown_kind")
        .when(_is_metadata() & (entry_count == 0), "no_series")
        .when(entry_count.isNotNull(), None)
        .when(~body.is_object(), "unreadable")
        .when(_is_metadata() & series.is_absent_or_null(), "no_series")
        .when(~_is_metadata() & observations.is_absent(), "missing_key")
        .otherwise("not_a_list")
    )
    length = when(_is_metadata(), series.length()).otherwise(observations.length())
    validated = (
        with_parsed_body(payloads, shape)
        .withColumn("entries", length)
        .withColumn("reason", reason)
    )
    return validated.withColumn("status", _status()).withColumn(
        "entries", when(status.is_ok(), entry_count)
    )


def _validate_records(parsed_payloads: DataFrame) -> DataFrame:
    valid_flags = when(_is_metadata(), array(_is_valid_series())).otherwise(
        transform(_records(), _is_valid_record)
    )
    return (
        parsed_payloads.withColumn("passes", when(status.is_ok(), valid_flags))
        .withColumn(
            "first_bad_pos", nullifzero(array_position("passes", False)).cast("int")
        )
        .withColumn(
            "reason",
            when(col("first_bad_pos").isNotNull(), "bad_record").otherwise(
                col("reason")
            ),
        )
        .withColumn("status", _status())
    )


def _is_valid_series() -> Column:
    """Validate only the first series. Its ID and title may be absent but not null; other fields may be either."""
    fields = _series_fields()
    non_nullable_checks = (
        fields[name].is_absent() | fields[name].is_string() for name in ("id", "title")
    )
    nullable_checks = (
        fields[name].is_absent_or_null() | fields[name].is_string()
        for name in ATTRIBUTES
    )
    return reduce(
        and_, [_first_series().isNotNull(), *non_nullable_checks, *nullable_checks]
    )


def _is_valid_record(record: Column) -> Column:
    """Check that a record has a ``value`` key of any type, and that its ``date`` is absent or a string."""
    date = Json(record["date"])
    return ~Json(record["value"]).is_absent() & (date.is_absent() | date.is_string())


def _status() -> Column:
    reason = col("reason")
    return (
        when(reason.isNull(), status.OK)
        .when(reason.isin("no_reply", "http_error"), status.SOURCE_ERROR)
        .when(reason == "no_series", status.NOT_FOUND)
        .otherwise(status.BAD_PAYLOAD)
    )


def _response_code() -> Column:
    """A bad payload is answered like an unknown series, unless its observations can't even be walked."""
    first_invalid = get(_records(), col("first_bad_pos") - 1)
    lacks_value = (col("reason") == "bad_record") & Json(
        first_invalid["value"]
    ).is_absent()
    has_malformed_observations = ~_is_metadata() & (
        (col("reason") == "not_a_list") | lacks_value
    )
    treat_as_not_found = (
        col("status") == status.BAD_PAYLOAD
    ) & ~has_malformed_observations
    return when(treat_as_not_found, status.RESPONSE_CODES[status.NOT_FOUND]).otherwise(
        status.response_code(col("status"))
    )


def _detail() -> Column:
    reason = col("reason")
    cause = non_empty(redacted("error_text"))
    no_reply_message = format_string("No reply to the %s call", "kind")
    http_error_message = format_string(
        "The %s call got status %d", "kind", "http_status"
    )
    return (
        when(reason == "no_reply", concat_ws(": ", no_reply_message, cause))
        .when(reason == "http_error", concat_ws(": ", http_error_message, cause))
        .when(reason == "no_series", not_found_detail("series_id"))
        .when(
            reason == "bad_record",
            format_string("Bad %s reply: record %d", "kind", "first_bad_pos"),
        )
        .when(
            reason.isNotNull(),
            format_string("Bad %s reply: %s", "kind", translate(reason, "_", " ")),
        )
    )


def _series_info() -> Column:
    text_fields = {name: field.text() for name, field in _series_fields().items()}
    text_fields |= {
        "id": coalesce(text_fields["id"], "series_id"),
        "title": or_empty(text_fields["title"]),
    }
    return struct(*(text.alias(name) for name, text in text_fields.items()))


def _observations() -> Column:
    def clean_record(record: Column) -> Column:
        date = Json(record["date"])
        value = Json(record["value"])
        return struct(
            or_empty(date.text()).alias("date"), value.number().alias("value")
        )

    return transform(_records(), clean_record)


def _deduplicate_payloads(validated: DataFrame) -> DataFrame:
    """Deduplicate by ``payload_id``, nulling out the bodies of valid payloads first to reduce shuffle size."""
    return prepare_for_quarantine(validated).dropDuplicates(["payload_id"])
