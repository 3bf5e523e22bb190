"""Parse JSON documents posted for summarization and the responses returned to callers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    format_string,
    inline,
    lit,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    when,
)

from seriesmill import status
from seriesmill.functions.binding import let
from seriesmill.functions.json import PARSED, Json, parsed_body, with_parsed_body
from seriesmill.functions.json_shapes import TEXT, RAW_TEXT, Shape
from seriesmill.limits import SUMMARY_ROWS
from seriesmill.schemas import INFO_FIELDS

SERIES = "series"
GENERIC = "generic"

_SERIES_MEMBER_SHAPES = {
    "series_info": Shape(members=dict.fromkeys(INFO_FIELDS, RAW_TEXT)),
    "observations": Shape(
        records={"date": RAW_TEXT, "value": TEXT}, first=SUMMARY_ROWS
    ),
}
_REQUEST_SHAPE = Shape(
    members={"data": Shape(size=True, members=_SERIES_MEMBER_SHAPES)}
)
_RESPONSE_SHAPE = Shape(text=True, members={"summary": TEXT, "detail": TEXT})

# Both patterns assume valid JSON. The first matches a token: the text through the next brace outside a string.
# The second matches a token that ends by opening the "data" object.
_NEXT_BRACE_PATTERN = r'(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")*+[{}]'
_DATA_START_PATTERN = r'(?:\A|,)\s*+"%s"\s*+:\s*+\{\z' % "".join(
    rf"(?:{letter}|\\u{ord(letter):04x})" for letter in "data"
)


def read_json_documents(requests: DataFrame, series_json: bool = True) -> DataFrame:
    """Validate and classify request bodies of the form ``{"data": OBJECT}``, row by row.

    Adds ``status`` and ``reason``. For a valid document, nulls out ``body`` and sets ``data_json``, ``key_count``
    and ``kind``: series if it has the keys ``series_info`` and ``observations``, otherwise generic. For a series,
    those two fields are also decoded, or set to null if they have the wrong type. Non-string metadata fields and
    dates keep their raw JSON text. Bodies may be of any size or depth.

    Extracting ``data_json`` costs one step per brace. If only the decoded fields of a series are needed, pass
    ``series_json=False`` to leave ``data_json`` null for series documents.
    """
    body = parsed_body()
    data = body["data"]
    reason = (
        when(data.is_object(), None)
        .when(~body.is_object(), "unreadable")
        .when(data.is_absent(), "missing_data")
        .otherwise("not_an_object")
    )
    info = data["series_info"]
    observations = data["observations"]
    fields = struct(*(info[name].text().alias(name) for name in INFO_FIELDS))
    kind = when(info.is_absent() | observations.is_absent(), GENERIC).otherwise(SERIES)
    is_valid = col("reason").isNull()
    is_series = col("kind") == SERIES
    return (
        with_parsed_body(requests, _REQUEST_SHAPE)
        .withColumns({"reason": reason, "kind": when(data.is_object(), kind)})
        .withColumns(
            {
                "status": when(is_valid, status.OK).otherwise(status.INVALID_REQUEST),
                "key_count": data.key_count(),
                "data_json": when(
                    is_valid & (lit(series_json) | ~is_series), _extract_raw_data_json()
                ),
                "series_info": when(is_series & info.is_object(), fields),
                "observations": when(
                    is_series, transform(observations.records(), _summary_entry)
                ),
                "body": when(~is_valid, col("body")),
            }
        )
        .drop(PARSED)
    )


def rows_as_requests(df: DataFrame, id_column: str) -> DataFrame:
    """Serialize each row as a JSON request body, using the integer in ``id_column`` as its ``summary_id``."""
    body = to_json(struct(struct("*").alias("data")), {"ignoreNullFields": "false"})
    return df.select(
        col(id_column).cast("bigint").alias("summary_id"), body.alias("body")
    )


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """Parse each stored response into what a client would display: ``ok``, the response ``form``, and ``content``."""
    body = parsed_body()
    succeeded = status.http_succeeded()
    summary, detail = body["summary"], body["detail"]
    is_summarize_call = col("endpoint") == "summarize"

    def build_result(ok: bool, form: str, content: Column) -> Column:
        return struct(
            lit(ok).alias("ok"), lit(form).alias("form"), content.alias("content")
        )

    success = (
        when(body.is_absent(), build_result(False, "unreadable", lit(None)))
        .when(
            is_summarize_call & (summary.string() != ""),
            build_result(True, "summary", summary.string()),
        )
        .when(
            is_summarize_call & body.is_string(),
            build_result(True, "string", body.string()),
        )
        .otherwise(build_result(True, "whole", col("body")))
    )
    failure = (
        when(detail.string() != "", build_result(False, "detail", detail.string()))
        .when(
            detail.is_object() | detail.is_list(),
            build_result(False, "fields", col("body")),
        )
        .otherwise(
            build_result(
                False, "status", format_string("HTTP error! status: %d", "http_status")
            )
        )
    )
    parsed = with_parsed_body(
        responses.dropDuplicates(["response_id"]), _RESPONSE_SHAPE
    )
    return parsed.select(
        "response_id", inline(array(when(succeeded, success).otherwise(failure)))
    )


def _extract_raw_data_json() -> Column:
    """Extract the raw text of the ``data`` object by matching braces, since re-serializing would round numbers."""

    def scan_token(state: Column, token: Column) -> Column:
        opens_object = token.endswith("{")
        count = state["count"] + 1
        depth = state["depth"]
        closes_data = ~opens_object & (depth == 2) & (state["last"] < state["first"])
        return struct(
            count.alias("count"),
            (depth + when(opens_object, 1).otherwise(-1)).alias("depth"),
            when((depth == 1) & token.rlike(_DATA_START_PATTERN), count)
            .otherwise(state["first"])
            .alias("first"),
            when(closes_data, count).otherwise(state["last"]).alias("last"),
        )

    def slice_data_tokens(tokens: Column) -> Column:
        initial_state = struct(
            *(lit(0).alias(name) for name in ("count", "depth", "first", "last"))
        )
        return aggregate(
            tokens,
            initial_state,
            scan_token,
            lambda state: F.slice(
                tokens, state["first"] + 1, state["last"] - state["first"]
            ),
        )

    data_tokens = let(
        regexp_extract_all("body", lit(rf"\G{_NEXT_BRACE_PATTERN}"), 0),
        slice_data_tokens,
    )
    return concat_ws("", lit("{"), data_tokens)


def _summary_entry(record: Column) -> Column:
    date = Json(record["date"])
    value = Json(record["value"])
    return when(
        record.isNotNull(),
        struct(date.text().alias("date"), value.number().alias("value")),
    )
