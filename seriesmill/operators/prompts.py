"""Build model prompts. Prompts are built from column expressions, so the output is deterministic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    format_string,
    lit,
    size,
    transform,
    translate,
    when,
)

from seriesmill import status
from seriesmill.functions.numbers import exact_text
from seriesmill.functions.text import or_not_available
from seriesmill.limits import SUMMARY_ROWS
from seriesmill.operators.documents import first_observations, summary_window
from seriesmill.operators.posted import GENERIC, SERIES

NO_VALUE_TEXT = "No data available"
INCOMPLETE_SERIES_MESSAGE = (
    "A series needs an object as series_info and a list of objects as observations"
)

# Prompt label for each metadata field, in display order.
HEADER_LABELS = {
    "title": "Title",
    "id": "Series ID",
    "units": "Units",
    "frequency": "Frequency",
    "seasonal_adjustment": "Seasonal Adjustment",
}

# printf-style template that takes the header, the number of observations shown and the digest.
SERIES_TEMPLATE = (
    "You are briefing a reader on one economic time series.\n\n"
    "About the series:\n%s\n\n"
    "Its readings (showing %d most recent):\n%s\n\n"
    "Using only these figures, give an overview of what the series measures, describe its key trends "
    "and point out notable observations, in 2-3 paragraphs."
)

# printf-style template that takes the document as JSON.
GENERIC_TEMPLATE = "Write a summary of this JSON document.\n\n%s\n\nSet out its key insights and trends in 2-3 paragraphs."


def observation_digests(documents: DataFrame) -> DataFrame:
    """Add ``shown`` and ``digest``, which has one ``- DATE: VALUE`` line per observation in the summary window."""
    return summary_window(documents).withColumn(
        "digest", _format_digest(col("observations"))
    )


def build_series_prompts(
    documents: DataFrame, template: str = SERIES_TEMPLATE
) -> DataFrame:
    """Add ``header``, ``shown`` and ``prompt``, marking incomplete documents as ``bad_payload``."""
    prompt_columns = {
        "header": _format_header(),
        "shown": size(first_observations(SUMMARY_ROWS)),
        "prompt": series_prompt(template),
    }
    return (
        documents.withColumn(
            "status", when(_is_complete(), status.OK).otherwise(status.BAD_PAYLOAD)
        )
        .withColumns(
            {
                name: when(status.is_ok(), column)
                for name, column in prompt_columns.items()
            }
        )
        .withColumn("detail", when(~status.is_ok(), INCOMPLETE_SERIES_MESSAGE))
    )


def build_generic_prompts(
    documents: DataFrame, template: str = GENERIC_TEMPLATE
) -> DataFrame:
    """Filter ``read_json_documents`` output to generic documents and embed each one's full JSON in a ``prompt``."""
    return documents.where(col("kind") == GENERIC).withColumn(
        "prompt", format_string(template, "data_json")
    )


def build_prompts(
    documents: DataFrame,
    series_template: str = SERIES_TEMPLATE,
    generic_template: str = GENERIC_TEMPLATE,
) -> DataFrame:
    """Add a series or generic ``prompt`` to ``read_json_documents`` output, or an error ``detail`` for invalid rows."""
    is_series = col("kind") == SERIES
    is_incomplete = is_series & ~_is_complete()
    prompt = when(is_series, series_prompt(series_template)).otherwise(
        format_string(generic_template, "data_json")
    )
    rejection_message = concat(lit("Invalid request: "), translate("reason", "_", " "))
    detail = when(is_incomplete, INCOMPLETE_SERIES_MESSAGE).otherwise(rejection_message)
    return (
        documents.withColumns(
            {
                "detail": detail,
                "status": when(is_incomplete, status.BAD_PAYLOAD).otherwise(
                    col("status")
                ),
            }
        )
        .withColumn("shown", when(status.is_ok(), array_size("observations")))
        .withColumn("prompt", when(status.is_ok(), prompt))
        .drop("body", "reason", "key_count", "data_json", "series_info", "observations")
    )


def series_prompt(template: str = SERIES_TEMPLATE) -> Column:
    """The prompt for a row with ``series_info`` and ``observations``."""
    observations = first_observations(SUMMARY_ROWS)
    return format_string(
        template, _format_header(), size(observations), _format_digest(observations)
    )


def _is_complete() -> Column:
    has_null_entry = exists(
        first_observations(SUMMARY_ROWS), lambda entry: entry.isNull()
    )
    return (
        col("series_info").isNotNull()
        & col("observations").isNotNull()
        & ~has_null_entry
    )


def _format_header() -> Column:
    info = col("series_info")
    lines = (
        concat(lit(f"- {label}: "), or_not_available(info[name]))
        for name, label in HEADER_LABELS.items()
    )
    return concat_ws("\n", *lines)


def _format_digest(observations: Column) -> Column:
    def format_line(entry: Column) -> Column:
        value = coalesce(exact_text(entry["value"]), lit(NO_VALUE_TEXT))
        return concat(lit("- "), or_not_available(entry["date"]), lit(": "), value)

    return array_join(transform(observations, format_line), "\n")
