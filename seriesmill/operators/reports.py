"""Build series reports: a header card, a preview table and a summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    format_string,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
    zeroifnull,
)

from seriesmill import status
from seriesmill.functions.numbers import display_text
from seriesmill.functions.text import non_empty, or_not_available
from seriesmill.limits import PREVIEW_ROWS
from seriesmill.operators.documents import observations_or_empty, first_observations
from seriesmill.operators.summaries import last_call_summaries
from seriesmill.schemas import ATTRIBUTES

REPORT_DATA_COLUMNS = ("title", "observation_count", "first_date", "first_value")


def card_columns() -> dict[str, Column]:
    """Return the header card columns. A missing title or ID falls back to ``series_id``; empty attributes are null."""
    info = col("series_info")
    return {
        "heading": coalesce(non_empty(info["title"]), "series_id"),
        "shown_id": coalesce(non_empty(info["id"]), "series_id"),
        **{name: non_empty(info[name]) for name in ATTRIBUTES},
        "observation_count": zeroifnull("observation_count"),
    }


def series_cards(documents: DataFrame) -> DataFrame:
    """Keep the documents that have metadata and add their header card columns."""
    return documents.where(col("series_info").isNotNull()).withColumns(card_columns())


def format_report_rows(df: DataFrame) -> DataFrame:
    """Add ``value_text``: the value with thousands separators and at most three decimals, or ``N/A``."""
    return df.withColumn("value_text", _format_value(col("value")))


def preview_observations(documents: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Explode each document's first ``limit`` observations into formatted rows, with a ``note`` if truncated."""
    return format_report_rows(
        documents.withColumn("note", preview_note(limit))
        .select("*", posexplode(first_observations(limit)).alias("pos", "entry"))
        .select("*", "entry.date", "entry.value")
        .withColumn("pos", col("pos") + 1)
        .drop("observations", "entry")
    )


def preview_text(limit: int = PREVIEW_ROWS) -> Column:
    """Format a document's preview as ``DATE: VALUE`` lines."""

    def format_line(entry: Column) -> Column:
        return concat_ws(": ", entry["date"], _format_value(entry["value"]))

    return array_join(transform(first_observations(limit), format_line), "\n")


def preview_note(limit: int = PREVIEW_ROWS) -> Column:
    """Return the note for a truncated preview, or null if all observations are shown."""
    length = size(observations_or_empty())
    return when(
        length > limit, format_string(f"Showing {limit} of %d observations", length)
    )


def nullify_failed_report_data(
    reports: DataFrame, data_columns: Sequence[str], keep_partial: bool | Column = False
) -> DataFrame:
    """Set ``data_columns`` to null for reports whose ``status`` isn't ok, unless ``keep_partial`` is true."""
    keep_data = status.is_ok() | lit(keep_partial)
    return reports.withColumns(
        {name: when(keep_data, col(name)) for name in data_columns}
    )


def join_reports(
    documents: DataFrame, calls: DataFrame, keep_partial: bool = False
) -> DataFrame:
    """Join each document to its latest model call's summary. Failures null out the data unless ``keep_partial``."""
    first_entry = get("observations", 0)
    data_columns = (
        "series_info.title",
        "observation_count",
        first_entry["date"],
        first_entry["value"],
    )
    report_data = documents.select("document_id", "series_id", *data_columns).toDF(
        "document_id", "series_id", *REPORT_DATA_COLUMNS
    )
    return nullify_failed_report_data(
        last_call_summaries(report_data, calls, "document_id"),
        REPORT_DATA_COLUMNS,
        keep_partial,
    )


def _format_value(value: Column) -> Column:
    return or_not_available(display_text(value))
