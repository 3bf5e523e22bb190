"""Queries that format series documents for display and export them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, lit

from seriesmill.models.stand_ins import checksum_model
from seriesmill.operators import documents, posted, reports
from seriesmill.plans import publish
from seriesmill.plans import reports as report_job
from seriesmill.schemas import ATTRIBUTES, CATALOG_FIELDS
from seriesmill.sources.tables import Tables
from seriesmill.storage.scratch import new_scratch_path


def series_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored series' card, preview and summary for each request, or an error status."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "reports")
    written = report_job.series_reports(
        tables.requests(), tables.stored_source(), folder, checksum_model()
    )
    return written.select(
        "request_id",
        "series_id",
        "status",
        "heading",
        *ATTRIBUTES,
        "observation_count",
        "preview",
        "note",
        "summary"
    )


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed responses into the store, then return each series' report and whether its summary was reused."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "store")
    latest = get("basis.window", 0)
    return report_job.refresh_reports(
        tables.stored_source(), tables.payloads(), folder, checksum_model()
    ).select(
        "series_id",
        "action",
        "basis.series_info.title",
        "observation_count",
        latest["date"].alias("latest_date"),
        latest["value"].alias("latest_value"),
        "prompt",
        "summary",
    )


def series_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the header card for each document that has metadata."""
    return reports.series_cards(Tables(spark, data_dir).documents()).select(
        "document_id", *reports.card_columns()
    )


def preview_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the preview table for each document, with a note if its observations were truncated."""
    previews = reports.preview_observations(Tables(spark, data_dir).documents())
    return previews.select("document_id", "pos", "date", "value_text", "note")


def format_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's observations with their values formatted for display."""
    rows = documents.flatten_documents(Tables(spark, data_dir).documents()).where(
        col("pos") > 0
    )
    return reports.format_report_rows(rows).select(
        "document_id", "pos", "date", "value_text"
    )


def join_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each document to its latest summary, returning one row that nulls data on failure and one that keeps it."""
    tables = Tables(spark, data_dir)
    joined = reports.join_reports(
        tables.documents(), tables.model_calls(), keep_partial=True
    )
    variants = joined.withColumn("keep_partial", explode(lit([False, True])))
    return reports.nullify_failed_report_data(
        variants, reports.REPORT_DATA_COLUMNS, col("keep_partial")
    ).select(
        "document_id",
        "keep_partial",
        "series_id",
        "status",
        "summary",
        *reports.REPORT_DATA_COLUMNS
    )


def document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document with its previous version and flag whether it needs a new summary."""
    return documents.document_changes(Tables(spark, data_dir).documents())


def write_series_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through Parquet and JSON, returning one row per format and observation."""
    written = publish.write_series_documents(
        Tables(spark, data_dir).documents(), new_scratch_path(spark, "documents")
    )
    presence_flags = {
        "has_info": col("series_info").isNotNull(),
        "has_list": col("observations").isNotNull(),
    }
    key_columns = "file_format", "document_id", "pos", "series_id"
    return documents.flatten_documents(written.withColumns(presence_flags)).select(
        *key_columns,
        "has_info",
        *CATALOG_FIELDS,
        "has_list",
        "observation_count",
        "date",
        "value"
    )


def unwrap_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the client-facing result or error message from each stored service response."""
    return posted.unwrap_responses(Tables(spark, data_dir).responses())
