"""Queries for posted documents, prompts and model summaries. Queries that need a model use an offline stub."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seriesmill import status
from seriesmill.models.stand_ins import checksum_model, fixed_model, unreliable_model
from seriesmill.operators import documents, posted, prompts, summaries
from seriesmill.plans import publish, screening, summarize
from seriesmill.sources.json_files import read_request_files
from seriesmill.sources.tables import Tables
from seriesmill.storage.scratch import new_scratch_path


def read_json_documents(
    spark: SparkSession, data_dir: str, json_folder: str | None = None
) -> DataFrame:
    """Read request bodies from the table or ``json_folder``; partition valid ones by kind and quarantine the rest."""
    requests = (
        read_request_files(spark, json_folder)
        if json_folder
        else Tables(spark, data_dir).summary_requests()
    )
    written = screening.screen_documents(requests, new_scratch_path(spark, "posted"))
    return written.select(
        "summary_id", "status", "reason", "kind", "key_count", "data_json"
    )


def route_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid posted document as a series or generic data for summarization."""
    return (
        _read_posted_documents(spark, data_dir)
        .where(status.is_ok())
        .select("summary_id", "kind")
    )


def summary_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observations of every document that its summary covers, one row each."""
    windows = documents.summary_window(Tables(spark, data_dir).documents())
    return documents.flatten_documents(windows).select(
        "document_id", "pos", "shown", "date", "value"
    )


def observation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text block in which a model reads each document's first observations."""
    return prompts.observation_digests(Tables(spark, data_dir).documents()).select(
        "document_id", "shown", "digest"
    )


def build_series_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prompt for each series document."""
    series_prompts = prompts.build_series_prompts(Tables(spark, data_dir).documents())
    return series_prompts.select("document_id", "status", "header", "shown", "prompt")


def build_generic_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prompt for each posted document that is not a series."""
    return prompts.build_generic_prompts(
        _read_posted_documents(spark, data_dir)
    ).select("summary_id", "data_json", "prompt")


def generate_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send raw request bodies to an intermittently failing model, recording each failure as a row."""
    raw_prompts = (
        _read_summary_requests(spark, data_dir)
        .where(col("body") != "")
        .select("summary_id", col("body").alias("prompt"))
    )
    outcomes = summaries.generate_summaries(
        raw_prompts,
        "summary_id",
        unreliable_model(),
        new_scratch_path(spark, "answers"),
    )
    return outcomes.select("summary_id", "status", "summary", "detail")


def summarize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, route and summarize each summary request, returning its prompt and outcome."""
    requests = Tables(spark, data_dir).summary_requests()
    outcomes = summarize.summarize_documents(
        requests, checksum_model(), new_scratch_path(spark, "summaries")
    )
    return outcomes.select(
        "summary_id", "kind", "status", "ref_code", "shown", "prompt", "summary"
    )


def resume_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a summary run from its recorded calls, calling the model only for unanswered requests."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "summaries")
    model = fixed_model("fresh summary")
    resumed = summarize.resume_summaries(
        tables.summary_requests(), tables.model_calls(), model, folder
    )
    return resumed.select("summary_id", "origin", "earlier_calls", "call_id", "summary")


def classify_model_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded model call as a success, a credential error or another model error."""
    classified = summaries.classify_model_failures(
        Tables(spark, data_dir).model_calls()
    )
    return classified.select("call_id", "status", "ref_code", "summary", "detail")


def check_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each recorded summary is long enough, is on topic and cites only figures from the model's input."""
    tables = Tables(spark, data_dir)
    return summaries.check_summaries(tables.documents(), tables.model_calls())


def write_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each request's latest summary through Parquet and JSON."""
    tables = Tables(spark, data_dir)
    return publish.write_summaries(
        tables.summary_requests(),
        tables.model_calls(),
        new_scratch_path(spark, "summaries"),
    )


def _read_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).summary_requests().dropDuplicates(["summary_id"])


def _read_posted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return posted.read_json_documents(_read_summary_requests(spark, data_dir))
