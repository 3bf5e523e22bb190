"""Streaming jobs, each run until all available files in its input table are processed."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.models.stand_ins import checksum_model
from seriesmill.sources.tables import Tables
from seriesmill.storage.scratch import new_scratch_path
from seriesmill.streaming import series, source_health, summaries
from seriesmill.streaming.runner import StreamOptions


def stream_fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each incoming request once from the stored series."""
    tables = Tables(spark, data_dir)
    return series.answer_requests(
        tables.stream("fetch_requests"),
        tables.stored_source(),
        _create_stream_options(spark),
    ).finish()


def stream_ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all payloads and return each series' stored responses and rejection count."""
    return series.ingest_payloads(
        Tables(spark, data_dir).stream("source_payloads"), _create_stream_options(spark)
    ).finish()


def stream_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series' latest hundred observations, maintained through revisions and late rows."""
    return series.track_latest_observations(
        Tables(spark, data_dir).stream("raw_observations"),
        _create_stream_options(spark),
    ).finish()


def stream_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce one summary or rejection for each incoming summary request."""
    requests = Tables(spark, data_dir).stream("summary_requests")
    outcomes = summaries.summarize_requests(
        requests, checksum_model(), _create_stream_options(spark)
    ).finish()
    return outcomes.select(
        "summary_id", "received_at", "kind", "status", "prompt", "summary"
    )


def stream_summary_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each summary request was answered within 30 seconds, along with its latency."""
    tables = Tables(spark, data_dir)
    requests = tables.stream("summary_requests")
    calls = tables.stream("model_calls")
    return summaries.track_summary_waits(
        requests, calls, _create_stream_options(spark)
    ).finish()


def stream_source_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's call count in a one-minute sliding window with the source's rate limit."""
    return source_health.track_source_rate(
        Tables(spark, data_dir).stream("source_payloads"), _create_stream_options(spark)
    ).finish()


def stream_source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's failed calls into incidents."""
    return source_health.track_source_outages(
        Tables(spark, data_dir).stream("source_payloads"), _create_stream_options(spark)
    ).finish()


def _create_stream_options(spark: SparkSession) -> StreamOptions:
    return StreamOptions(new_scratch_path(spark, "stream"))
