"""Queries on request traffic, source reliability and model usage."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.operators import traffic, usage
from seriesmill.sources.tables import Tables


def schedule_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid request a start time that keeps its account within the source's rate limit."""
    return traffic.schedule_fetches(Tables(spark, data_dir).requests())


def source_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily source call outcomes and the number of series affected."""
    return traffic.source_failure_report(Tables(spark, data_dir).payloads())


def model_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage per model: failures, retries, wasted calls and latency."""
    tables = Tables(spark, data_dir)
    return usage.model_usage_report(
        tables.model_calls(), tables.summary_requests(), tables.documents()
    )


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series requested per day, per week and overall."""
    return traffic.approx_distinct_series(Tables(spark, data_dir).requests())


def approx_popular_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series that account for at least 0.5% of requests."""
    return traffic.approx_popular_series(Tables(spark, data_dir).requests())
