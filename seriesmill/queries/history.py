"""The stored observations: cleaned, ordered, limited, nested and versioned."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from seriesmill.limits import FETCH_LIMIT, SORT_ORDERS
from seriesmill.operators import documents, observations, versions
from seriesmill.queries.fetching import DOCUMENT_ROW
from seriesmill.sources.tables import Tables


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored row's date and value, converting missing-value markers and invalid input to null."""
    cleaned = observations.clean_observations(Tables(spark, data_dir).history())
    return cleaned.select(
        "record_id", "series_id", "date", "obs_date", "value", "value_state"
    )


def order_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each series' current rows by date in both descending and ascending order."""
    ordered = observations.order_observations(
        _read_current_observations(spark, data_dir)
    )
    return ordered.select("series_id", "date", "value", "pos_desc", "pos_asc")


def top_observations(
    spark: SparkSession,
    data_dir: str,
    limit: int = FETCH_LIMIT,
    sort_orders: Sequence[str] = SORT_ORDERS,
) -> DataFrame:
    """Return the latest and earliest ``limit`` current rows for each series."""
    current = _read_current_observations(spark, data_dir)
    top_rows_by_order = (
        observations.top_observations(current, limit, order).withColumn(
            "sort_order", lit(order)
        )
        for order in sort_orders
    )
    return reduce(DataFrame.union, top_rows_by_order).select(
        "series_id", "sort_order", "pos", "date", "value"
    )


def count_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every catalog series, how many observations are stored and how many a fetch returns."""
    return observations.count_observations(
        Tables(spark, data_dir).catalog(), _read_current_observations(spark, data_dir)
    )


def nest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored series' latest observations as one ordered list, shown with one row per entry."""
    exploded = _read_nested_observations(spark, data_dir).select(
        "*", posexplode("observations").alias("index", "entry")
    )
    return exploded.select(
        "series_id", (col("index") + 1).alias("pos"), "observation_count", "entry.*"
    )


def attach_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document of every catalog series, those without observations included, one row per observation."""
    series_documents = documents.attach_metadata(
        Tables(spark, data_dir).catalog(), _read_nested_observations(spark, data_dir)
    )
    return documents.flatten_documents(series_documents).select(*DOCUMENT_ROW)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published value of each observation with its validity interval."""
    return versions.revision_history(Tables(spark, data_dir).history())


def observations_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of each series at ``moment``, for auditing a summary written at that time."""
    return versions.observations_as_of(Tables(spark, data_dir).history(), moment)


def request_time_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored observation as of the time of each valid request."""
    tables = Tables(spark, data_dir)
    return versions.request_time_values(tables.requests(), tables.history())


def _read_current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations.current_rows(Tables(spark, data_dir).history()).select(
        "series_id", "date", "value"
    )


def _read_nested_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.nest_observations(
        observations.top_observations(_read_current_observations(spark, data_dir))
    )
