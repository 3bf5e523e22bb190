"""Queries that validate and decode landed payloads and merge them into the store."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.operators import payloads, versions
from seriesmill.plans import refresh, screening
from seriesmill.sources.tables import Tables
from seriesmill.storage.scratch import new_scratch_path


def check_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each payload's envelope, quarantining invalid payloads."""
    written = screening.screen_envelopes(
        Tables(spark, data_dir).payloads(), new_scratch_path(spark, "envelopes")
    )
    return written.select(
        "payload_id", "series_id", "kind", "status", "reason", "entries"
    )


def check_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the records of each payload with a valid envelope, quarantining the entire payload on failure."""
    written = screening.screen_records(
        Tables(spark, data_dir).payloads(), new_scratch_path(spark, "records")
    )
    return written.select(
        "payload_id",
        "series_id",
        "kind",
        "checked",
        "violations",
        "first_bad_pos",
        "status",
    )


def decode_series_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid metadata payload into a catalog row."""
    return payloads.decode_series_metadata(Tables(spark, data_dir).payloads())


def decode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of each sound observations payload, in the order sent."""
    return payloads.decode_observations(Tables(spark, data_dir).payloads())


def merge_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history after merging the landed observations, with what happened to each row."""
    tables = Tables(spark, data_dir)
    return refresh.merge_observations(
        tables.history(), tables.payloads(), new_scratch_path(spark, "store")
    )


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed metadata into the catalog and return it with each row's merge action."""
    tables = Tables(spark, data_dir)
    return refresh.upsert_catalog(
        tables.catalog(), tables.payloads(), new_scratch_path(spark, "store")
    )


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated version history of each series' metadata."""
    return versions.metadata_history(Tables(spark, data_dir).payloads())
