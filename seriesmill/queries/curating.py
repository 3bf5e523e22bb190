"""Data quality, coverage and series ID resolution queries over the store."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.analytics import calendars, quality, releases
from seriesmill.operators import identity
from seriesmill.operators.observations import get_current_dated_rows, points
from seriesmill.plans.audit import audit_documents
from seriesmill.sources.tables import Tables
from seriesmill.storage.scratch import new_scratch_path


def series_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series for duplicates, revisions, invalid dates, missing or invalid values, and catalog presence."""
    tables = Tables(spark, data_dir)
    return quality.series_quality(tables.catalog(), tables.history())


def first_release_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each series' first releases were revised and how often that reversed the direction of change."""
    return releases.first_release_reliability(Tables(spark, data_dir).history())


def reconcile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each saved document as matching the stored history, differing only in basis, or conflicting with it."""
    tables = Tables(spark, data_dir)
    return audit_documents(
        tables.documents(), tables.history(), new_scratch_path(spark, "audit")
    ).drop("disagreements")


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the store's coverage by frequency and units, with subtotals."""
    tables = Tables(spark, data_dir)
    return quality.catalog_coverage(tables.catalog(), points(tables.history()))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a series is missing periods expected at its frequency."""
    tables = Tables(spark, data_dir)
    return calendars.series_gaps(
        tables.catalog(), get_current_dated_rows(tables.history())
    )


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each series' latest point is stale relative to its usual observation interval."""
    return calendars.stale_series(Tables(spark, data_dir).history())


def resolve_series_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each catalog series to its current ID, following any chain of renames."""
    return identity.resolve_series_aliases(Tables(spark, data_dir).catalog())


def duplicate_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog entries that represent the same series."""
    return identity.duplicate_series_groups(Tables(spark, data_dir).catalog())


def suggest_series_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog IDs that are one edit away from an unknown requested ID."""
    tables = Tables(spark, data_dir)
    return identity.suggest_series_ids(tables.requests(), tables.catalog())
