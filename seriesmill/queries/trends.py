"""Trend, change and pattern queries over the stored series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seriesmill.analytics import (
    activity,
    calendars,
    changes,
    comovement,
    decomposition,
    landmarks,
    recent,
)
from seriesmill.operators.observations import (
    current_rows,
    get_current_dated_rows,
    points,
)
from seriesmill.sources.tables import Tables


def recent_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series' change, slope and direction over its latest ten observations."""
    return recent.recent_trends(current_rows(Tables(spark, data_dir).history()))


def notable_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high, the low, the largest step and the missing values among every series' latest ten observations."""
    return recent.notable_observations(current_rows(Tables(spark, data_dir).history()))


def narrative_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a factual text summary of each catalog series without calling a language model."""
    tables = Tables(spark, data_dir)
    return recent.narrative_summaries(tables.catalog(), current_rows(tables.history()))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty gainers and top twenty decliners per frequency, based on each series' latest release."""
    tables = Tables(spark, data_dir)
    return changes.top_movers(tables.catalog(), points(tables.history()))


def period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period-over-period and year-over-year change for each data point."""
    return changes.period_changes(points(Tables(spark, data_dir).history()))


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, range, deviation and slope of each series over a ten-point rolling window."""
    return changes.rolling_statistics(points(Tables(spark, data_dir).history()))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of change size for each frequency."""
    tables = Tables(spark, data_dir)
    return changes.approx_change_quantiles(tables.catalog(), points(tables.history()))


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to common monthly, quarterly and yearly calendars."""
    return calendars.resample_series(points(Tables(spark, data_dir).history()))


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dated observations, imputing missing values by both forward fill and interpolation."""
    return calendars.fill_missing_values(
        get_current_dated_rows(Tables(spark, data_dir).history())
    )


def seasonal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate and remove the annual seasonality of unadjusted monthly series."""
    tables = Tables(spark, data_dir)
    return decomposition.seasonal_patterns(tables.catalog(), points(tables.history()))


def trend_and_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly, quarterly and annual series into trend and cycle components."""
    tables = Tables(spark, data_dir)
    return decomposition.trend_and_cycle(tables.catalog(), points(tables.history()))


def outlying_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier changes in each series, including those masked by larger outliers."""
    return landmarks.outlying_steps(points(Tables(spark, data_dir).history()))


def key_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to the ten points that best preserve the shape of its full history."""
    return landmarks.key_observations(points(Tables(spark, data_dir).history()))


def headline_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' correlation and lag relative to the most frequently fetched series."""
    return comovement.headline_correlations(Tables(spark, data_dir).history())


def similar_series_pairs(
    spark: SparkSession, data_dir: str, last_month: date = date(2024, 12, 1)
) -> DataFrame:
    """Find pairs of series with highly similar movements in the two years up to ``last_month``."""
    return comovement.similar_series_pairs(
        points(Tables(spark, data_dir).history()), last_month
    )


def activity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the adjusted monthly series that rose and fell each month, and extract their dominant common factor."""
    tables = Tables(spark, data_dir)
    return activity.activity_index(tables.catalog(), points(tables.history()))
