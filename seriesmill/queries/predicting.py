"""Forecasting, clustering and classification queries over the stored series."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.learning import forecast, seasonality, shapes, units
from seriesmill.operators.observations import points
from seriesmill.sources.tables import Tables


def forecast_next_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next value of each series with enough history, and backtest against its latest value."""
    return forecast.forecast_next_values(points(Tables(spark, data_dir).history()))


def cluster_series_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series into up to eight clusters by the shape of their latest 20 values."""
    return shapes.cluster_series_shapes(points(Tables(spark, data_dir).history()))


def predict_missing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the units of each catalog series from its title."""
    return units.predict_missing_units(Tables(spark, data_dir).catalog())


def predict_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each monthly or quarterly series is seasonally adjusted, based on its values."""
    tables = Tables(spark, data_dir)
    return seasonality.predict_seasonal_adjustment(
        tables.catalog(), points(tables.history())
    )
