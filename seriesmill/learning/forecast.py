"""One-step-ahead forecasts from a single linear model shared by all series.

Every observation is a forecast origin. Its features use only that observation and earlier ones, and are scaled
by the series' expanding mean absolute first difference, so series of any magnitude can train the same model.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from seriesmill.functions.numbers import finite
from seriesmill.operators.observations import series_date_window
from seriesmill.storage.scratch import checkpoint_with_metrics

MIN_POINTS = 24

_FEATURES = ("drift", "last_step", "spike", "season", "proven_season")
_TERMS = (*_FEATURES, "target")
_WARM_UP_POINTS = 12
_SPIKE_SCALES = 3.0
_RIDGE_PENALTY = 0.5


def forecast_next_values(points: DataFrame) -> DataFrame:
    """Backtest on the last observation and forecast ``next_value`` for each series with at least ``MIN_POINTS``.

    ``predicted`` is the forecast of the last value, ``actual``, which is held out from training. ``naive`` is the
    previous value, and ``scale`` is the mean absolute first difference up to that value.
    """
    remaining_points = col("points_to_go")
    # Exclude rows whose target uses the held-out observation. Averaging gives each series equal weight.
    is_training_row = (remaining_points >= 2) & (col("point_no") >= _WARM_UP_POINTS)
    cross_products = {
        _product_column_name(feature, term): avg(
            when(is_training_row, col(feature) * col(term))
        )
        for feature in _FEATURES
        for term in _TERMS
    }
    origin = struct("obs_date", "value", "scale", *_FEATURES)
    series_stats, product_sums = checkpoint_with_metrics(
        _build_features(points)
        .groupBy("series_id")
        .agg(
            F.max(when(remaining_points == 0, origin)).alias("last"),
            F.max(when(remaining_points == 1, origin)).alias("before"),
            *(product.alias(name) for name, product in cross_products.items()),
        ),
        **{name: zeroifnull(F.sum(name)) for name in cross_products},
    )
    weights = _solve_ridge(product_sums)
    return series_stats.select(
        "series_id",
        col("last.obs_date").alias("last_date"),
        col("last.value").alias("actual"),
        col("before.value").alias("naive"),
        col("before.scale").alias("scale"),
        _forecast(col("before"), weights).alias("predicted"),
        _forecast(col("last"), weights).alias("next_value"),
    )


def _build_features(points: DataFrame) -> DataFrame:
    """Add the features and ``target`` (the next scaled difference), dropping series shorter than ``MIN_POINTS``."""
    date_window = series_date_window()
    expanding_window, prior_window = (
        date_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    step = col("step")
    clipped_step = col("usual_step")
    scale = col("scale")
    season = col("season")
    residual = col("next_step") - col("drift")

    def normalize(value: Column) -> Column:
        return zeroifnull(finite(try_divide(value, scale)))

    # Twelve running aggregates reuse the date ordering. A window partitioned by month would sort a task's rows
    # by month and then by date again, holding all three sort orders in memory at once.
    def aggregate_same_month_history(agg_func: Callable[[Column], Column]) -> Column:
        month_filters = (col("month") == month for month in range(1, 13))
        return coalesce(
            *(
                when(in_month, agg_func(when(in_month, residual)).over(prior_window))
                for in_month in month_filters
            )
        )

    # Regress past residuals on their seasonal estimates to measure how reliable those estimates have been.
    seasonal_reliability = try_divide(
        F.sum(season * residual).over(prior_window),
        F.sum(season * season).over(prior_window),
    )
    return (
        points.withColumns(
            {
                "point_no": row_number().over(date_window),
                "points": count("*").over(full_window),
                "step": col("value") - lag("value").over(date_window),
                "month": F.month("obs_date"),
            }
        )
        .where(col("points") >= MIN_POINTS)
        .withColumn("scale", avg(F.abs(step)).over(expanding_window))
        .withColumn("usual_step", _clip(step, _SPIKE_SCALES * scale))
        .withColumns(
            {
                "drift": avg(clipped_step).over(expanding_window),
                "next_step": lead(clipped_step).over(date_window),
            }
        )
        .withColumn(
            "season",
            aggregate_same_month_history(F.sum)
            / (aggregate_same_month_history(count) + 1),
        )
        .withColumns(
            {
                "points_to_go": col("points") - col("point_no"),
                "drift": normalize(col("drift")),
                "last_step": normalize(clipped_step),
                "spike": normalize(step - clipped_step),
                "season": normalize(season),
                "proven_season": normalize(
                    season * least(greatest(seasonal_reliability, lit(0.0)), lit(1.0))
                ),
                "target": _clip(normalize(col("next_step")), lit(_SPIKE_SCALES)),
            }
        )
    )


def _clip(value: Column, bound: Column) -> Column:
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def _product_column_name(left: str, right: str) -> str:
    return "_by_".join(sorted((left, right)))


def _solve_ridge(product_sums: dict[str, float]) -> dict[str, float]:
    """Solve ridge regression from summed cross products, rounding the weights to remove summation-order noise."""
    cross_products = np.array(
        [
            [product_sums[_product_column_name(feature, term)] for term in _TERMS]
            for feature in _FEATURES
        ]
    )
    weights = np.linalg.solve(
        cross_products[:, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES)),
        cross_products[:, -1],
    )
    return dict(zip(_FEATURES, weights.round(6).tolist()))


def _forecast(origin: Column, weights: dict[str, float]) -> Column:
    step = sum(weight * origin[name] for name, weight in weights.items())
    return coalesce(finite(origin["value"] + origin["scale"] * step), origin["value"])
