"""Decompose series into trend, seasonal and cyclical components."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, dayofmonth, month, when

from seriesmill.analytics.per_series import annotate_points, unit_scale
from seriesmill.functions.dates import month_number

# Hodrick-Prescott smoothing parameter per frequency label, following Ravn and Uhlig (2002).
SMOOTHING = {"Monthly": 129_600.0, "Quarterly": 1_600.0, "Annual": 6.25}


def seasonal_patterns(catalog: DataFrame, points: DataFrame) -> DataFrame:
    """Apply classical additive decomposition to unadjusted monthly series: ``trend``, ``seasonal``, ``adjusted``.

    The trend is a centred twelve-month moving average and requires all thirteen months in its window. The seasonal
    effects sum to zero, and are null for a series if any calendar month has no estimate.
    """
    unadjusted = catalog.where(
        (col("frequency") == "Monthly") & (col("seasonal_adjustment") == "Unadjusted")
    )
    series_window = Window.partitionBy("series_id")
    wide, narrow = (
        series_window.orderBy("month").rangeBetween(-half_width, half_width)
        for half_width in (6, 5)
    )
    trend = when(
        count("*").over(wide) == 13,
        (F.sum("value").over(wide) + F.sum("value").over(narrow)) / 24,
    )

    season_window = Window.partitionBy("series_id", "season")
    # Count each calendar month's effect once, on the first row for that month.
    effect = when(col("month") == col("first_month"), col("effect"))
    mean_effect = when(
        count(effect).over(series_window) == 12, avg(effect).over(series_window)
    )
    return (
        points.where(dayofmonth("obs_date") == 1)
        .join(unadjusted.select("series_id"), "series_id")
        .withColumns({"month": month_number("obs_date"), "season": month("obs_date")})
        .withColumn("trend", trend)
        .withColumns(
            {
                "effect": avg(col("value") - col("trend")).over(season_window),
                "first_month": F.min("month").over(season_window),
            }
        )
        .select(
            "series_id",
            "obs_date",
            "value",
            "trend",
            (col("effect") - mean_effect).alias("seasonal"),
        )
        .withColumn("adjusted", col("value") - col("seasonal"))
    )


def trend_and_cycle(catalog: DataFrame, points: DataFrame) -> DataFrame:
    """Decompose monthly, quarterly and annual series into a Hodrick-Prescott ``trend`` and a residual ``cycle``."""
    smoothing = coalesce(
        *(
            when(col("frequency") == label, weight)
            for label, weight in SMOOTHING.items()
        )
    )
    weights = catalog.where(col("frequency").isin(*SMOOTHING)).select(
        "series_id", smoothing.alias("smoothing")
    )
    smoothed = annotate_points(
        points.join(weights, "series_id"),
        _apply_hp_filter,
        ["value", "smoothing"],
        "trend double",
    )
    return smoothed.drop("smoothing").withColumn("cycle", col("value") - col("trend"))


def _apply_hp_filter(
    values: np.ndarray, smoothing: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve ``(I + w D'D) trend = values`` exactly in ``O(n log n)``, where ``D`` is the second-difference operator.

    Mirroring the series adds one difference at each end and makes the system circulant, so it can be solved with
    an FFT. The Woodbury identity then removes those two boundary terms.
    """
    size = len(values)
    weight = smoothing[0]
    scale = unit_scale(values)
    if size < 3:
        return np.arange(size), values
    rhs = np.zeros((3, size))
    rhs[0] = values / scale
    rhs[1, :2] = rhs[2, -2:] = 1, -1
    gain = 1 / (
        1 + weight * (2 * np.sin(np.pi * np.arange(size + 1) / (2 * size))) ** 4
    )
    solutions = np.fft.irfft(np.fft.rfft(np.hstack([rhs, rhs[:, ::-1]])) * gain)[
        :, :size
    ]
    boundary_diffs = rhs[1:] @ solutions.T
    correction = np.linalg.solve(
        np.eye(2) / weight - boundary_diffs[:, 1:], boundary_diffs[:, 0]
    )
    return np.arange(size), (solutions[0] + correction @ solutions[1:]) * scale
