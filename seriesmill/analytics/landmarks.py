"""Outlier detection and shape-preserving downsampling over each series' full history."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag, unix_date

from seriesmill.analytics.per_series import annotate_points, unit_scale
from seriesmill.limits import SUMMARY_ROWS
from seriesmill.operators.observations import series_date_window

MIN_STEPS_FOR_OUTLIERS = 12

# Differences below this fraction of a series' maximum absolute value are treated as rounding error.
_NOISE = 1e-9


def outlying_steps(points: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Return points whose step (first difference) is an outlier in its series, with the ``round_no`` that flagged it.

    Uses iterative sigma clipping: flagged steps are excluded and the rest retested, since one large outlier can
    inflate the standard deviation enough to mask smaller ones.
    """
    with_steps = points.withColumn(
        "step", col("value") - lag("value").over(series_date_window())
    )
    return annotate_points(
        with_steps, partial(_sigma_clip_steps, deviations), ["value"], "round_no int"
    )


def key_observations(points: DataFrame, count: int = SUMMARY_ROWS) -> DataFrame:
    """Downsample each series to ``count`` points: endpoints first, then greedily by largest interpolation error."""
    with_days = points.withColumn("day", unix_date("obs_date").cast("double"))
    selected = annotate_points(
        with_days, partial(_select_key_points, count), ["day", "value"], "pick_no int"
    )
    return selected.select("series_id", "pick_no", "obs_date", "value")


def _sigma_clip_steps(
    deviations: float, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    values = values / unit_scale(values)
    steps = np.diff(values)
    tolerance = _NOISE * np.abs(values).max()
    flagged_round = np.zeros(len(steps), dtype=np.int32)
    while len(inliers := np.flatnonzero(flagged_round == 0)) >= MIN_STEPS_FOR_OUTLIERS:
        distances = np.abs(steps[inliers] - steps[inliers].mean())
        is_outlier = (
            distances
            > deviations * np.sqrt(distances @ distances / (len(inliers) - 1))
            + tolerance
        )
        if not is_outlier.any():
            break
        flagged_round[inliers[is_outlier]] = flagged_round.max() + 1
    outliers = np.flatnonzero(flagged_round)
    return outliers + 1, flagged_round[outliers]


def _select_key_points(
    count: int, days: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    values = values / unit_scale(values)
    target_count = min(count, len(values))
    tolerance = _NOISE * np.abs(values).max()
    selected = [0, len(values) - 1][:target_count]
    while len(selected) < target_count:
        knots = np.sort(selected)
        distances = np.abs(values - np.interp(days, days[knots], values[knots]))
        distances[knots] = -np.inf
        selected.append(np.argmax(distances >= distances.max() - tolerance))
    return np.array(selected), np.arange(1, target_count + 1)
