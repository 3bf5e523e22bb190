"""Period-over-period changes and rolling statistics across each series' full history."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    datediff,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from seriesmill.functions.numbers import relative_change
from seriesmill.functions.text import or_empty
from seriesmill.limits import SUMMARY_ROWS
from seriesmill.operators.observations import series_date_window, get_latest_points

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The year-ago point may be up to this many days early, so that weekly and business-day series get a match.
_YEAR_AGO_SLACK_DAYS = 6


def period_changes(points: DataFrame) -> DataFrame:
    """Compute each point's period-over-period and year-over-year change. Relative changes are fractions."""
    value = col("value")
    prev_value = col("before")
    day_window = Window.partitionBy("series_id").orderBy("day")

    # The same date a year earlier is 365 or 366 days back, so two range frames avoid a self-join.
    def lag_by_days(days: int) -> Column:
        return last(struct("obs_date", "value")).over(
            day_window.rangeBetween(-days - _YEAR_AGO_SLACK_DAYS, -days)
        )

    spans_leap_day = datediff("obs_date", add_months("obs_date", -12)) == 366
    lag_cols = {
        "before": F.lag(value).over(day_window),
        "year_ago": when(spans_leap_day, lag_by_days(366)).otherwise(lag_by_days(365)),
    }
    return (
        points.withColumn("day", unix_date("obs_date"))
        .withColumns(lag_cols)
        .select(
            "series_id",
            "obs_date",
            "value",
            (value - prev_value).alias("change"),
            relative_change(value, prev_value).alias("relative_change"),
            col("year_ago.obs_date").alias("year_ago_date"),
            relative_change(value, col("year_ago.value")).alias("yearly_change"),
        )
    )


def rolling_statistics(points: DataFrame, window_rows: int = SUMMARY_ROWS) -> DataFrame:
    """Compute the mean, min, max, sample standard deviation and slope per step over the last ``window_rows`` points.

    Spark re-aggregates a sliding frame for every row. For a window this short, plain arithmetic on lag columns
    takes a third of the time.
    """
    if window_rows < 2:
        raise ValueError(f"a window needs at least 2 rows, not {window_rows}")
    window = series_date_window()
    value = col("value")
    size = col("window_size")
    lag_cols = {
        f"back_{lag}": F.lag(value, lag).over(window) for lag in range(1, window_rows)
    }
    values = [value, *map(col, lag_cols)]
    # Subtract the latest value to avoid losing precision on small differences between large values.
    offsets = [other - value for other in values]
    residuals = [zeroifnull(offset - col("mean_offset")) for offset in offsets]
    # Scale by the largest absolute offset to keep the squares within the range of a double.
    scale = greatest(*map(F.abs, offsets), lit(sys.float_info.min))
    sum_of_squares = sum(
        scaled * scaled
        for scaled in (residual / col("scale") for residual in residuals)
    )
    sum_of_products = sum(-lag * residual for lag, residual in enumerate(residuals))
    return (
        points.withColumns(
            {
                "window_size": least(row_number().over(window), lit(window_rows)),
                **lag_cols,
            }
        )
        .withColumns(
            {"mean_offset": sum(map(zeroifnull, offsets)) / size, "scale": scale}
        )
        .select(
            "series_id",
            "obs_date",
            size,
            (value + col("mean_offset")).alias("mean"),
            least(*values).alias("low"),
            greatest(*values).alias("high"),
            (col("scale") * sqrt(try_divide(sum_of_squares, size - 1))).alias(
                "deviation"
            ),
            try_divide(sum_of_products, (size**3 - size) / 12).alias("slope"),
        )
    )


def top_movers(catalog: DataFrame, points: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` series with the largest latest relative change, per frequency label and direction."""
    change = col("relative_change")
    latest = (
        get_latest_points(points, 2)
        .groupBy("series_id")
        .agg(
            F.max("obs_date").alias("obs_date"),
            max_by("value", "obs_date").alias("value"),
            min_by("value", "obs_date").alias("previous_value"),
        )
        .withColumn(
            "relative_change", relative_change(col("value"), col("previous_value"))
        )
        .where(change != 0)
    )
    rank_window = Window.partitionBy("frequency", "direction").orderBy(
        F.abs(change).desc(), "series_id"
    )
    return (
        latest.join(_frequencies(catalog), "series_id")
        .withColumn("direction", when(change > 0, "up").otherwise("down"))
        .select(
            "frequency",
            "direction",
            row_number().over(rank_window).alias("place"),
            *latest.columns,
        )
        .where(col("place") <= top_n)
    )


def approx_change_quantiles(
    catalog: DataFrame,
    points: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of relative period-over-period changes per frequency label, using a mergeable sketch."""
    change = relative_change(col("value"), F.lag("value").over(series_date_window()))
    changes = points.select("series_id", change.alias("move")).where(
        col("move").isNotNull()
    )
    estimates = percentile_approx(
        "move", [percentile / 100 for percentile in percentiles], round(1 / rank_error)
    )
    return (
        changes.join(_frequencies(catalog), "series_id")
        .groupBy("frequency")
        .agg(count("*").alias("move_count"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .select(
            "frequency",
            get(lit(list(percentiles)), "index").alias("percentile"),
            "move_count",
            "estimate",
        )
    )


def _frequencies(catalog: DataFrame) -> DataFrame:
    return catalog.select("series_id", or_empty("frequency").alias("frequency"))
