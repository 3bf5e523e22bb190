"""Calendar-based analytics: resampling, missing value imputation, gap detection and staleness checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    date_sub,
    datediff,
    desc,
    greatest,
    inline,
    lag,
    last,
    lit,
    lower,
    max_by,
    median,
    regexp_substr,
    row_number,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
    year,
)

from seriesmill.functions.dates import (
    month_number,
    quarter_number,
    week_number,
    weekday_number,
)
from seriesmill.operators import observations
from seriesmill.operators.observations import series_date_window

GRAINS = ("month", "quarter", "year")
CADENCES = ("daily", "weekly", "monthly", "quarterly", "annual")


def resample_series(points: DataFrame) -> DataFrame:
    """Return each series' count, mean, min, max and closing value per non-empty month, quarter and year."""
    periods = array(*(struct(lit(grain), trunc("obs_date", grain)) for grain in GRAINS))
    # The window partitions by series before each point is exploded into three rows, so the groupBy needs no shuffle.
    # Unlike a repartition, it preserves the partition sizing of input that is already partitioned by series.
    return (
        points.withColumn("point_no", row_number().over(series_date_window()))
        .select("*", inline(periods).alias("grain", "period_start"))
        .groupBy("series_id", "grain", "period_start")
        .agg(
            F.count("*").alias("point_count"),
            avg("value").alias("mean"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            max_by("value", "point_no").alias("closing_value"),
        )
    )


def fill_missing_values(dated_rows: DataFrame) -> DataFrame:
    """Add two imputed value columns: ``carried`` (forward fill) and ``interpolated`` (linear interpolation)."""
    non_null_point = when(col("value").isNotNull(), struct("obs_date", "value"))

    # Use an expanding frame in both directions; Spark would rescan a shrinking one for every row.
    def last_non_null(order: Column) -> Column:
        window = (
            Window.partitionBy("series_id")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return last(non_null_point, ignorenulls=True).over(window)

    before, after = col("before"), col("after")
    fraction = try_divide(
        datediff("obs_date", "before.obs_date"),
        datediff("after.obs_date", "before.obs_date"),
    )
    interpolated = before["value"] + (after["value"] - before["value"]) * fraction
    return (
        dated_rows.withColumns(
            {
                "before": last_non_null(asc("obs_date")),
                "after": last_non_null(desc("obs_date")),
            }
        )
        .withColumns(
            {
                "carried": before["value"],
                "interpolated": coalesce("value", interpolated),
            }
        )
        .drop("before", "after")
    )


def series_gaps(catalog: DataFrame, dated_rows: DataFrame) -> DataFrame:
    """Find consecutive dates with whole periods missing at the series' frequency. Daily gaps exclude weekends."""
    cadence = regexp_substr(lower("frequency"), lit(rf"\A(?:{'|'.join(CADENCES)})"))
    cadences = catalog.select("series_id", cadence.alias("cadence")).where(
        col("cadence").isNotNull()
    )
    prev_date = col("gap_after")
    next_date = col("gap_before")
    missing_by_cadence = {
        "daily": weekday_number(date_sub(next_date, 1)) - weekday_number(prev_date),
        "weekly": week_number(next_date) - week_number(prev_date) - 1,
        "monthly": month_number(next_date) - month_number(prev_date) - 1,
        "quarterly": quarter_number(next_date) - quarter_number(prev_date) - 1,
        "annual": year(next_date) - year(prev_date) - 1,
    }
    missing_count = coalesce(
        *(
            when(col("cadence") == name, count)
            for name, count in missing_by_cadence.items()
        )
    )
    return (
        dated_rows.select(
            "series_id", lag("obs_date").over(series_date_window()), "obs_date"
        )
        .toDF("series_id", "gap_after", "gap_before")
        .join(cadences, "series_id")
        .withColumn("missing_periods", missing_count.cast("int"))
        .where(col("missing_periods") > 0)
    )


def stale_series(
    history: DataFrame, grace_days: int = 30, missed_releases: int = 3
) -> DataFrame:
    """Flag stale series by comparing the last point's age, as of the latest fetch, to the median gap between points."""
    as_of_date = history.agg(to_date(F.max("fetched_at"))).scalar()
    gap_stats = (
        observations.points(history)
        .withColumn(
            "gap", datediff("obs_date", lag("obs_date").over(series_date_window()))
        )
        .where(col("gap").isNotNull())
        .groupBy("series_id")
        .agg(
            median("gap").alias("usual_gap_days"), F.max("obs_date").alias("last_date")
        )
    )
    max_age_days = greatest(lit(grace_days), missed_releases * col("usual_gap_days"))
    return (
        gap_stats.withColumn("age_days", datediff(as_of_date, "last_date"))
        .withColumn("is_stale", col("age_days") > max_age_days)
        .join(
            history.groupBy("series_id").agg(
                F.max("fetched_at").alias("last_fetched_at")
            ),
            "series_id",
        )
    )
