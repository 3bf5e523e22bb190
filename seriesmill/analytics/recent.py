"""Statistics and text summaries for the summary window: each series' latest current rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    first,
    format_string,
    lit,
    max_by,
    regr_slope,
    struct,
    when,
)

from seriesmill.functions.numbers import exact_text, relative_change
from seriesmill.functions.text import non_empty
from seriesmill.limits import SUMMARY_ROWS
from seriesmill.operators.documents import flatten_documents, summary_window
from seriesmill.operators.observations import top_observations

INSUFFICIENT_DATA = "insufficient_data"

# A slope is flat if it rounds to zero at four decimals; the margin classifies exact halfway values consistently.
FLAT_SLOPE = 0.000049999


def recent_trends(current: DataFrame, window_rows: int = SUMMARY_ROWS) -> DataFrame:
    """Compute each series' change, slope per step and direction from the non-null values in its summary window."""
    latest = col("latest.value")
    earliest = col("earliest.value")
    return _aggregate_window_stats(_window(current, window_rows)).select(
        "series_id",
        "value_count",
        col("latest.date").alias("latest_date"),
        latest.alias("latest_value"),
        col("earliest.date").alias("earliest_date"),
        earliest.alias("earliest_value"),
        (latest - earliest).alias("change"),
        relative_change(latest, earliest).alias("relative_change"),
        "slope",
        _direction().alias("direction"),
    )


def notable_observations(
    current: DataFrame, window_rows: int = SUMMARY_ROWS
) -> DataFrame:
    """Return one row per window observation and matching reason: ``high``, ``low``, ``largest_step`` or ``missing``.

    Steps are measured from the previous non-null value. Ties are broken by the latest date.
    """
    value = col("value")
    step = col("step")
    date = col("date")
    series_window = Window.partitionBy("series_id")
    lookback_window = series_window.orderBy(desc("date")).rowsBetween(
        1, Window.unboundedFollowing
    )

    def is_series_max(score: Column) -> Column:
        return score.isNotNull() & (
            struct(score, date) == F.max(struct(score, date)).over(series_window)
        )

    conditions = {
        "high": is_series_max(value),
        "low": is_series_max(-value),
        "largest_step": is_series_max(F.abs(step)),
        "missing": value.isNull(),
    }
    return (
        _window(current, window_rows)
        .withColumn(
            "step", value - first(value, ignorenulls=True).over(lookback_window)
        )
        .withColumn(
            "reasons",
            array(
                *(when(condition, reason) for reason, condition in conditions.items())
            ),
        )
        .select(
            "series_id",
            explode(array_compact("reasons")).alias("reason"),
            "date",
            "value",
            "step",
        )
        .withColumn("step", when(col("reason") == "largest_step", step))
    )


def narrative_summaries(
    catalog: DataFrame, current: DataFrame, window_rows: int = SUMMARY_ROWS
) -> DataFrame:
    """Return a template-based summary (no LLM) for every catalog series, along with the statistics it reports."""
    return _build_summaries(catalog, _window(current, window_rows))


def summarize_documents(
    documents: DataFrame, window_rows: int = SUMMARY_ROWS
) -> DataFrame:
    """Return template-based ``(series_id, summary)`` rows for fetched documents (one per series, newest first)."""
    recent_rows = flatten_documents(summary_window(documents, window_rows)).where(
        col("pos") > 0
    )
    metadata = documents.select("series_id", "series_info.title", "series_info.units")
    return _build_summaries(metadata, recent_rows).select("series_id", "summary")


def _window(current: DataFrame, window_rows: int) -> DataFrame:
    return top_observations(current.select("series_id", "date", "value"), window_rows)


def _build_summaries(metadata: DataFrame, recent_rows: DataFrame) -> DataFrame:
    return (
        metadata.join(_aggregate_window_stats(recent_rows), "series_id", "left")
        .fillna(0, ["value_count", "missing_count"])
        .withColumn("direction", _direction())
        .select(
            "series_id",
            "direction",
            *(
                col(stat)["date"].alias(f"{stat}_date")
                for stat in ("latest", "high", "low")
            ),
            "missing_count",
            _summary_text().alias("summary"),
        )
    )


def _aggregate_window_stats(recent_rows: DataFrame) -> DataFrame:
    value, recency = col("value"), -col("pos")

    def top_point_by(*sort_keys: Column) -> Column:
        return max_by(
            struct("date", "value"), when(value.isNotNull(), struct(*sort_keys))
        )

    return recent_rows.groupBy("series_id").agg(
        count(value).cast("int").alias("value_count"),
        count_if(value.isNull()).cast("int").alias("missing_count"),
        top_point_by(recency).alias("latest"),
        top_point_by(-recency).alias("earliest"),
        top_point_by(value, recency).alias("high"),
        top_point_by(-value, recency).alias("low"),
        regr_slope(value, recency).alias("slope"),
    )


def _direction() -> Column:
    slope = col("slope")
    return (
        when(slope.isNull(), INSUFFICIENT_DATA)
        .when(F.abs(slope) < FLAT_SLOPE, "flat")
        .when(slope > 0, "up")
        .otherwise("down")
    )


def _summary_text() -> Column:
    value_count = col("value_count")
    missing_count = col("missing_count")
    direction = col("direction")

    def format_stat(stat: str) -> Column:
        date_text = coalesce(
            concat(lit("on "), non_empty(col(stat)["date"])), lit("with no date")
        )
        return concat_ws(" ", exact_text(col(stat)["value"]), date_text)

    name = concat(lit("For "), coalesce(non_empty(col("title")), "series_id"))
    trend_text = (
        when(
            value_count + missing_count == 0,
            "there are no observations, and so insufficient data for a trend.",
        )
        .when(direction == INSUFFICIENT_DATA, "there is insufficient data for a trend.")
        .otherwise(format_string("the recent trend is %s.", direction))
    )
    opening = concat_ws(
        ", ", name, concat(lit("measured in "), non_empty(col("units"))), trend_text
    )
    latest = format_string("The latest value is %s.", format_stat("latest"))
    extremes = format_string(
        "The recent high is %s and the recent low is %s.",
        format_stat("high"),
        format_stat("low"),
    )
    missing = format_string(
        "A value is missing for %d of the recent observations.", missing_count
    )
    details = (
        when(value_count > 0, latest),
        when(value_count > 1, extremes),
        when(missing_count > 0, missing),
    )
    return concat_ws(" ", opening, *details)
