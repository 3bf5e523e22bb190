"""Stored observations: typing them, settling revisions, ordering and limiting.

Two views of the history underlie most jobs. The *current row* of a series and date text is the one fetched
last. A *point* is a current row with a real date and a number for a value.

Current rows come from an aggregation on ``(series_id, date)``, for which a long history is dealt by series to
tasks of a bounded size. The rows of a hot series are combined before they are shuffled, so neither a
much-fetched series nor a much-revised date gathers in one task. After it a series has at most one point per
calendar day, 36,525 a century and under 3.7 million in all, however many rows the table holds. That bound is
what makes it safe to partition points by series. Unchecked date text has no such bound and is never
partitioned that way without a limit or a split.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from seriesmill.functions.dates import is_valid_date, month_number, real_date
from seriesmill.functions.numbers import decimal_number, is_decimal_number
from seriesmill.functions.text import or_empty
from seriesmill.limits import FETCH_LIMIT, NEWEST_FIRST, check_selection
from seriesmill.skew.ordering import OrderedGroups, running_count, total_count
from seriesmill.skew.portions import KeyPartitioner
from seriesmill.storage.scratch import checkpointed

# The source's sentinel for a missing value.
MISSING_MARKER = "."

_VERSION_COLUMNS = ("fetched_at", "record_id", "value_raw")


def value_state(value: Column, value_raw: Column) -> Column:
    """Classify a value as ``number``, ``missing`` (null or the missing marker) or ``junk`` (unparseable)."""
    is_missing = value_raw.isNull() | (value_raw == MISSING_MARKER)
    return (
        when(value.isNotNull(), "number").when(is_missing, "missing").otherwise("junk")
    )


def clean_observations(history: DataFrame) -> DataFrame:
    """Add ``date``, ``obs_date``, ``value`` and ``value_state`` to every row, without deduplicating."""
    return history.withColumns(
        {
            "date": or_empty("date_raw"),
            "obs_date": real_date(col("date_raw")),
            "value": decimal_number(col("value_raw")),
        }
    ).withColumn("value_state", value_state(col("value"), col("value_raw")))


def current_rows(history: DataFrame, divide: bool = True) -> DataFrame:
    """Return the most recently fetched row per series and date string, even if its value is missing.

    Pass ``divide=False`` if the history is already partitioned.
    """
    rows = history.withColumn("date", or_empty("date_raw"))
    deduplicate = partial(_get_latest_per_date, date="date")
    return (
        KeyPartitioner.of(history, "series_id").reduce(rows, deduplicate)
        if divide
        else deduplicate(rows)
    )


def filter_valid_dates(history: DataFrame) -> DataFrame:
    """Keep rows with a valid calendar date and add the parsed date as ``obs_date``."""
    date_raw = col("date_raw")
    return history.where(is_valid_date(date_raw)).withColumn(
        "obs_date", date_raw.try_cast("date")
    )


def get_current_dated_rows(history: DataFrame) -> DataFrame:
    """Return ``(series_id, obs_date, value)`` for current rows with a valid date. The value may be null."""
    return _get_current_rows_by_day(history).select("series_id", "obs_date", "value")


def points(history: DataFrame) -> DataFrame:
    """Return ``(series_id, obs_date, value)`` for current rows with a valid date and a numeric value."""
    value_raw = col("value_raw")
    numeric_rows = _get_current_rows_by_day(history).where(is_decimal_number(value_raw))
    return numeric_rows.select(
        "series_id", "obs_date", value_raw.try_cast("double").alias("value")
    )


def series_date_window() -> WindowSpec:
    """Return a per-series window in ascending date order, for data with one row per series and valid date.

    Partition size is bounded by the calendar. Even a series that accounts for a third of the stored rows has
    at most 36,525 rows per century once duplicates and superseded revisions are removed.
    """
    return Window.partitionBy("series_id").orderBy("obs_date")


def get_latest_points(series_points: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` points per series, ranked by ``pos`` (1 is the latest)."""
    newest_first = Window.partitionBy("series_id").orderBy(desc("obs_date"))
    return series_points.withColumn("pos", row_number().over(newest_first)).where(
        col("pos") <= count
    )


def monthly_changes(series_points: DataFrame) -> DataFrame:
    """Return ``(series_id, month, change)``: each month's last value minus the previous calendar month's."""
    month = col("month")
    window = series_date_window()
    change = when(
        lag(month).over(window) == month - 1, col("value") - lag("value").over(window)
    )
    return (
        series_points.withColumn("month", month_number("obs_date"))
        .withColumn("closes_month", ~lead(month).over(window).eqNullSafe(month))
        .where("closes_month")
        .select("series_id", "month", change.alias("change"))
        .where(col("change").isNotNull())
    )


def order_observations(current: DataFrame) -> DataFrame:
    """Add the row numbers ``pos_asc`` and ``pos_desc`` within each series, ordered by date string."""
    # Checkpoint so that hot key detection and the hot and non-hot branches don't each re-aggregate the history.
    groups = OrderedGroups.of(checkpointed(current), ["series_id"], ["date"])
    numbered = groups.scan(pos_asc=running_count(), row_count=total_count()).rows()
    pos_desc = col("row_count") - col("pos_asc") + 1
    positions = {
        "pos_desc": pos_desc.cast("int"),
        "pos_asc": col("pos_asc").cast("int"),
    }
    return numbered.withColumns(positions).drop("row_count")


def top_observations(
    current: DataFrame, limit: int = FETCH_LIMIT, sort_order: str = NEWEST_FIRST
) -> DataFrame:
    """Return the first ``limit`` current rows per series, sorted by date string and numbered by ``pos``.

    Spark applies a window group limit before the shuffle only up to a configured threshold. Larger limits
    use the skew-aware row numbering instead, which splits large series across tasks.
    """
    check_selection(limit, sort_order)
    if limit <= int(
        current.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        date_order = desc("date") if sort_order == NEWEST_FIRST else asc("date")
        ranked = current.withColumn(
            "pos",
            row_number().over(Window.partitionBy("series_id").orderBy(date_order)),
        )
    else:
        ranked = order_observations(current).select(
            *current.columns, col(f"pos_{sort_order}").alias("pos")
        )
    return ranked.where(col("pos") <= limit)


def count_observations(
    catalog: DataFrame, current: DataFrame, limit: int = FETCH_LIMIT
) -> DataFrame:
    """Count stored rows, rows a fetch returns, and returned rows with a null value for each catalog series."""
    rows = checkpointed(
        current.select("series_id", "date", col("value").isNull().alias("is_missing"))
    )
    stored_counts = rows.groupBy("series_id").agg(F.count("*").alias("stored_count"))
    fetch_counts = (
        top_observations(rows, limit)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("observation_count"),
            count_if("is_missing").alias("missing_count"),
        )
    )
    return (
        catalog.select("series_id", "title")
        .join(stored_counts.join(fetch_counts, "series_id"), "series_id", "left")
        .fillna(0)
    )


def _get_current_rows_by_day(history: DataFrame) -> DataFrame:
    """Return current rows with a valid date. A large history is partitioned by series for downstream windows."""
    deduplicate = partial(_get_latest_per_date, date="obs_date")
    rows = filter_valid_dates(history).select(
        "series_id", "obs_date", *_VERSION_COLUMNS
    )
    return deduplicate(
        KeyPartitioner.of(history, "series_id").gather(rows, deduplicate)
    )


def _get_latest_per_date(rows: DataFrame, date: str) -> DataFrame:
    latest_version = F.max(struct(*_VERSION_COLUMNS))
    latest_rows = (
        rows.groupBy("series_id", date)
        .agg(latest_version.alias("newest"))
        .select("series_id", date, "newest.*")
    )
    return latest_rows.withColumn("value", decimal_number(col("value_raw")))
