"""Revision metrics that measure the reliability of each series' first-release values."""

from bisect import bisect_left, bisect_right

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, signum, struct, when

from seriesmill.analytics.per_series import annotate_points
from seriesmill.functions.numbers import decimal_number
from seriesmill.operators.observations import filter_valid_dates
from seriesmill.skew.hot_keys import estimate_salt_buckets
from seriesmill.skew.ordering import OrderedGroups, running_max
from seriesmill.storage.scratch import checkpointed

_KEYS = ["series_id", "obs_date"]
_PREDECESSOR = "before struct<obs_date: date, final_at: timestamp_ntz, final: double>"
_PREDECESSOR_FIELDS = np.dtype(
    [
        ("obs_date", "datetime64[D]"),
        ("final_at", "datetime64[us]"),
        ("final", "float64"),
    ]
)


def first_release_reliability(history: DataFrame) -> DataFrame:
    """Compute first-release revision counts, mean revisions and direction reversals per series.

    A date's first release is its earliest numeric value. It is compared only if the final value is numeric and comes
    from a later fetch. Change is measured from the latest earlier date known at release time, and counts as reversed
    if its sign at release time is opposite to its sign in the final values.
    """
    dates, superseded = _build_dates_and_vintages(history)
    release, final = col("release"), col("final")
    is_comparable = final["value"].isNotNull() & (
        final["fetched_at"] > release["fetched_at"]
    )
    candidates = dates.select(
        *_KEYS,
        "known_at",
        when(is_comparable, release["fetched_at"]).alias("released_at"),
        release["value"].alias("first"),
        final["fetched_at"].alias("final_at"),
        final["value"].alias("final"),
    )
    input_cols = ["obs_date", "known_at", "released_at", "final_at", "final"]
    compared = annotate_points(
        candidates, _predecessors, input_cols, _PREDECESSOR, divide=False
    )

    # As-of join: union each release with its predecessor's vintages to find the predecessor's value at release time.
    prev_finalized_later = (col("before.final_at") > col("released_at")).alias(
        "before_came_later"
    )
    timeline = compared.select(
        "series_id",
        "before.obs_date",
        col("released_at").alias("fetched_at"),
        struct(
            "first", "final", col("before.final").alias("before"), prev_finalized_later
        ).alias("compared"),
    ).unionByName(superseded, allowMissingColumns=True)
    groups = OrderedGroups.of(checkpointed(timeline), _KEYS, ["fetched_at", "compared"])
    as_of_df = groups.scan(
        standing=running_max(when(col("compared").isNull(), _vintage_struct()))
    ).rows()
    first = col("compared.first")
    last = col("compared.final")
    prev_final = col("compared.before")
    prev_at_release = when(
        col("compared.before_came_later"), col("standing.value")
    ).otherwise(prev_final)
    is_reversed = signum(first - prev_at_release) * signum(last - prev_final) < 0
    return (
        as_of_df.where(col("compared").isNotNull())
        .groupBy("series_id")
        .agg(
            count("*").alias("compared_count"),
            count_if(last != first).alias("revised_count"),
            avg(last - first).alias("mean_revision"),
            avg(F.abs(last - first)).alias("mean_abs_revision"),
            count_if(is_reversed).alias("reversed_count"),
        )
    )


def _build_dates_and_vintages(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per date, partitioned by series, and vintages covering every value change before the final one.

    Non-skewed series are shuffled once, then deduplicated and aggregated within their partition. Hot keys are
    aggregated across tasks instead, and repartitioned by series only once reduced to one row per date.
    """
    value = col("value")
    observations = filter_valid_dates(history).select(
        *_KEYS,
        "fetched_at",
        "record_id",
        decimal_number(col("value_raw")).alias("value"),
    )
    date_aggs = {
        "known_at": F.min("fetched_at"),
        "release": F.min(when(value.isNotNull(), _vintage_struct())),
        "final": F.max(_vintage_struct()),
    }
    salt_buckets = estimate_salt_buckets(history.select("series_id"), ["series_id"])
    non_skewed = (
        observations if salt_buckets is None else observations.where(salt_buckets == 1)
    )

    fetch_window = Window.partitionBy(*_KEYS).orderBy("fetched_at")
    full_window = fetch_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_final = col("fetched_at").eqNullSafe(col("final.fetched_at"))
    vintages = checkpointed(
        _get_vintages(non_skewed.repartition("series_id"))
        .withColumns(
            {name: aggregate.over(full_window) for name, aggregate in date_aggs.items()}
        )
        .withColumn("is_repeat", lag(value).over(fetch_window) == value)
        .where(is_final | ~col("is_repeat").eqNullSafe(True))
        .drop("is_repeat")
    )
    dates = vintages.where(is_final).select(*_KEYS, *date_aggs)
    superseded = vintages.where(~is_final).drop(*date_aggs)
    if salt_buckets is None:
        return dates, superseded
    hot_vintages = checkpointed(_get_vintages(observations.where(salt_buckets > 1)))
    hot_dates = hot_vintages.groupBy(*_KEYS).agg(
        *(aggregate.alias(name) for name, aggregate in date_aggs.items())
    )
    return dates.unionByName(
        hot_dates.repartition("series_id")
    ), superseded.unionByName(hot_vintages)


def _get_vintages(df: DataFrame) -> DataFrame:
    """Deduplicate to one value per series, date and fetch, keeping the highest ``record_id``."""
    latest_value = F.max(struct("record_id", "value"))["value"]
    return df.groupBy(*_KEYS, "fetched_at").agg(latest_value.alias("value"))


def _vintage_struct() -> Column:
    return struct("fetched_at", "value")


def _predecessors(
    days: np.ndarray,
    known_at: np.ndarray,
    released_at: np.ndarray,
    final_at: np.ndarray,
    final: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the latest earlier date known at each release, falling back to the date itself (a change of zero).

    Candidates form a monotonic stack ordered by ``known_at``: each date evicts earlier dates known at the same time
    or later. Each predecessor includes its final vintage; a missing value is NaN here and never counts as a reversal.
    """
    has_release = ~np.isnat(released_at)
    prev_indices = np.arange(len(days))
    stack, stack_times = [], []
    for i, (known, release) in enumerate(
        zip(known_at.view(np.int64).tolist(), released_at.view(np.int64).tolist())
    ):
        if depth := bisect_right(stack_times, release):
            prev_indices[i] = stack[depth - 1]
        evict_from = bisect_left(stack_times, known)
        stack[evict_from:], stack_times[evict_from:] = [i], [known]
    records = np.empty(len(days), _PREDECESSOR_FIELDS)
    records["obs_date"], records["final_at"], records["final"] = days, final_at, final
    return np.flatnonzero(has_release), records[prev_indices[has_release]]
