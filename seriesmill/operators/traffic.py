"""Request traffic metrics, source failure reporting and rate-limited fetch scheduling."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from seriesmill import status
from seriesmill.functions.dates import micros_between
from seriesmill.limits import CALLS_PER_FETCH, CALLS_PER_MINUTE
from seriesmill.operators.payloads import judge_payloads
from seriesmill.operators.requests import valid_requests
from seriesmill.skew.ordering import OrderedGroups, running_count, running_max

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def schedule_fetches(
    requests: DataFrame, calls_per_minute: int = CALLS_PER_MINUTE
) -> DataFrame:
    """Assign each valid request the earliest start time that keeps its account within the source's rate limit.

    A fetch starts at its request time or one interval after the previous fetch, whichever is later. In closed form,
    ``start[n] = n * interval + max(requested_at[k] - k * interval)`` over ``k <= n``. The schedule therefore needs
    only a running count and a running maximum, both of which can be split across partitions for a skewed account.
    """
    interval = lit(
        timedelta(microseconds=math.ceil(60e6 * CALLS_PER_FETCH / calls_per_minute))
    )
    requested_at = col("requested_at")
    queue_offset = col("queue_pos") * interval
    return (
        OrderedGroups.of(
            valid_requests(requests), ["account_id"], ["requested_at", "request_id"]
        )
        .scan(queue_pos=running_count())
        .scan(origin=running_max(requested_at - queue_offset))
        .rows()
        .withColumn("start_at", col("origin") + queue_offset)
        .withColumn("wait_micros", micros_between(requested_at, col("start_at")))
        .select(
            "request_id",
            "account_id",
            "series_id",
            "queue_pos",
            "start_at",
            "wait_micros",
        )
    )


def source_failure_report(payloads: DataFrame) -> DataFrame:
    """Count calls and distinct series by day, kind and outcome, with each outcome's share of its day and kind."""
    outcome = (
        when(col("http_status") == status.TOO_MANY_REQUESTS, "throttled")
        .when(col("status") == status.SOURCE_ERROR, col("reason"))
        .when(col("status") == status.NOT_FOUND, "empty")
        .when(status.is_ok(), "sound")
        .otherwise("malformed")
    )
    calls = judge_payloads(payloads).select(
        "payload_id",
        "series_id",
        to_date("fetched_at").alias("fetch_date"),
        "kind",
        outcome.alias("outcome"),
    )
    daily_call_count = F.sum("call_count").over(
        Window.partitionBy("fetch_date", "kind")
    )
    return (
        calls.distinct()
        .groupBy("fetch_date", "kind", "outcome")
        .agg(
            count("*").alias("call_count"),
            count_distinct("series_id").alias("series_count"),
        )
        .withColumn("share", col("call_count") / daily_call_count)
    )


def approx_distinct_series(requests: DataFrame) -> DataFrame:
    """Count valid requests and estimate the number of distinct series requested per day, per week and overall.

    One HyperLogLog sketch is built per day; weekly and overall estimates merge the daily sketches.
    """
    daily_sketches = (
        valid_requests(requests)
        .groupBy(to_date("requested_at").alias("day"))
        .agg(
            count("*").alias("requests"),
            hll_sketch_agg("series_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "all": lit(None).cast("date"),
    }
    periods = array(
        *(
            struct(lit(grain).alias("grain"), start.alias("start"))
            for grain, start in period_starts.items()
        )
    )
    return (
        daily_sketches.select("*", inline(periods))
        .groupBy("grain", "start")
        .agg(
            coalesce("start", F.min("day")).alias("period_start"),
            F.sum("requests").alias("request_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("series_estimate"),
        )
        .drop("start")
    )


def approx_popular_series(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the series with at least ``min_share`` of valid requests. None below ``0.8 * min_share`` is included.

    Uses a fixed-size frequent-items sketch instead of exact counts per series. The sketch is sized to keep its
    error below ``0.1 * min_share``, and the threshold is the midpoint of the two bounds.
    """
    max_candidates = math.ceil(1 / (0.8 * min_share))
    top_k = call_function(
        "approx_top_k",
        col("series_id"),
        lit(max_candidates),
        lit(math.ceil(50 / min_share)),
    )
    return (
        valid_requests(requests)
        .agg(count("*").alias("total_requests"), top_k.alias("top"))
        .select(inline("top").alias("series_id", "request_estimate"), "total_requests")
        .where(col("request_estimate") >= 0.9 * min_share * col("total_requests"))
    )
