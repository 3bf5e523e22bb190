"""Streaming jobs that monitor source API call rates and outages per account."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag, window

from seriesmill import status
from seriesmill.limits import CALLS_PER_MINUTE
from seriesmill.skew.joins import skew_join
from seriesmill.storage.scratch import checkpoint_with_metrics
from seriesmill.storage.tables import KeyedTable
from seriesmill.streaming.runner import (
    RunningJob,
    StreamOptions,
    deduplicate_stream,
    start,
)

INCIDENT_GAP = timedelta(minutes=5)

_RATE_SCHEMA = (
    "account_id bigint, window_start timestamp_ntz, call_count bigint, failed_count bigint, "
    "throttled_count bigint, over_limit boolean"
)
_FAILURE_SCHEMA = (
    "account_id bigint, slot timestamp_ntz, series_id string, first_at timestamp_ntz, last_at timestamp_ntz, "
    "call_count bigint, no_reply_count bigint"
)


def track_source_rate(
    payloads: DataFrame,
    options: StreamOptions,
    calls_per_minute: int = CALLS_PER_MINUTE,
) -> RunningJob:
    """Count calls per account in one-minute windows that slide every 30 seconds, and write the ``rates`` table.

    The aggregation has no watermark, so late calls are always counted. Each batch upserts the windows it changed.
    """
    keys = ["account_id", "window_start"]
    table = KeyedTable(
        payloads.sparkSession, f"{options.folder}/rates", _RATE_SCHEMA, keys
    )
    count_aggs = {
        "call_count": count("*"),
        "failed_count": count_if(~status.http_succeeded()),
        "throttled_count": count_if(col("http_status") == status.TOO_MANY_REQUESTS),
    }
    calls_df = payloads.select("payload_id", "account_id", "fetched_at", "http_status")
    rates_df = (
        deduplicate_stream(calls_df, ["payload_id"], options)
        .withColumn(
            "window_start", window("fetched_at", "60 seconds", "30 seconds")["start"]
        )
        .groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in count_aggs.items()))
        .withColumn("over_limit", col("call_count") > calls_per_minute)
    )
    return RunningJob(start(rates_df, table.commit, options, "update"), table.read)


def track_source_outages(
    payloads: DataFrame, options: StreamOptions, gap: timedelta = INCIDENT_GAP
) -> RunningJob:
    """Sessionize each account's failed calls into incidents, with at most ``gap`` between consecutive failures.

    The state holds aggregates per account, series and time slot. Each batch upserts the changed aggregates into the
    ``failures`` table, and adjacent slots are merged on read. As a result, late calls can always extend or merge
    incidents, distinct series counts are exact, and earlier batches are never reprocessed.
    """
    table = _failures_table(payloads.sparkSession, options.folder)
    failed_calls_df = payloads.where(~status.http_succeeded()).drop(
        "kind", "body", "error_text"
    )
    failure_stats_df = (
        deduplicate_stream(failed_calls_df, ["payload_id"], options)
        .withColumn(
            "slot",
            window("fetched_at", f"{gap // timedelta(microseconds=1)} microseconds")[
                "start"
            ],
        )
        .groupBy(*table.keys)
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("call_count"),
            count_if(col("http_status").isNull()).alias("no_reply_count"),
        )
    )
    read_result = partial(read_incidents, payloads.sparkSession, options.folder, gap)
    return RunningJob(
        start(failure_stats_df, table.commit, options, "update"), read_result
    )


def read_incidents(
    spark: SparkSession, folder: str, gap: timedelta = INCIDENT_GAP
) -> DataFrame:
    """Read the incidents recorded by a :func:`track_source_outages` job with the same ``folder`` and ``gap``.

    A slot is no longer than ``gap``, so it belongs to a single incident and only slots need sorting. Each account's
    window partition has at most one row per slot, regardless of how many calls failed.
    """
    failures_df, metrics = checkpoint_with_metrics(
        _failures_table(spark, folder).read(), rows=count("*")
    )
    slot_keys = ("account_id", "slot")
    time_range_aggs = F.min("first_at").alias("first_at"), F.max("last_at").alias(
        "last_at"
    )
    account_window = Window.partitionBy("account_id").orderBy("slot")
    slot_incidents_df = (
        failures_df.groupBy(*slot_keys)
        .agg(*time_range_aggs)
        .withColumn(
            "opens", col("first_at") > lag("last_at").over(account_window) + gap
        )
        .select(*slot_keys, count_if("opens").over(account_window).alias("incident_no"))
    )
    return (
        skew_join(
            failures_df,
            slot_incidents_df,
            slot_keys,
            ["series_id"],
            "inner",
            metrics["rows"],
        )
        .groupBy("account_id", "incident_no")
        .agg(
            *time_range_aggs,
            F.sum("call_count").alias("call_count"),
            F.sum("no_reply_count").alias("no_reply_count"),
            count_distinct("series_id").alias("series_count"),
        )
        .drop("incident_no")
    )


def _failures_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/failures",
        _FAILURE_SCHEMA,
        ["account_id", "slot", "series_id"],
    )
