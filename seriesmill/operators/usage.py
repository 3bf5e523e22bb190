"""Usage and latency metrics for recorded language model calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from seriesmill.functions.dates import micros_between
from seriesmill.operators.summaries import call_succeeded
from seriesmill.skew.joins import skew_join
from seriesmill.skew.ordering import OrderedGroups, running_count, total_count
from seriesmill.storage.scratch import checkpointed, checkpoint_with_metrics

_GROUP_KEYS = ["call_date", "model_name"]
_SUBJECT_KEYS = ["is_request", "subject_id"]


def model_usage_report(
    calls: DataFrame, requests: DataFrame, documents: DataFrame
) -> DataFrame:
    """Report calls, failures, orphans, answers, retries, wasted calls and exact latency percentiles by day and model.

    A call's subject is its summary request, falling back to its document; an orphan has neither. A subject's answer
    is its first successful call. Calls after the first attempt, up to and including the answer, count as retries.
    Calls after the answer count as wasted.
    """
    subject_calls, metrics = checkpoint_with_metrics(
        _with_subjects(calls, requests, documents), rows=count("*")
    )
    call = col("call")
    first_success = col("answer")
    is_orphan = col("asked_at").isNull()
    first_calls = (
        subject_calls.where(~is_orphan)
        .groupBy(*_SUBJECT_KEYS)
        .agg(
            F.min(call).alias("first"),
            F.min(when(col("succeeded"), call)).alias("answer"),
        )
    )
    enriched_calls = checkpointed(
        skew_join(
            subject_calls,
            first_calls,
            _SUBJECT_KEYS,
            ["call"],
            row_count=metrics["rows"],
        )
    )
    counts = enriched_calls.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("call_count"),
        count_if(~col("succeeded")).alias("failed_count"),
        count_if(is_orphan).alias("orphan_count"),
        count_if(call == first_success).alias("answer_count"),
        count_if(
            (call > col("first")) & (first_success.isNull() | (call <= first_success))
        ).alias("retry_count"),
        count_if(call > first_success).alias("wasted_count"),
    )
    latency = micros_between(col("asked_at"), call["finished_at"]).alias("wait")
    latencies = enriched_calls.where(call == first_success).select(
        *_GROUP_KEYS, latency, "call.call_id"
    )
    percentiles = (
        OrderedGroups.of(latencies, _GROUP_KEYS, ["wait", "call_id"])
        .scan(rank=running_count(), size=total_count())
        .rows()
        .groupBy(*_GROUP_KEYS)
        .agg(
            _percentile(50).alias("median_wait_micros"),
            _percentile(95).alias("p95_wait_micros"),
        )
    )
    return counts.join(percentiles, _GROUP_KEYS, "left")


def _with_subjects(
    calls: DataFrame, requests: DataFrame, documents: DataFrame
) -> DataFrame:
    calls = calls.withColumn("succeeded", call_succeeded()).drop(
        "reply_text", "error_text"
    )
    # Half of the calls have no summary_id and the rest have no document_id, so null is a hot key in both joins.
    calls_with_requests, metrics = checkpoint_with_metrics(
        skew_join(
            calls,
            requests.select("summary_id", "received_at").distinct(),
            "summary_id",
            ["call_id"],
        ),
        rows=count("*"),
    )
    document_times = documents.select("document_id", "saved_at")
    is_request = col("received_at").isNotNull()
    return skew_join(
        calls_with_requests,
        document_times,
        "document_id",
        ["call_id"],
        row_count=metrics["rows"],
    ).select(
        col("finished_at").cast("date").alias("call_date"),
        "model_name",
        "succeeded",
        struct("finished_at", "call_id").alias("call"),
        is_request.alias("is_request"),
        when(is_request, col("summary_id"))
        .otherwise(col("document_id"))
        .alias("subject_id"),
        coalesce("received_at", "saved_at").alias("asked_at"),
    )


def _percentile(percent: int) -> Column:
    """Return the given percentile of ``wait`` using the nearest-rank method."""
    return F.min(when(100 * col("rank") >= percent * col("size"), col("wait")))
