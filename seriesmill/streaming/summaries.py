"""Streaming jobs that summarise submitted documents and track response latency."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, struct, when

from seriesmill import status
from seriesmill.functions.dates import micros_between
from seriesmill.models.base import TextModel
from seriesmill.operators.summaries import call_succeeded
from seriesmill.plans.summarize import summary_outcomes
from seriesmill.storage.tables import AppendTable
from seriesmill.streaming.runner import (
    RunningJob,
    StreamOptions,
    deduplicate_stream,
    start,
)

ANSWER_TIMEOUT = timedelta(seconds=30)

_OUTCOME_SCHEMA = (
    "summary_id bigint, received_at timestamp_ntz, kind string, status string, ref_code int, detail string, "
    "prompt string, summary string"
)
_ARRIVAL_KEYS = ("summary_id", "received_at")
_CALL_STATS_SCHEMA = (
    "summary_id bigint, received_at timestamp_ntz, call_count bigint, "
    "answer struct<finished_at: timestamp_ntz, call_id: bigint>"
)


def summarize_requests(
    requests: DataFrame, model: TextModel, options: StreamOptions
) -> RunningJob:
    """Write one summary or rejection per request to the ``outcomes`` table.

    Model responses are persisted first, so replayed batches and duplicate documents don't call the model again.
    """
    table = AppendTable(
        requests.sparkSession, f"{options.folder}/outcomes", _OUTCOME_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(
            summary_outcomes(batch_df, model, f"{options.folder}/answers"), batch_id
        )

    return RunningJob(
        start(
            deduplicate_stream(requests, ["summary_id"], options), write_batch, options
        ),
        table.read,
    )


def track_summary_waits(
    requests: DataFrame,
    calls: DataFrame,
    options: StreamOptions,
    patience: timedelta = ANSWER_TIMEOUT,
    lanes: int = 8,
) -> RunningJob:
    """Track each request's latency and whether a model call answered it within the ``patience`` timeout.

    A stream-stream outer join would require a watermark and drop late rows. An inner join needs no watermark: it
    buffers both sides in the state store and matches calls to requests in any arrival order. Each batch appends its
    requests and matches to the ``tallies`` table, which is aggregated on read. The join key is salted into ``lanes``
    buckets to spread one request's calls across tasks; do not change ``lanes`` when resuming a job.
    """
    table = _call_stats_table(requests.sparkSession, options.folder)
    requests = requests.select(*_ARRIVAL_KEYS)
    answer = when(call_succeeded(), struct("finished_at", "call_id")).alias("answer")
    calls = calls.where(col("summary_id").isNotNull()).select(
        "summary_id", "call_id", "finished_at", answer
    )
    salted_requests_df = deduplicate_stream(
        requests, ["summary_id"], options
    ).withColumn("lane", explode(lit([*range(lanes)])))
    salted_calls_df = deduplicate_stream(calls, ["call_id"], options).withColumn(
        "lane", pmod(F.hash("call_id"), lanes)
    )
    latency = micros_between(col("received_at"), col("finished_at"))
    on_time_df = salted_requests_df.join(salted_calls_df, ["summary_id", "lane"]).where(
        latency.between(0, patience // timedelta(microseconds=1))
    )
    events_df = on_time_df.select(*_ARRIVAL_KEYS, lit(1).alias("call_count"), "answer")
    events_df = events_df.unionByName(
        requests.withColumn("call_count", lit(0)), allowMissingColumns=True
    )
    query = start(
        events_df,
        lambda batch_df, batch_id: table.commit(
            _aggregate_call_stats(batch_df), batch_id
        ),
        options,
    )
    return RunningJob(
        query, partial(read_summary_waits, requests.sparkSession, options.folder)
    )


def read_summary_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current outcome of each request from the :func:`track_summary_waits` job in ``folder``."""
    answer = col("answer")
    outcome = when(answer.isNotNull(), status.ANSWERED).when(
        col("call_count") > 0, status.FAILED
    )
    return _aggregate_call_stats(_call_stats_table(spark, folder).read()).select(
        "summary_id",
        outcome.otherwise(status.UNANSWERED).alias("status"),
        "call_count",
        "answer.call_id",
        micros_between(col("received_at"), answer["finished_at"]).alias("wait_micros"),
    )


def _call_stats_table(spark: SparkSession, folder: str) -> AppendTable:
    return AppendTable(spark, f"{folder}/tallies", _CALL_STATS_SCHEMA)


def _aggregate_call_stats(stats_df: DataFrame) -> DataFrame:
    return stats_df.groupBy(*_ARRIVAL_KEYS).agg(
        F.sum("call_count").alias("call_count"), F.min("answer").alias("answer")
    )
