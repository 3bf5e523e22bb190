"""Shared streaming utilities for deduplication and exactly-once micro-batch commits."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Storage, trigger and deduplication settings for a streaming job.

    ``every`` is the trigger interval, such as ``"1 minute"``. If set, the job runs until stopped; otherwise it
    processes the available data and exits. ``redelivery_horizon``, such as ``"7 days"``, is how long a row's ID
    stays in the deduplication state after arrival. If unset, IDs never expire, so deduplication is exact but the
    state is unbounded.
    """

    folder: str
    every: str | None = None
    redelivery_horizon: str | None = None


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a callable that reads its current result."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.result()


def deduplicate_stream(
    stream: DataFrame, keys: list[str], options: StreamOptions
) -> DataFrame:
    """Keep the first row to arrive for each key. The watermark uses processing time, so late data is never dropped."""
    if options.redelivery_horizon is None:
        return stream.dropDuplicates(keys)
    timestamped_df = stream.withColumn("_arrived_at", current_timestamp())
    watermarked_df = timestamped_df.withWatermark(
        "_arrived_at", options.redelivery_horizon
    )
    return watermarked_df.dropDuplicatesWithinWatermark(keys).drop("_arrived_at")


def start(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its batch ID to ``on_batch``.

    The callback should evaluate a stateful batch exactly once. All state is in Spark's state store, so it only needs
    to write. Spark replays interrupted batches; using the batch ID as the commit number makes replays idempotent.
    """
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        return writer.option(
            "checkpointLocation", f"{options.folder}/checkpoint"
        ).start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable RocksDB unless the session already configures a state store provider.

    The default provider keeps all state on the executor heap. A query copies the configuration when it starts, so
    the session's settings can be restored immediately afterwards.
    """
    with _QUERY_START_LOCK:
        unset_keys = [
            name for name in _ROCKSDB_CONF if spark.conf.get(name, None) is None
        ]
        override_keys = unset_keys if _STATE_STORE in unset_keys else []
        try:
            for name in override_keys:
                spark.conf.set(name, _ROCKSDB_CONF[name])
            yield
        finally:
            for name in override_keys:
                spark.conf.unset(name)
