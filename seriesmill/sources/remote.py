"""Remote API source that sends requests from the executors, rate-limited per credential."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from urllib.parse import urlencode
from urllib.request import Request

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from seriesmill import web
from seriesmill.limits import CALL_TIMEOUT_SECONDS, CALLS_PER_MINUTE
from seriesmill.schemas import METADATA, OBSERVATIONS
from seriesmill.session import get_shuffle_partitions

# (kind, account_id, query parameters) -> (HTTP status, body)
Transport = Callable[[str, int, Mapping[str, object]], tuple[int, str]]

# API endpoint for each request kind, relative to the base URL.
ENDPOINTS = {METADATA: "series", OBSERVATIONS: "series/observations"}

_RESPONSES_PER_BATCH = 64
_RESPONSE_SCHEMA = pa.schema(
    {
        "series_id": pa.string(),
        "account_id": pa.int64(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "error_text": pa.string(),
    }
)


@dataclass(frozen=True)
class HttpTransport:
    """Calls a JSON API using the account's API key from ``account_keys``, falling back to ``key``."""

    base_url: str
    key: str | None = field(default=None, repr=False)
    account_keys: Mapping[int, str] = field(default_factory=dict, repr=False)
    timeout: float = CALL_TIMEOUT_SECONDS
    exchange: web.Exchange = field(default_factory=web.Client)

    def __post_init__(self):
        api_keys = {
            account: web.validate_api_key(key, f"Account {account}")
            for account, key in self.account_keys.items()
        }
        object.__setattr__(self, "account_keys", api_keys)
        if self.key or not api_keys:
            object.__setattr__(
                self, "key", web.validate_api_key(self.key, "The source")
            )

    def allowance_of(self, account_id: Column) -> Column:
        """Return the account's rate limit group ID. The API treats accounts that share a key as one client."""
        group_ids = {
            key: index
            for index, key in enumerate(
                dict.fromkeys([self.key, *self.account_keys.values()])
            )
        }
        if not self.account_keys:
            return lit(0)
        pairs = (
            lit(item)
            for account, key in self.account_keys.items()
            for item in (str(account), group_ids[key])
        )
        return zeroifnull(create_map(*pairs)[account_id.cast("string")])

    def __call__(
        self, kind: str, account_id: int, parameters: Mapping[str, object]
    ) -> tuple[int, str]:
        api_key = self.account_keys.get(account_id, self.key)
        if not api_key:
            raise LookupError(f"account {account_id} has no API key")
        query = urlencode({**parameters, "api_key": api_key, "file_type": "json"})
        request = Request(f"{self.base_url.rstrip('/')}/{ENDPOINTS[kind]}?{query}")
        return web.exchange_in_confidence(self.exchange, request, self.timeout, api_key)


@dataclass(frozen=True)
class RemoteSource:
    """Makes one call per series through ``transport``, limited to ``calls_per_minute`` per account.

    Accounts that share an :class:`HttpTransport` API key share a rate limit. Each limit is divided evenly among
    ``lanes`` shards, so tasks need no coordination and one slow response doesn't block the rest. Calls to a busy
    API are tried up to ``attempts`` times. Retries are also throttled, as are calls repeated by a retried task.
    """

    transport: Transport
    calls_per_minute: int = CALLS_PER_MINUTE
    lanes: int = 8
    attempts: int = web.ATTEMPTS
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self):
        if self._lane_count < 1:
            raise ValueError("calls_per_minute and lanes must be at least 1")

    @property
    def _lane_count(self) -> int:
        return min(self.lanes, self.calls_per_minute)

    def ask(self, requests_df: DataFrame, kind: str, **parameters: object) -> DataFrame:
        spark = requests_df.sparkSession
        if spark.conf.get("spark.speculation", "false").lower() == "true":
            raise ValueError(
                "Turn spark.speculation off: twin tasks would exceed the source's allowance"
            )
        account = col("account_id")
        shard_cols = ("allowance", "lane")
        limit_group = (
            self.transport.allowance_of(account)
            if isinstance(self.transport, HttpTransport)
            else account
        )
        calls_df = (
            requests_df.select("series_id", account, limit_group.alias("allowance"))
            .withColumn("lane", pmod(xxhash64("series_id"), self._lane_count))
            .repartition(get_shuffle_partitions(spark), *shard_cols)
            # Interleave a task's shards round-robin so one shard's throttle delay overlaps the others' calls.
            .withColumn(
                "turn",
                row_number().over(Window.partitionBy(*shard_cols).orderBy("series_id")),
            )
            .sortWithinPartitions("turn", *shard_cols)
        )
        responses_df = calls_df.mapInArrow(
            partial(self._call_all, kind, parameters),
            from_arrow_schema(_RESPONSE_SCHEMA, prefer_timestamp_ntz=True),
        )
        payload_id = shiftrightunsigned(
            xxhash64("series_id", lit(kind), "fetched_at"), 1
        )
        return responses_df.withColumns({"payload_id": payload_id, "kind": lit(kind)})

    def _call_all(
        self,
        kind: str,
        parameters: Mapping[str, object],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        min_interval = 60 / (self.calls_per_minute // self._lane_count)
        # Throttle each shard's first call too, in case an earlier stage or task attempt has just used its quota.
        started_at, last_call_at = time.monotonic(), {}

        def send_throttled(call: dict) -> tuple[int, str]:
            shard = call["allowance"], call["lane"]
            self.sleep(
                max(
                    0.0,
                    last_call_at.get(shard, started_at)
                    + min_interval
                    - time.monotonic(),
                )
            )
            last_call_at[shard], call["fetched_at"] = time.monotonic(), datetime.now(
                UTC
            ).replace(tzinfo=None)
            return self.transport(
                kind, call["account_id"], {"series_id": call["series_id"], **parameters}
            )

        for batch in batches:
            for offset in range(0, len(batch), _RESPONSES_PER_BATCH):
                calls = batch.slice(offset, _RESPONSES_PER_BATCH).to_pylist()
                for call in calls:
                    try:
                        response = web.retry_with_backoff(
                            partial(send_throttled, call), self.attempts, self.sleep
                        )
                        call["http_status"], call["body"] = response
                    except Exception as error:
                        call["error_text"] = str(error) or type(error).__name__
                yield pa.RecordBatch.from_pylist(calls, _RESPONSE_SCHEMA)
