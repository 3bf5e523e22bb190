"""Sources that return raw responses for downstream validation and parsing."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct


class ResponseSource(Protocol):
    """Interface for fetching responses to a DataFrame of requests. Implement it to add a custom source."""

    def ask(self, requests_df: DataFrame, kind: str, **parameters: object) -> DataFrame:
        """Return one ``schemas.PAYLOAD_SCHEMA`` row for each ``(series_id, account_id)`` in ``requests_df``.

        ``kind`` is metadata or observations; observation requests also pass ``limit`` and ``sort_order``. A request
        that fails or gets no response produces a row with a null ``http_status``.
        """


@dataclass(frozen=True, eq=False)
class RecordedSource:
    """Replays the latest recorded payload for each requested series and kind, regardless of status or content."""

    payloads: DataFrame

    def ask(self, requests_df: DataFrame, kind: str, **parameters: object) -> DataFrame:
        response = struct(
            "payload_id", "fetched_at", "http_status", "body", "error_text"
        )
        latest_df = (
            self.payloads.where(col("kind") == kind)
            .groupBy("series_id")
            .agg(max_by(response, struct("fetched_at", "payload_id")).alias("reply"))
        )
        responses_df = requests_df.join(latest_df, "series_id", "left")
        return responses_df.select(
            "series_id", lit(kind).alias("kind"), "account_id", "reply.*"
        )
