"""Readers that load directories of JSON files, one body per file, into the input table schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    element_at,
    lit,
    regexp_replace,
    split,
    try_validate_utf8,
    when,
    xxhash64,
)

from seriesmill import status
from seriesmill.schemas import METADATA, OBSERVATIONS


def read_request_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``NAME.json`` files as ``summary_requests``. The ID is the file name if numeric, otherwise its hash."""
    numeric_id = when(
        col("name").rlike(r"\A(?:0|[1-9]\d*)\z"), col("name").try_cast("bigint")
    )
    return _read_bodies(spark, folder).select(
        coalesce(numeric_id, xxhash64("name")).alias("summary_id"),
        col("saved_at").alias("received_at"),
        "body",
    )


def read_payload_files(
    spark: SparkSession, folder: str, account_id: int = 0
) -> DataFrame:
    """Replies saved as ``metadata/SERIES_ID.json`` and ``observations/SERIES_ID.json``, as ``source_payloads``."""
    return _read_bodies(spark, f"{folder}/{{{METADATA},{OBSERVATIONS}}}").select(
        xxhash64("parent", "name", "saved_at").alias("payload_id"),
        col("name").alias("series_id"),
        col("parent").alias("kind"),
        lit(account_id).cast("bigint").alias("account_id"),
        col("saved_at").alias("fetched_at"),
        lit(status.RESPONSE_CODES[status.OK]).alias("http_status"),
        "body",
        lit(None).cast("string").alias("error_text"),
    )


def _read_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Read each JSON file as one row. ``body`` may be multiline and is null if the file is not valid UTF-8."""
    path_parts = split("path", "/")
    return spark.read.load(folder, "binaryFile", pathGlobFilter="*.json").select(
        element_at(path_parts, -2).alias("parent"),
        regexp_replace(element_at(path_parts, -1), r"\.json\z", "").alias("name"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("saved_at"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    )
