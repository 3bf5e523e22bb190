"""Batch and streaming readers for the input tables, using their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seriesmill import schemas
from seriesmill.skew.dividing import ensure_scan_parallelism
from seriesmill.sources.replies import RecordedSource
from seriesmill.sources.stored import StoredSource

_BATCH_BYTES_PER_CORE = 256 << 20


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` using the schema of table ``name``."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of table ``name``.

    Micro-batches are limited to ``files_per_batch`` files if given, otherwise to a size scaled by the core count.
    """
    # By default, Spark skips files whose modification time is over a week older than the latest file seen.
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The file source accepts a directory or glob but not a single file, so turn the last path segment into a glob.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


@dataclass(frozen=True)
class Tables:
    """Reads input tables from ``folder``, where each is a file or directory named ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    def requests(self) -> DataFrame:
        """Read fetch requests, with series IDs exactly as submitted."""
        return self._read("fetch_requests")

    def payloads(self) -> DataFrame:
        """Read raw source responses, repartitioning if needed for parallel parsing."""
        return ensure_scan_parallelism(self._read("source_payloads"), "payload_id")

    def catalog(self) -> DataFrame:
        """Read stored metadata, one row per series."""
        return self._read("series_catalog")

    def history(self) -> DataFrame:
        """Stored observations as text, with all their repeats and revisions."""
        return self._read("raw_observations")

    def documents(self) -> DataFrame:
        """Read saved series documents."""
        return self._read("series_documents")

    def summary_requests(self) -> DataFrame:
        """Read JSON summary requests, repartitioning if needed for parallel parsing."""
        return ensure_scan_parallelism(self._read("summary_requests"), "summary_id")

    def model_calls(self) -> DataFrame:
        """Read recorded language model calls."""
        return self._read("model_calls")

    def responses(self) -> DataFrame:
        """Read the API responses that the service returned to clients."""
        return self._read("api_responses")

    def recorded_source(self) -> RecordedSource:
        return RecordedSource(self._read("source_payloads"))

    def stored_source(self) -> StoredSource:
        return StoredSource(self.catalog(), self.history())

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return stream_table(
            self.spark, f"{self.folder}/{name}.parquet", name, files_per_batch
        )

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}.parquet", name)
