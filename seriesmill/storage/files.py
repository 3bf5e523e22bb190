"""Read and write records as JSON Lines or Parquet. Writes fail if the output directory already exists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

JSON = "json"
PARQUET = "parquet"

# By default, Spark's JSON writer omits null fields and truncates timestamps to milliseconds.
_OPTIONS = {
    PARQUET: {},
    JSON: {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}
FILE_FORMATS = tuple(_OPTIONS)


def read_records(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = PARQUET,
) -> DataFrame:
    """Read published records with an explicit schema. Malformed records raise an error instead of becoming nulls."""
    return spark.read.load(
        folder, file_format, schema, mode="FAILFAST", **_options(file_format)
    )


def write_records(
    df: DataFrame,
    folder: str,
    file_format: str = PARQUET,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Write ``df`` to ``folder`` and return it read back from there to avoid recomputation downstream."""
    df.write.partitionBy(*partition_by).save(
        folder, file_format, **_options(file_format)
    )
    return read_records(df.sparkSession, folder, df.schema, file_format).select(
        *df.columns
    )


def write_with_quarantine(
    df: DataFrame, is_valid: Column, folder: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Sort rows into ``verdict=accepted`` and ``verdict=quarantined`` in one pass, and return them all."""
    labeled_df = df.withColumn(
        "verdict", when(is_valid, "accepted").otherwise("quarantined")
    )
    return write_records(
        labeled_df, folder, partition_by=("verdict", *partition_by)
    ).drop("verdict")


def _options(file_format: str) -> dict[str, str]:
    if file_format not in _OPTIONS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    return _OPTIONS[file_format]
