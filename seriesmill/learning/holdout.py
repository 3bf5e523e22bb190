"""Deterministic train/test split of series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, encode

FOLDS = 5


def with_label(series: DataFrame, label: Column) -> DataFrame:
    """Add ``label`` and flag about a fifth of the labelled series as ``held_out``, based on a hash of the ID."""
    in_test_fold = crc32(encode("series_id", "UTF-8")) % FOLDS == 0
    return series.withColumns(
        {"label": label, "held_out": label.isNotNull() & in_test_fold}
    )


def is_training() -> Column:
    """Return a predicate for rows that are labelled and not held out."""
    return col("label").isNotNull() & ~col("held_out")
