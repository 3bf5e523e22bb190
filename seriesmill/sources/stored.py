"""Source backed by stored series data, requiring no API calls."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class StoredSource:
    """A catalog and an observation history, shaped like ``series_catalog`` and ``raw_observations``."""

    catalog: DataFrame
    history: DataFrame
