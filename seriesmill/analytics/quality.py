"""Data quality and coverage profiles for the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    grouping,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from seriesmill.functions.dates import real_date
from seriesmill.functions.numbers import decimal_number
from seriesmill.functions.text import non_empty, or_empty, or_not_available
from seriesmill.operators.observations import value_state

ALL = "ALL"


def series_quality(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Count rows, records, current rows and quality issues in the current rows, for each series in either table."""
    per_date = (
        history.groupBy(
            "series_id",
            or_empty("date_raw").alias("date"),
            "record_id",
            "fetched_at",
            "value_raw",
        )
        .agg(F.count("*").alias("copies"))
        .groupBy("series_id", "date")
        .agg(
            F.sum("copies").alias("rows"),
            F.count("*").alias("records"),
            max_by("value_raw", struct("fetched_at", "record_id")).alias("value_raw"),
        )
    )
    value_raw = col("value_raw")
    state = col("state")
    counts = {
        "row_count": F.sum("rows"),
        "record_count": F.sum("records"),
        "current_count": F.count("*"),
        "bad_dates": count_if(col("obs_date").isNull()),
        "missing_values": count_if(state == "missing"),
        "junk_values": count_if(state == "junk"),
    }
    profiles = (
        per_date.withColumn("obs_date", real_date(col("date")))
        .withColumn("state", value_state(decimal_number(value_raw), value_raw))
        .groupBy("series_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
    )
    catalog_ids = catalog.select("series_id", lit(True).alias("in_catalog"))
    return catalog_ids.join(profiles, "series_id", "full").fillna(
        {"in_catalog": False, **dict.fromkeys(counts, 0)}
    )


def catalog_coverage(catalog: DataFrame, points: DataFrame) -> DataFrame:
    """Roll up series counts, point counts and date ranges by frequency and units, with subtotals and a grand total."""
    series_stats = points.groupBy("series_id").agg(
        F.count("*").alias("points"),
        F.min("obs_date").alias("first"),
        F.max("obs_date").alias("last"),
    )
    group_cols = ("frequency", "units")
    level = (
        when(grouping("frequency") == 1, "total")
        .when(grouping("units") == 1, "frequency")
        .otherwise("both")
    )
    totals = (
        catalog.select(
            "series_id",
            *(
                or_not_available(non_empty(col(name))).alias(name)
                for name in group_cols
            ),
        )
        .join(series_stats, "series_id", "left")
        .rollup(*group_cols)
        .agg(
            level.alias("level"),
            F.count("*").alias("series_count"),
            count_if(col("points").isNull()).alias("empty_series"),
            zeroifnull(F.sum("points")).alias("point_count"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
    )
    return totals.select("level", *totals.drop("level").columns).fillna(
        ALL, list(group_cols)
    )
