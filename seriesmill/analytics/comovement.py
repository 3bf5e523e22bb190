"""Co-movement between series, measured by the correlation of their month-on-month changes."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    covar_pop,
    desc,
    explode,
    get,
    greatest,
    last_day,
    least,
    lit,
    md5,
    pmod,
    rint,
    sequence,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    trunc,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from seriesmill.functions.binding import with_computed
from seriesmill.functions.numbers import is_finite
from seriesmill.functions.vectors import standardized
from seriesmill.operators import observations
from seriesmill.operators.observations import monthly_changes
from seriesmill.session import get_shuffle_partitions
from seriesmill.skew.hot_keys import estimate_salt_buckets
from seriesmill.skew.joins import skew_join, salted_join
from seriesmill.storage.scratch import checkpoint_with_metrics

_MISS_RATE = 0.005
_SAME_WITHIN = 1e-11
_TILE_SIDE = 1_000
_HYPERPLANE_SEED = 7


def headline_correlations(
    history: DataFrame, max_lag_months: int = 3, min_pairs: int = 24
) -> DataFrame:
    """Correlate each series' monthly changes with those of the most fetched series, lagged by 0 or more months."""
    most_fetched = (
        history.groupBy("series_id")
        .agg(count_distinct("record_id").alias("records"))
        .orderBy(desc("records"), "series_id")
        .first()
    )
    headline_id = lit(most_fetched and most_fetched.series_id).cast("string")
    is_headline = col("series_id") == headline_id
    # A series has at most one change per calendar month, which bounds the broadcast size.
    headline_changes = (
        monthly_changes(observations.points(history.where(is_headline)))
        .withColumn("lag_months", explode(sequence(lit(0), lit(max_lag_months))))
        .select(
            (col("month") + col("lag_months")).alias("month"),
            "lag_months",
            col("change").alias("lead"),
        )
    )
    return (
        monthly_changes(observations.points(history.where(~is_headline)))
        .join(broadcast(headline_changes), "month")
        .groupBy("series_id", "lag_months", headline_id.alias("headline_id"))
        .agg(
            count("*").alias("pair_count"),
            _correlation("change", "lead").alias("correlation"),
        )
        .where(col("pair_count") >= min_pairs)
    )


def similar_series_pairs(
    points: DataFrame, last_month: date, num_months: int = 24, threshold: float = 0.95
) -> DataFrame:
    """Find series pairs whose ``num_months`` changes up to ``last_month`` have a correlation of at least ``threshold``.

    Correlation is the cosine similarity of standardised vectors, so random-hyperplane LSH (Charikar, 2002) hashes
    correlated series to the same bucket in one of several bands, and only those candidates are compared. There are
    no false positives, and the false negative rate is below 1 in 200. The hash length grows with the number of
    series, so that random collisions per series and band stay roughly constant.

    Series with the same standardised changes are deduplicated by a hash key, ``shape``, and only these keys go through
    the bucket join. Vectors are joined once per distinct candidate pair, and series IDs only to the verified pairs.
    """
    if not 0 < threshold < 1:
        raise ValueError(
            f"threshold must lie strictly between 0 and 1, not {threshold}"
        )
    rounded = transform(
        "vector", lambda value: rint(value / _SAME_WITHIN).cast("bigint")
    )
    vectors = _change_vectors(points, last_month, num_months).withColumn(
        "shape", unhex(md5(rounded.cast("string")))
    )
    vectors, series_metrics = checkpoint_with_metrics(vectors, count=count("*"))
    shapes, shape_metrics = checkpoint_with_metrics(
        vectors.groupBy("shape")
        .agg(F.min("vector").alias("vector"), count("*").alias("copies"))
        .withColumn(
            "buckets", _bucket_keys(num_months, series_metrics["count"], threshold)
        ),
        count=count("*"),
    )
    left, right = _tiled_sides(
        shapes.select("shape", explode("buckets").alias("bucket")),
        shape_metrics["count"],
    )
    # Spark's size estimates ignore explode, so it might try to broadcast a side that is far too large.
    collisions = left.join(right.hint("merge"), ["bucket", "row", "column"]).where(
        col("a") < col("b")
    )
    candidates = _join_pair_attributes(
        collisions.select("a", "b").distinct(), shapes.select("shape", "vector")
    )

    correlation = (
        sum(
            get("vector_a", month) * get("vector_b", month)
            for month in range(num_months)
        )
        / num_months
    )
    similar_pairs = (
        with_computed(candidates, "correlation", least(correlation, lit(1.0)))
        .where(col("correlation") >= threshold)
        .select("a", "b", "correlation")
        .union(shapes.where(col("copies") > 1).select("shape", "shape", lit(1.0)))
    )
    return _expand_series_pairs(
        similar_pairs, _chunk_series_ids(vectors, shapes, series_metrics["count"])
    )


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join ``(shape, X)`` to both sides of each pair, as ``X_a`` and ``X_b``."""
    pairs, metrics = checkpoint_with_metrics(pairs, rows=count("*"))
    salt_buckets = {
        side: estimate_salt_buckets(pairs, [side], ["a", "b"], metrics["rows"])
        for side in "ab"
    }
    for side in "ab":
        side_attributes = attributes.toDF(side, f"{attributes.columns[1]}_{side}")
        pairs = salted_join(
            pairs, side_attributes, [side], ["a", "b"], salt_buckets[side], "inner"
        )
    return pairs


def _chunk_series_ids(vectors: DataFrame, shapes: DataFrame, series: int) -> DataFrame:
    """Return ``(shape, series)`` rows with each shape's series IDs in chunks of about ``_TILE_SIDE``."""
    with_counts = skew_join(
        vectors.drop("vector"),
        shapes.select("shape", "copies"),
        "shape",
        ["series_id"],
        "inner",
        series,
    )
    chunk = pmod(xxhash64("series_id"), ceil(col("copies") / _TILE_SIDE))
    return (
        with_counts.groupBy("shape", chunk)
        .agg(collect_list("series_id").alias("series"))
        .select("shape", "series")
    )


def _expand_series_pairs(similar_pairs: DataFrame, id_chunks: DataFrame) -> DataFrame:
    left_id, right_id = col("one"), col("other")
    return (
        _join_pair_attributes(similar_pairs, id_chunks)
        # Chunk pairs are small but explode into many rows. Repartition so Spark doesn't coalesce too many into a task.
        .repartition(
            get_shuffle_partitions(similar_pairs.sparkSession),
            array_min("series_a"),
            array_min("series_b"),
        )
        .withColumn("one", explode("series_a"))
        .withColumn("other", explode("series_b"))
        .where((col("a") != col("b")) | (left_id < right_id))
        .select(
            least(left_id, right_id).alias("series_a"),
            greatest(left_id, right_id).alias("series_b"),
            "correlation",
        )
    )


def _correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (where Spark's ``corr`` raises an error)."""
    both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    return when(
        both_vary,
        try_divide(covar_pop(x_col, y_col), stddev_pop(x_col) * stddev_pop(y_col)),
    )


def _change_vectors(points: DataFrame, last_month: date, num_months: int) -> DataFrame:
    """Return standardised change vectors for series with a value in every month and non-constant changes."""
    date_range = trunc(add_months(lit(last_month), -num_months), "month"), last_day(
        lit(last_month)
    )
    changes = sort_array(collect_list(struct("month", "change")))["change"]
    lowest = array_min("changes")
    highest = array_max("changes")
    return (
        monthly_changes(points.where(col("obs_date").between(*date_range)))
        .groupBy("series_id")
        .agg(changes.alias("changes"))
        .where(
            (size("changes") == num_months)
            & (highest - lowest > 1e-6)
            & is_finite(highest)
            & is_finite(lowest)
        )
        .select("series_id", standardized(col("changes")).alias("vector"))
    )


def _bucket_keys(dimensions: int, series: int, threshold: float) -> Column:
    """Return one LSH bucket key per band for ``vector``: the band index, followed by one bit per hyperplane."""
    bits = series.bit_length() + 2
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    bands = math.ceil(math.log(_MISS_RATE) / math.log1p(-collision_prob))
    hyperplanes = np.random.default_rng(_HYPERPLANE_SEED).standard_normal(
        (dimensions, bands * bits)
    )

    @arrow_udf("array<bigint>")
    def bucket_keys(vectors: pa.Array) -> pa.Array:
        sign_bits = (
            vectors.flatten().to_numpy().reshape(-1, dimensions) @ hyperplanes > 0
        )
        keys = sign_bits.reshape(-1, bands, bits) @ (1 << np.arange(bits)) + (
            np.arange(bands) << bits
        )
        return pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, bands), keys.ravel()
        )

    return bucket_keys("vector")


def _tiled_sides(members: DataFrame, num_shapes: int) -> tuple[DataFrame, DataFrame]:
    """Return both sides of the bucket self-join, with skewed buckets split into tiles to spread them across tasks."""
    num_tiles = ceil(count("*") / _TILE_SIDE).cast("int")
    skewed_buckets = (
        members.groupBy("bucket").agg(num_tiles.alias("tiles")).where(col("tiles") > 1)
    )
    with_tile_counts = skew_join(
        members, skewed_buckets, "bucket", ["shape"], row_count=num_shapes
    ).fillna(1, ["tiles"])
    tiled = with_tile_counts.select(
        "bucket",
        pmod(xxhash64("shape"), col("tiles")).cast("int"),
        explode(sequence(lit(0), col("tiles") - 1)),
        "shape",
    )
    sides = tiled.toDF("bucket", "row", "column", "a"), tiled.toDF(
        "bucket", "column", "row", "b"
    )
    num_partitions = get_shuffle_partitions(members.sparkSession)
    left, right = (
        side.repartition(num_partitions, "bucket", "row", "column") for side in sides
    )
    return left, right
