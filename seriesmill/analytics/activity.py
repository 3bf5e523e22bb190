"""An economy-wide activity index built from the seasonally adjusted monthly series.

The index is the first principal component of their standardised changes. The series-by-month matrix stays distributed;
only blocks of vectors, bounded by the number of calendar months, are sent between the executors and the driver.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
)

from seriesmill.functions.dates import first_day_of_month
from seriesmill.functions.vectors import standardized
from seriesmill.operators.observations import monthly_changes
from seriesmill.skew.joins import semi_join
from seriesmill.storage.scratch import checkpointed

_MIN_RANGE = 1e-6
# The calendar has fewer than 120,000 months, so a block of this many vectors stays under 32 MB.
_BLOCK_SIZE = 32
_RESTART_BLOCKS = 3
_TOLERANCE = 1e-4


def activity_index(
    catalog: DataFrame, points: DataFrame, min_changes: int = 24
) -> DataFrame:
    """Return total, rising and falling series counts, ``activity`` and ``explained_share`` per ``month_start``.

    Uses seasonally adjusted monthly series with at least ``min_changes`` month-on-month changes, not all equal. Scores
    are the standardised changes, or 0 where a change is missing. ``activity`` has unit norm, with its sign chosen to
    correlate positively with the summed scores. ``explained_share`` is its explained variance ratio.
    """
    eligible = catalog.where(
        (col("frequency") == "Monthly") & (col("seasonal_adjustment") == "Adjusted")
    )
    # Halve the values so their differences can't overflow. Signs and scores are scale-invariant.
    halved = semi_join(points, eligible.select("series_id")).withColumn(
        "value", col("value") / 2
    )
    changes = col("changes.change")
    series = checkpointed(
        monthly_changes(halved)
        .groupBy("series_id")
        .agg(sort_array(collect_list(struct("month", "change"))).alias("changes"))
        .where(
            (F.size(changes) >= min_changes)
            & (array_max(changes) - array_min(changes) > _MIN_RANGE / 2)
        )
        .select("changes.month", changes, standardized(changes).alias("score"))
    )
    months = (
        series.select(inline(arrays_zip("month", "change", "score")))
        .groupBy("month")
        .agg(
            count("*").alias("series_count"),
            count_if(col("change") > 0).alias("rising_count"),
            count_if(col("change") < 0).alias("falling_count"),
            F.sum("score").alias("total_score"),
        )
        .toArrow()
        .sort_by("month")
    )
    activity, explained_share = np.zeros(0), None
    if len(months):
        variance, activity = _top_eigenpair(
            partial(_multiply_by_covariance, series, months["month"].to_numpy()),
            len(months),
        )
        activity *= np.copysign(1, activity @ months["total_score"].to_numpy())
        # A series' sum of squared scores equals its number of changes.
        explained_share = variance / months["series_count"].to_numpy().sum()
    return catalog.sparkSession.createDataFrame(
        months.append_column("activity", pa.array(activity))
    ).select(
        first_day_of_month(col("month")).alias("month_start"),
        *("series_count", "rising_count", "falling_count", "activity"),
        lit(explained_share).cast("double").alias("explained_share"),
    )


def _multiply_by_covariance(
    series: DataFrame, months: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ vectors`` in one pass, where ``X`` is the series-by-month score matrix."""
    broadcast = series.sparkSession.sparkContext.broadcast((months, vectors))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        months, vectors = broadcast.value
        sums = np.zeros_like(vectors)
        for batch in batches:
            for month_ids, scores in zip(
                *(
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in ("month", "score")
                )
            ):
                indices = np.searchsorted(months, month_ids)
                sums[indices] += np.outer(scores, scores @ vectors[indices])
        yield pa.record_batch([months, *sums.T], ["month", *vector_cols])

    vector_cols = [f"vector_{i}" for i in range(vectors.shape[1])]
    schema = ", ".join(["month int", *(f"{name} double" for name in vector_cols)])
    sums = (
        series.select("month", "score")
        .mapInArrow(sum_partition, schema)
        .groupBy("month")
        .sum(*vector_cols)
        .toArrow()
    )
    broadcast.unpersist()
    return np.column_stack(sums.sort_by("month").columns[1:])


def _top_eigenpair(
    matmul: Callable[[np.ndarray], np.ndarray], size: int
) -> tuple[float, np.ndarray]:
    """Return a symmetric matrix's largest eigenvalue and its eigenvector, using thick-restart block Lanczos.

    Each iteration keeps the leading Ritz vectors of the current subspace and expands it with their residuals.
    """
    basis = image = np.zeros((size, 0))
    directions = np.random.default_rng(0).normal(size=(size, _BLOCK_SIZE))
    while True:
        new_block = np.linalg.qr(np.hstack([basis, directions]))[0][:, basis.shape[1] :]
        basis, image = np.hstack([basis, new_block]), np.hstack(
            [image, matmul(new_block)]
        )
        eigvals, eigvecs = (
            part[..., ::-1][..., : _RESTART_BLOCKS * _BLOCK_SIZE]
            for part in np.linalg.eigh(basis.T @ image)
        )
        basis, image = basis @ eigvecs, image @ eigvecs
        directions = (image - basis * eigvals)[:, :_BLOCK_SIZE]
        if np.linalg.norm(directions[:, 0]) <= _TOLERANCE * eigvals[0]:
            return eigvals[0], basis[:, 0].copy()
