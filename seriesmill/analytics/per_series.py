"""Apply a NumPy function to each series, for the few algorithms that iterate over a whole series."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Takes one array per input column, in date order. Returns (indices of the selected points, one result per index).
Routine = Callable[..., tuple[np.ndarray, np.ndarray]]


def annotate_points(
    points: DataFrame,
    func: Routine,
    input_cols: Sequence[str],
    result_ddl: str,
    divide: bool = True,
) -> DataFrame:
    """Return the points that ``func`` selects from each series, adding the column defined by ``result_ddl``.

    A series has at most one point per calendar day, so its arrays stay small at any table size. Most series
    are short, so many share an Arrow batch, which avoids the per-group overhead of ``applyInArrow``.
    Pass ``divide=False`` to skip the repartition if the input is already partitioned by series.
    """
    (field,) = StructType.fromDDL(result_ddl)
    result_type = to_arrow_type(field.dataType)

    def annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_series(batches):
            columns = [
                batch[name].to_numpy(zero_copy_only=False) for name in input_cols
            ]
            indices, results = [], []
            for start, end in pairwise(_series_bounds(batch)):
                series_indices, series_results = func(
                    *(column[start:end] for column in columns)
                )
                indices.append(start + series_indices)
                results.append(series_results)
            result_array = pa.array(np.concatenate(results), result_type)
            yield batch.take(np.concatenate(indices)).append_column(
                field.name, result_array
            )

    sorted_points = (
        points.repartition("series_id") if divide else points
    ).sortWithinPartitions("series_id", "obs_date")
    return sorted_points.mapInArrow(annotate, StructType([*points.schema, field]))


def unit_scale(values: np.ndarray) -> float:
    """Return a power of two near the largest magnitude. Dividing by it is exact and keeps squares from overflowing."""
    return np.ldexp(0.5, np.frexp(np.abs(values).max())[1])


def _series_bounds(batch: pa.RecordBatch) -> list[int]:
    return [0, *pc.run_end_encode(batch["series_id"]).run_ends.to_pylist()]


def _rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no series is split across batches."""
    buffer = []
    for batch in batches:
        last_start = _series_bounds(batch)[-2]
        if last_start:
            yield pa.concat_batches([*buffer, batch[:last_start]])
            buffer = []
        buffer.append(batch[last_start:])
    if buffer:
        yield pa.concat_batches(buffer)
