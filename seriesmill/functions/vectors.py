"""Vector arithmetic on small arrays of doubles."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from seriesmill.functions.binding import let


def standardized(values: Column) -> Column:
    """Compute z-scores using the population standard deviation. A constant array yields all nulls."""
    # Min-max scale to [0, 1] first so that squaring extreme values doesn't overflow or underflow a double.
    shifted = _transform_with_shared(
        values, array_min(values), lambda value, minimum: value / 2 - minimum / 2
    )
    scaled = let(
        shifted,
        lambda items: _transform_with_shared(items, array_max(items), try_divide),
    )
    centred = let(
        scaled,
        lambda items: _transform_with_shared(
            items, _mean(items), lambda value, mean: value - mean
        ),
    )
    return let(
        centred,
        lambda items: _transform_with_shared(
            items, sqrt(_mean(transform(items, _square))), try_divide
        ),
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two arrays of equal length."""
    return sqrt(_total(zip_with(left, right, lambda x, y: _square(x - y))))


def _transform_with_shared(
    values: Column, shared: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    return let(
        shared,
        lambda shared_value: transform(
            values, lambda value: combine(value, shared_value)
        ),
    )


def _square(value: Column) -> Column:
    return value * value


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _mean(values: Column) -> Column:
    return _total(values) / size(values)
