"""Helpers for evaluating an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters can read without re-evaluating its expression.

    Catalyst's predicate pushdown inlines a projected expression into the filter, which would parse a JSON body
    once per reference. A filter on the output of ``explode`` is not pushed down.
    """
    return df.withColumn(name, explode(array(value)))
