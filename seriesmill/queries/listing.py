"""Registry for looking up queries by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from seriesmill.queries import (
    curating,
    demand,
    fetching,
    history,
    ingesting,
    predicting,
    reporting,
    streams,
    summarizing,
    trends,
)

MODULES = (
    fetching,
    ingesting,
    history,
    reporting,
    summarizing,
    trends,
    curating,
    demand,
    predicting,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
