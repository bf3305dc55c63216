"""Registry of the named queries exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from isoclime.queries import (
    cleaning,
    comparisons,
    files,
    fits,
    jobs,
    neighbours,
    profiles,
    readings,
    streams,
    updates,
)

QUERY_MODULES = (
    jobs,
    files,
    cleaning,
    readings,
    profiles,
    fits,
    comparisons,
    neighbours,
    updates,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
