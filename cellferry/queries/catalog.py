"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellferry.queries import (
    copies,
    estimates,
    history,
    merges,
    profiles,
    ranges,
    reshaping,
    salts,
    scans,
    streams,
    verification,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    scans,
    copies,
    merges,
    reshaping,
    history,
    ranges,
    salts,
    verification,
    profiles,
    estimates,
    streams,
)


def get_builtin_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
