"""Query lookup by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from motorbook.queries import (
    claims,
    cleaning,
    estimates,
    jobs,
    messages,
    models,
    portfolio,
    quality,
    rating,
    serving,
    streams,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    jobs,
    cleaning,
    rating,
    uploads,
    messages,
    streams,
    serving,
    quality,
    portfolio,
    claims,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
