"""Discover the built-in queries and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.queries import (
    business,
    loads,
    marts,
    operations,
    predictions,
    quality,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loads,
    tables,
    marts,
    quality,
    operations,
    business,
    streams,
    predictions,
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
