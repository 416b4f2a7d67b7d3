"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lampboard.queries import (
    collection,
    crawl,
    identity,
    quality,
    reports,
    scans,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    scans,
    identity,
    collection,
    steps,
    quality,
    crawl,
    reports,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function in the query modules with signature ``(spark, data_dir)``."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
