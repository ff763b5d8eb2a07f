"""Registry of all predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callsieve.plans import (
    callers,
    calls,
    estimates,
    evaluation,
    ingest,
    quality,
    reports,
    scoring,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    calls,
    quality,
    training,
    scoring,
    evaluation,
    reports,
    callers,
    streams,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
