"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitchlab.queries import (
    audits,
    chemistry,
    inputs,
    matches,
    models,
    ratings,
    requests,
    standings,
    stores,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    streams,
    stores,
    requests,
    models,
    chemistry,
    ratings,
    standings,
    matches,
    inputs,
    audits,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data"]
}


def summary(name: str) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
