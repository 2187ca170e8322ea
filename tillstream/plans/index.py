"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import (
    activity,
    conversion,
    loading,
    monitoring,
    profiles,
    quality,
    records,
    reporting,
    rollups,
    sales,
    shoppers,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    records,
    rollups,
    conversion,
    sales,
    activity,
    reporting,
    profiles,
    quality,
    upkeep,
    monitoring,
    shoppers,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def statement(name: str) -> str | None:
    """Return the reference SQL for the named query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
