"""Registry of built-in queries. Each takes a SparkSession and a dataset directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "sources.queries",
    "plans.queries",
    "plans.stages",
    "feeds.queries",
    "quality.queries",
    "reports.queries",
    "reports.stages",
    "squads.queries",
    "models.queries",
    "streaming.queries",
)


def named_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by function name."""
    modules = [importlib.import_module(f"touchline.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
