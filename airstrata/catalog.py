"""Registry of named queries that run on a dataset directory, and their SQL equivalents."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "operators",
    "plans",
    "streaming",
    "quality",
    "traffic",
    "tracks",
    "places",
    "models",
)


def queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"airstrata.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_for(query: Query) -> str | None:
    """Look up the query's equivalent DuckDB statement by name in its package's ``sql`` module."""
    package = query.__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), query.__name__.upper(), None)
