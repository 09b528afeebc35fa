"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)``, calls the library with the dates in :mod:`roomtide.plans.dates`, and returns a
DataFrame. Any persisted output goes to a new directory under ``spark.checkpoint.dir``. Each query module has a matching
``<module>_sql`` module with equivalent DuckDB SQL, where SQL can express the query, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "exploration",
    "history",
    "forecasting",
    "experiments",
    "submissions",
    "uploads",
    "sensors",
    "buildings",
    "streams",
    "steps",
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    queries_by_module = (
        get_module_queries(importlib.import_module(f"{__name__}.{module_name}"))
        for module_name in QUERY_MODULES
    )
    return {
        name: query
        for module_queries in queries_by_module
        for name, query in module_queries.items()
    }
