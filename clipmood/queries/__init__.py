"""Predefined queries over a table directory or ``Inputs``, called as ``query(spark, tables)``.

Queries expressible in plain SQL have an equivalent DuckDB statement in a ``<QUERY>_SQL`` constant,
and the tests compare the two results. Queries that run a job with persisted output write to a new
directory in the shared scratch space.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of this package's modules), keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
