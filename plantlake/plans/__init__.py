"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a flat DataFrame.

Queries never modify the lake in ``data_dir``. Reports are read-only, and queries that preview a
job's output run the job, including its writes, in a sandbox on top of the lake.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                queries[name] = function
    return queries
