"""Named queries: functions of ``(spark, data_dir)`` over a directory of ``<table>.parquet`` tables.

A query that runs a job gives it a new directory under ``spark.checkpoint.dir`` and returns the
output written there. Each ``*_sql`` module defines the expected results of the corresponding
queries in DuckDB SQL.
"""

import importlib
import inspect
from collections.abc import Callable

QUERY_MODULES = (
    "ingest",
    "training",
    "drift",
    "service",
    "streams",
)


def named_queries() -> dict[str, Callable]:
    """Return the public functions of all query modules, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
