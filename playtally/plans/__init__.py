"""Predefined queries, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables. Queries that persist tables or run a stream write to a new
directory under ``spark.checkpoint.dir`` and return the stored result.

Each ``*_SQL`` constant is a DuckDB reference implementation of the query above it and is not
designed to scale. It documents the query, and the tests check that both return the same result.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
