"""Catalog of named queries on the input tables."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from footfall import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every `queries` module by name. Each takes `(spark, data_dir)`."""
    packages = [
        f"plans.{module_info.name}"
        for module_info in pkgutil.iter_modules(plans.__path__)
    ]
    modules = [
        import_module(f"footfall.{name}.queries") for name in (*packages, "streaming")
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
