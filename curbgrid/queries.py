"""Discover built-in queries: public functions in the job packages that take ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = ("plans", "layers", "analytics", "models", "streaming")


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, ordered by package and module."""
    queries = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            queries.update(
                (name, function) for name, function in functions if _is_query(function)
            )
    return queries


def _is_query(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
