"""Discovery of the built-in queries."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("plans", "streaming", "quality", "reports", "learning")


def discover_queries() -> dict[str, Query]:
    """Return the query packages' public functions that take ``spark`` and ``data_dir`` first, keyed by name."""
    queries = {}
    for package in (import_module(f"shoptrail.{name}") for name in _QUERY_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                is_public_api = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_public_api and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    queries[name] = function
    return queries
