"""Query discovery. A query is any public function defined in a package's ``queries`` module."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all batch and streaming warehouse queries, keyed by name."""
    module_names = [
        module_info.name
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module_name in module_names
        if module_name.endswith(".queries")
        for name, function in inspect.getmembers(
            import_module(module_name), inspect.isfunction
        )
        if function.__module__ == module_name and not name.startswith("_")
    }
