"""Discover the library's query functions by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadpulse import plans, streaming


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect every public ``(spark, data_dir) -> DataFrame`` function, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and name[0] != "_"
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation in (DataFrame, "DataFrame")
