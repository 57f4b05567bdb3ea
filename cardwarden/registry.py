"""Query registry: every public function in a package's ``queries`` module, called with ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "plans",
    "terminals",
    "rules",
    "quality",
    "analytics",
    "streaming",
    "graph",
    "models",
)


def discover_queries(package: str) -> dict[str, Query]:
    module = import_module(f"cardwarden.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }
