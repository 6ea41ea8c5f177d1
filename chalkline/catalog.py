"""Discovery of the library's built-in queries by name.

A query is a public function in a package's ``queries`` module. It takes a session and a directory of raw Parquet
tables, may take additional keyword arguments, and returns a DataFrame.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "warehouse",
    "dashboard",
    "quality",
    "plans",
    "uploads",
    "enrollment",
    "privacy",
    "insights",
    "modeling",
    "identity",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    modules = [
        importlib.import_module(f"chalkline.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
