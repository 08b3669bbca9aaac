"""Named query discovery: every public function in a package's `queries` module is a query."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "operators",
    "jobs",
    "plans",
    "dashboards",
    "quality",
    "streaming",
    "analytics",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return queries by name. Each takes a session and a warehouse path, which it only reads."""
    modules = [
        import_module(f"fundscope.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query) and query.__module__ == module.__name__
        if not name.startswith("_")
    }
