"""Query discovery: public functions taking (spark, data_dir) in the ``queries`` modules."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "warehouse",
    "quality",
    "features",
    "models",
    "streaming",
    "analytics",
    "lookups",
    "retrieval",
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"cricflow.{package}.queries")
        for name, member in vars(module).items():
            if inspect.isfunction(member) and not name.startswith("_"):
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = member
    return queries
