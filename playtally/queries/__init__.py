"""Predefined queries that take `(spark, data_dir)` and run over a folder of raw Parquet tables.

Queries that write their own tables also take `out_dir`. Each `<module>_sql.py` reimplements the queries
in `<module>.py` as plain, unoptimised DuckDB SQL, which the tests use as a reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "daily",
    "landing",
    "serving",
    "quality",
    "trends",
    "listeners",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries (the public functions of the topic modules), keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
