"""Predefined queries over a folder of input tables: ``query(spark, data_dir) -> DataFrame``.

Queries that write data accept an ``output`` folder. It defaults to a scratch folder under
``spark.checkpoint.dir``, which is deleted when the application ends.

Queries that can be expressed in SQL have a DuckDB equivalent in ``sql/<name>.sql``.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "intake",
    "registry",
    "protection",
    "privacy",
    "drift",
    "access",
    "telemetry",
    "reporting",
    "maintenance",
    "lifecycle",
    "streams",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
