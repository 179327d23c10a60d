"""Predefined queries for every report and job. Each is a function of ``(spark, store)`` that returns a DataFrame.

``store`` is the root folder of a log store (see ``sources.store``). Queries that run a job write to a new scratch
folder unless a ``destination`` is given. The ``sql`` folder holds a DuckDB reference implementation of each query
that has an exact result, as an independent check.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

TOPICS = (
    "files",
    "metrics",
    "jobs",
    "quality",
    "traffic",
    "behaviour",
    "reliability",
    "models",
    "streams",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def with_common_tables(sql: str) -> str:
    """Wrap a DuckDB query so it can use ``requests``, ``events`` and the other CTEs in ``sql/common_tables.sql``."""
    common_sql = (resources.files(__name__) / "sql" / "common_tables.sql").read_text(
        "utf-8"
    )
    return f"{common_sql}\nSELECT * FROM (\n{sql}\n)"


def duckdb_sql(name: str) -> str | None:
    """Return the query's equivalent DuckDB SQL over a store's tables, or None if it cannot be expressed in SQL."""
    sql_file = resources.files(__name__) / "sql" / f"{name}.sql"
    return (
        with_common_tables(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )
