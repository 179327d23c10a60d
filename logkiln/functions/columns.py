"""General helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, wraps
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform
from pyspark.sql.utils import get_active_spark_context

ColumnOrName = Column | str
Expression = TypeVar("Expression")


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def once(column: ColumnOrName) -> Column:
    """Wrap a column so it is evaluated once per row, however many downstream filters reference it.

    Predicate pushdown inlines a projected expression into the filter, which would reparse each line
    for every condition. Spark does not push these filters below a generator, so ``explode`` acts as a barrier.
    """
    return explode(array(column))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once and only for rows that reach this branch of the expression."""
    return transform(array(value), lambda x: body(x))[0]


def reused(build: Callable[..., Expression]) -> Callable[..., Expression]:
    """Memoize an expression builder per SparkContext, since building each subexpression requires a JVM call."""
    cached_build = cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args) -> Expression:
        return cached_build(get_active_spark_context(), *args)

    return wrapper
