"""Exact percentiles. Spark's built-in ``percentile`` keeps all of a group's values in one task's memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from logkiln.operators.ordered import with_running_aggregates


def cumulative_distribution(
    df: DataFrame, by: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, to be grouped ``by`` again with the aggregates below.

    ``frequency`` is the number of rows with the value, ``up_to`` is the cumulative count including it, and
    ``group_size`` is the group's row count. ``extra_aggs`` are additional aggregates computed per distinct value.
    """
    counts = df.groupBy(*by, value_col).agg(count("*").alias("frequency"), *extra_aggs)
    return with_running_aggregates(
        counts,
        by,
        [value_col],
        {"up_to": (F.sum, "frequency")},
        {"group_size": "frequency"},
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a ``cumulative_distribution`` to the value at 1-based rank ``ceil(percent * n / 100)``."""
    return F.min(
        when(col("up_to") * 100 >= col("group_size") * percent, col(value_col))
    )


def mean(value_col: str) -> Column:
    """Aggregate a ``cumulative_distribution`` to the mean of the original rows."""
    return F.sum(col(value_col) * col("frequency")) / F.sum("frequency")
