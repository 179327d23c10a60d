"""Per-group operations that tolerate data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logkiln.functions.columns import ColumnOrName
from logkiln.scratch import materialize_with_count

# Spark estimates a table's size from disk, which can greatly understate the in-memory size of repetitive keys.
MAX_BROADCAST_ROWS = 1_000_000


def top_k(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies a simple row number limit before the shuffle, so each task sends at most ``k`` rows
    for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_group(
    df: DataFrame, by: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, by, order, 1, "_first").drop("_first")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a computed lookup table that has one row per join key.

    The lookup table is materialized first. If it is small in both rows and bytes, Spark broadcasts it and ``df`` is
    not shuffled. Otherwise each side gets its own shuffle, which adaptive query execution needs to split a skewed
    key; it cannot do so for a join directly on top of an aggregate. If the table is already materialized, pass its
    row count as ``size``.
    """
    materialized, size = (
        materialize_with_count(lookup_df) if size is None else (lookup_df, size)
    )
    return df.join(
        materialized if size <= MAX_BROADCAST_ROWS else materialized.hint("merge"),
        list(on),
        how,
    )
