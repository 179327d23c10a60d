"""Skew-tolerant window functions for groups that are too large for one task.

A standard window sends each group to a single task, and an unrotated log, a proxy address or a service account
can account for a third of all rows. This module samples the data to find large groups and range-partitions each
into slices of consecutive rows. The window then runs per slice, with a few context rows representing the other
slices. Results are identical to those of a standard window; sampling only affects how the work is distributed.

``by`` and ``order`` are column names that together must uniquely identify a row. ``by`` may be empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    isnotnull,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from logkiln.functions.columns import ColumnOrName, as_column
from logkiln.operators.grouping import top_k
from logkiln.scratch import materialize_with_count

MIN_SLICE_ROWS_SETTING = "spark.logkiln.minSliceRows"
MIN_SLICE_ROWS = 50_000
MAX_SLICES = 16_384
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16

Aggregate = Callable[[ColumnOrName], Column]


@dataclass(frozen=True)
class _Slices:
    """Rows tagged with a ``_slice`` number. ``cut_rows`` is the subset in split groups, or None if none were split."""

    rows: DataFrame
    by: list[str]
    cut_rows: DataFrame | None

    def apply(
        self, columns: Mapping[str, Column], context_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        """Compute window columns over the union of the rows and the context rows, then drop the context rows."""
        rows = self.rows.withColumn("_real", lit(True))
        for context_df in context_dfs:
            rows = rows.unionByName(
                context_df.withColumn("_real", lit(False)), allowMissingColumns=True
            )
        return (
            rows.withColumns(dict(columns))
            .filter("_real")
            .drop("_real", "_slice", "_everything")
        )

    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.by, "_slice")


def _rows_per_slice(spark: SparkSession, row_count: int) -> int:
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        num_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_slices = min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    return max(
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
        row_count // num_slices,
    )


def _compute_slice_boundaries(
    rows: DataFrame,
    group_key: Column,
    sort_key: Column,
    rows_per_slice: int,
    samples_per_slice: int,
) -> DataFrame:
    """Pick a boundary every ``samples_per_slice`` rows of each group's sorted sample. Small groups get none."""
    stride = math.ceil(rows_per_slice / samples_per_slice)
    sample = rows.select(group_key.alias("_group"), sort_key.alias("_cut"))
    sample = sample.filter(pmod(xxhash64("_group", "_cut"), lit(stride)) == 0)
    numbered = sample.withColumn(
        "number", row_number().over(Window.partitionBy("_group").orderBy("_cut"))
    )
    return numbered.filter(col("number") % samples_per_slice == 0).drop("number")


def _slice(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], min_rows: int = 0
) -> _Slices:
    """Split large groups into slices. Every slice except the last in its group has at least ``min_rows`` rows."""
    if not by:
        rows = rows.withColumn("_everything", lit(0))
        by = ["_everything"]
    rows, row_count = materialize_with_count(rows)
    rows = rows.withColumn("_slice", lit(0))
    rows_per_slice = _rows_per_slice(rows.sparkSession, row_count)
    if row_count <= rows_per_slice:
        return _Slices(rows, list(by), None)

    # Limit the boundaries to twice the expected maximum to bound the broadcast. Any subset gives correct results.
    group_key = struct(*by)
    sort_key = struct(*order)
    boundaries = _compute_slice_boundaries(
        rows, group_key, sort_key, rows_per_slice, max(SAMPLES_PER_SLICE, min_rows)
    )
    boundaries, boundary_count = materialize_with_count(
        boundaries.limit(2 * MAX_SLICES)
    )
    if boundary_count == 0:
        return _Slices(rows, list(by), None)

    boundaries = boundaries.groupBy("_group").agg(
        sort_array(collect_list("_cut")).alias("_cuts")
    )
    rows = rows.join(broadcast(boundaries), group_key == col("_group"), "left").drop(
        "_group"
    )
    # A row's slice number is the count of boundaries before it, found by binary search.
    for bit in reversed(range(boundary_count.bit_length())):
        candidate = col("_slice") + (1 << bit)
        is_past_boundary = try_element_at("_cuts", candidate) < sort_key
        rows = rows.withColumn(
            "_slice", when(is_past_boundary, candidate).otherwise(col("_slice"))
        )
    return _Slices(
        rows.drop("_cuts"), list(by), rows.filter(isnotnull("_cuts")).drop("_cuts")
    )


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, tuple[Aggregate, ColumnOrName]],
    totals: Mapping[str, ColumnOrName] | None = None,
    backwards: bool = False,
) -> DataFrame:
    """Add cumulative aggregates from the start of each group (its end if ``backwards``) through the current row.

    ``running`` maps each new column to ``F.sum``, ``F.min`` or ``F.max`` and the value to aggregate.
    ``totals`` maps additional new columns to a value that is summed over the whole group.
    """
    totals = totals or {}
    direction = desc if backwards else asc
    values = {name: as_column(value) for name, (_, value) in running.items()}
    values |= {name: as_column(value) for name, value in totals.items()}
    slices = _slice(rows, by, order)

    context_dfs = []
    if slices.cut_rows is not None:
        # One context row per slice carries the partial aggregates of the other slices.
        per_slice = (
            slices.cut_rows.withColumns(values)
            .groupBy(*slices.by, "_slice")
            .agg(
                *[
                    aggregate(name).alias(name)
                    for name, (aggregate, _) in running.items()
                ],
                *[F.sum(name).alias(name) for name in totals],
            )
        )
        group_window = Window.partitionBy(*slices.by)
        preceding_slices = group_window.orderBy(direction("_slice")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_over = {
            name: aggregate(name).over(preceding_slices)
            for name, (aggregate, _) in running.items()
        }
        carry_over |= {
            name: F.sum(name).over(group_window) - zeroifnull(name) for name in totals
        }
        context_dfs.append(per_slice.withColumns(carry_over))

    ordered_window = slices.window().orderBy("_real", *map(direction, order))
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        name: aggregate(name).over(running_window)
        for name, (aggregate, _) in running.items()
    }
    columns |= {name: F.sum(name).over(full_window) for name in totals}
    return _Slices(slices.rows.withColumns(values), slices.by, None).apply(
        columns, context_dfs
    )


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a bigint row number that starts at 1 in each group."""
    return with_running_aggregates(rows, by, order, {output_col: (F.sum, lit(1))})


def with_neighbours(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``before`` rows back and ``after`` rows ahead.

    ``columns`` takes the ordered window and returns the new columns, such as ``F.lag(...).over(window)``.
    """
    slices = _slice(rows, by, order, min_rows=max(before, after))

    # Copy the rows at each slice boundary into the adjacent slice. No row needs neighbours from two slices away.
    context_dfs = []
    for overlap, direction, offset in ((before, desc, 1), (after, asc, -1)):
        if overlap and slices.cut_rows is not None:
            boundary_rows = top_k(
                slices.cut_rows,
                [*slices.by, "_slice"],
                [*map(direction, order)],
                overlap,
                "_edge",
            )
            context_dfs.append(
                boundary_rows.drop("_edge").withColumn("_slice", col("_slice") + offset)
            )
    return slices.apply(columns(slices.window().orderBy(*order)), context_dfs)
