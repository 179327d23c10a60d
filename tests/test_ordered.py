"""Tests that sliced windows match standard Spark windows and split skewed groups into smaller partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, lag, struct

from logkiln.operators.ordered import with_neighbours, with_running_aggregates
from tests.support import collect_rows

ORDER_COLUMNS = ["tied", "id"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data with two hot keys (one null) and many small groups. Most rows tie on the first sort column."""
    return spark.range(6000, numPartitions=4).selectExpr(
        "case when id % 2 = 0 then 'hot' when id % 3 = 0 then null else string(id % 500) end as key",
        "if(id % 10 = 0, -id, 0) as tied",
        "id",
        "if(id between 1000 and 3000, null, pmod(hash(id), 100)) as value",
    )


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_match_standard_window(rows, by, backwards):
    aggregates = {
        "sum": (F.sum, "value"),
        "least": (F.min, "value"),
        "most": (F.max, struct("value", "id")),
    }
    partition_window = Window.partitionBy(*by)
    running_window = partition_window.orderBy(
        *map(desc if backwards else asc, ORDER_COLUMNS)
    )
    expected_columns = {
        name: agg_func(column).over(running_window)
        for name, (agg_func, column) in aggregates.items()
    }
    expected_df = rows.withColumns(expected_columns).withColumn(
        "total", F.sum("value").over(partition_window)
    )
    assert collect_rows(
        with_running_aggregates(
            rows, by, ORDER_COLUMNS, aggregates, {"total": "value"}, backwards
        )
    ) == collect_rows(expected_df)


@pytest.mark.parametrize(("before", "after"), [(2, 1), (0, 40)])
def test_neighbours_are_found_across_slice_boundaries(rows, before, after):
    def build_window_columns(window):
        return {
            "earlier": lag("id", before).over(window),
            "around": F.sum("value").over(window.rowsBetween(-before, after)),
        }

    expected_df = rows.withColumns(
        build_window_columns(Window.partitionBy("key").orderBy(*ORDER_COLUMNS))
    )
    assert collect_rows(
        with_neighbours(
            rows, ["key"], ORDER_COLUMNS, build_window_columns, before, after
        )
    ) == collect_rows(expected_df)


def test_hot_key_is_split_into_small_window_partitions(rows):
    def count_partition_rows(window):
        return {
            "seen": count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
        }

    [(max_partition_size,)] = collect_rows(
        with_neighbours(rows, ["key"], ORDER_COLUMNS, count_partition_rows).agg(
            F.max("seen")
        )
    )
    assert max_partition_size < 3000 / 8
