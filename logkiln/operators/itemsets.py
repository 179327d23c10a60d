"""Frequent itemset mining over weighted baskets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, sort_array

from logkiln.scratch import materialize, materialize_with_count


def find_frequent_itemsets(
    baskets: DataFrame, weight_cols: Sequence[str], min_support: int
) -> DataFrame:
    """Return every non-empty itemset (``items``) whose total in the first of ``weight_cols`` reaches ``min_support``.

    ``baskets`` has one row per ``basket`` and ``item``, with the basket's weights. Every weight column is summed
    per itemset, which MLlib's FP-growth does not support. Infrequent items are pruned before baskets are collected,
    identical baskets are then merged, and frequent itemsets are extended one item at a time.
    """
    weight_sums = [F.sum(name).alias(name) for name in weight_cols]

    def find_frequent(df: DataFrame, key: str) -> tuple[DataFrame, int]:
        return materialize_with_count(
            df.groupBy(key).agg(*weight_sums).filter(col(weight_cols[0]) >= min_support)
        )

    frequent_items, _ = find_frequent(baskets, "item")
    levels = [frequent_items.select(array("item").alias("items"), *weight_cols)]
    pruned = baskets.join(frequent_items, "item", "left_semi")
    collected = pruned.groupBy("basket", *weight_cols).agg(
        sort_array(collect_list("item")).alias("rest")
    )

    # Each row represents the baskets that contain the prefix ``items``, followed by the suffix ``rest``.
    suffix_expr = "slice(rest, index + 2, size(rest)) as rest"
    exploded = (
        collected.groupBy("rest")
        .agg(*weight_sums)
        .selectExpr("*", "posexplode(rest) as (index, item)")
    )
    prefixes = exploded.selectExpr("array(item) as items", suffix_expr, *weight_cols)
    while True:
        exploded = prefixes.selectExpr("*", "posexplode(rest) as (index, item)")
        candidates = exploded.selectExpr(
            "array_append(items, item) as items", suffix_expr, *weight_cols
        )
        candidates = materialize(candidates.groupBy("items", "rest").agg(*weight_sums))
        level, count = find_frequent(candidates, "items")
        if count == 0:
            return reduce(DataFrame.union, levels)
        levels.append(level)
        prefixes = candidates.join(level, "items", "left_semi")
