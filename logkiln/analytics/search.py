"""Text search over raw lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct

from logkiln.functions import keys
from logkiln.operators.grouping import lookup
from logkiln.operators.membership import bloom_might_contain
from logkiln.operators.ordered import with_neighbours
from logkiln.operators.records import LOG_ORDER
from logkiln.scratch import materialize_with_count

BLOCK_POSITIONS = 4096


def _escape_regex(phrase: str) -> str:
    """Return a regex that matches ``phrase`` literally."""
    return "".join(
        char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in phrase
    )


def _filter_context_rows(rows: DataFrame, order: str, context: int) -> DataFrame:
    """Keep the rows within ``context`` rows of an ``is_hit`` row in the same file."""

    def flag_near_hit(window: WindowSpec) -> dict[str, Column]:
        return {"is_near": F.max("is_hit").over(window.rowsBetween(-context, context))}

    return (
        with_neighbours(rows, ["source_file"], [order], flag_near_hit, context, context)
        .filter("is_near")
        .drop("is_near")
    )


def log_search_context(
    lines: DataFrame, phrases: str | Sequence[str], context: int = 2
) -> DataFrame:
    """Return log lines that contain any phrase, ignoring ASCII case, with ``context`` lines before and after.

    Matches are found first. Their context lines are in the same block of positions, or at most ``context`` non-empty
    blocks away, so only those positions are sorted. The line text is joined last, and a Bloom filter at the scan keeps
    unrelated lines out of the shuffle.
    """
    phrases = [phrases] if isinstance(phrases, str) else phrases
    if not phrases:
        raise ValueError("a search needs at least one phrase")

    selected = lines.filter(keys.is_selected())
    hits = selected.filter(
        col("line").rlike("(?i)" + "|".join(map(_escape_regex, phrases)))
    )
    hits = hits.withColumn("is_hit", lit(True))
    hit_positions, count = materialize_with_count(hits.select(*LOG_ORDER, "is_hit"))
    if not count:
        return hits.limit(0)

    block = floor(col("pos") / BLOCK_POSITIONS).alias("block")
    positions = selected.select(*LOG_ORDER, block)
    positions = lookup(
        positions,
        hit_positions.select("source_file").distinct(),
        ["source_file"],
        "left_semi",
    )
    flagged = positions.withColumn("is_hit", lit(False)).unionByName(
        hit_positions.withColumn("block", block)
    )
    blocks = flagged.groupBy("source_file", "block").agg(
        F.max("is_hit").alias("is_hit")
    )
    candidates = lookup(
        flagged,
        _filter_context_rows(blocks, "block", context),
        ["source_file", "block"],
        "left_semi",
    )
    result_keys = _filter_context_rows(
        candidates.groupBy(*LOG_ORDER).agg(F.max("is_hit").alias("is_hit")),
        "pos",
        context,
    )
    result_keys, count = materialize_with_count(result_keys)
    key = struct(*LOG_ORDER)
    return lookup(
        selected.filter(bloom_might_contain(key, result_keys.select(key), count)),
        result_keys,
        LOG_ORDER,
        size=count,
    )
