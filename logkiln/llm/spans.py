"""Merge, remove and redact text spans using built-in Spark functions. A span's ``end`` is exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    greatest,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from logkiln.functions.columns import ColumnOrName, as_column, let

_SCAN_BLOCK_SIZE = 256


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running results of folding ``combine`` over an integer array, starting with the initial value 0.

    Appending to an array copies it, so results are accumulated in blocks.
    """

    def scan(array: Column) -> Column:
        def append_value(acc: Column, value: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), value))

        def append_block(acc: Column, offset: Column) -> Column:
            block = aggregate(
                F.slice(array, offset + 1, _SCAN_BLOCK_SIZE),
                F.slice(acc, -1, 1),
                append_value,
            )
            return concat(acc, F.slice(block, 2, _SCAN_BLOCK_SIZE))

        return aggregate(
            sequence(lit(0), size(array), lit(_SCAN_BLOCK_SIZE)),
            F.array(lit(0)),
            append_block,
        )

    return let(values, scan)


def merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` intervals that have the same ``keys``."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn(
        "opening", when(coalesce(col("start") > prev_max_end, lit(True)), col("start"))
    )
    merged_start = F.max("opening").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        marked.select(*keys, merged_start.alias("start"), "end")
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
    )


def collect_spans(condition: Column | bool = True) -> Column:
    """Aggregate a document's rows that satisfy ``condition`` into a sorted array of distinct ``start``/``end`` spans."""
    return sort_array(collect_set(when(lit(condition), struct("start", "end"))))


def total_length(spans: ColumnOrName) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Remove the given UTF-8 byte spans from the text. Spans must be sorted and must not overlap."""
    text, spans = as_column(text), as_column(spans)

    def concat_remaining(content: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(content))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(segments, "")

    return when(size(spans) > 0, let(text.cast("binary"), concat_remaining)).otherwise(
        text
    )


def redact_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Replace each span with ``[kind]``. Spans use code point offsets, must be sorted by start and may overlap."""
    text, spans = as_column(text), as_column(spans)

    def redact(max_ends: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            prefix = substring(
                text, max_ends[index] + 1, span["start"] - max_ends[index]
            )
            return when(
                span["start"] >= max_ends[index],
                concat(prefix, lit("["), span["kind"], lit("]")),
            )

        return concat(
            array_join(transform(spans, render_segment), ""),
            substr(text, element_at(max_ends, -1) + 1),
        )

    return when(
        size(spans) > 0, let(prefix_scan(spans["end"], greatest), redact)
    ).otherwise(text)
