"""Detect benchmark contamination using Wu-Manber search for the word n-grams (windows) of benchmark items.

Executors build the bounded-size search tables. A single pass over the corpus then yields a small set of candidate
n-grams, which are joined to the benchmark's windows on bucket and exact words. The corpus is therefore searched once
regardless of benchmark size, and the benchmark is never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    isnull,
    octet_length,
    sequence,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from logkiln.llm.corpus import (
    annotate,
    doc_key,
    unique_column_name,
    with_document_attribute,
)
from logkiln.llm.texts import (
    ByteSpans,
    Texts,
    to_list_array,
    build_byte_class_table,
    concat_ranges,
)
from logkiln.llm.wu_manber import MAX_CELL_BITS, WuManber
from logkiln.operators.grouping import lookup
from logkiln.operators.membership import build_bit_array
from logkiln.scratch import materialize, materialize_with_metric

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD = 0.05

_WORD_BYTES = build_byte_class_table(rb"[0-9a-z\x80-\xFF]")
_BYTES_PER_WORD = 6
_RUNS_SCHEMA = "runs array<struct<first int, length int, bucket bigint, words binary>>"
_WINDOW_JOIN_KEYS = ["bucket", "words"]


def _words(texts: Texts) -> ByteSpans:
    return texts.lower().words(_WORD_BYTES)


def _runs(
    words: ByteSpans,
    hashes: np.ndarray,
    searcher: WuManber,
    ends_by_length: Mapping[int, np.ndarray],
) -> pa.Array:
    """Build each text's list of n-grams. ``ends_by_length`` maps an n-gram length to the last-word indexes."""
    empty = np.empty(0, np.int64)
    last = np.concatenate([empty, *ends_by_length.values()])
    length = np.repeat(
        np.array(list(ends_by_length), np.int64),
        np.array([len(ends) for ends in ends_by_length.values()], np.int64),
    )
    buckets = [
        searcher.buckets(hashes, ends, size).view(np.int64)
        for size, ends in ends_by_length.items()
    ]
    order = np.argsort(last)
    first = (last - length + 1)[order]
    length = length[order]
    ngram_words = to_list_array(
        np.append(0, np.cumsum(length)), words.strings(concat_ranges(first, length))
    )
    fields = {
        "first": first - words.bounds[words.owner[first]],
        "length": length,
        "bucket": np.concatenate([empty, *buckets])[order],
        "words": pc.binary_join(ngram_words, pa.scalar(b" ", pa.large_binary())),
    }
    return to_list_array(np.searchsorted(last[order], words.bounds), fields)


def _index_benchmark_items(
    items_df: DataFrame, searcher: WuManber, window_words: int
) -> DataFrame:
    """Add each item's windows as ``runs``. A batch's search table ``entries`` are all stored on its first item."""

    def index_batch(texts: Texts) -> dict:
        words = _words(texts)
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window_words)
        ends = {}
        cells = [np.empty(0, np.int64)]
        bits = [np.empty(0, np.uint64)]
        for length in np.unique(lengths[lengths > 0]).tolist():
            ends[length] = concat_ranges(
                words.bounds[:-1] + length - 1,
                (lengths == length) * (words.counts - length + 1),
            )
            for acc, values in zip(
                (cells, bits), searcher.entries(hashes, ends[length], length)
            ):
                acc.append(values)
        entries = {
            "cell": np.concatenate(cells),
            "bits": np.concatenate(bits).view(np.int64),
        }
        offsets = np.minimum(np.arange(len(texts) + 1), 1) * len(entries["cell"])
        return {
            "runs": _runs(words, hashes, searcher, ends),
            "entries": to_list_array(offsets, entries),
        }

    return annotate(
        items_df,
        index_batch,
        f"{_RUNS_SCHEMA}, entries array<struct<cell int, bits bigint>>",
    ).drop("text")


def _find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int, max_cell_bits: int
) -> DataFrame:
    """Return ``doc_key``, ``n_words``, ``hit_words`` and ``item_ids`` for documents containing a benchmark window."""
    items_df = benchmark_df.selectExpr("string(item_id) as item_id", "text")
    total_bytes = items_df.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    searcher = WuManber.for_patterns(total_bytes // _BYTES_PER_WORD, max_cell_bits)
    window_length = get("runs.length", 0)
    items_df, lengths = materialize_with_metric(
        _index_benchmark_items(items_df, searcher, window_words),
        collect_set(window_length),
    )
    cells = build_bit_array(items_df.select(inline("entries")), searcher.size).view(
        np.uint64
    )
    broadcast_cells = docs_df.sparkSession.sparkContext.broadcast(cells)

    def search_batch(texts: Texts) -> dict:
        words = _words(texts)
        hashes = words.hashes()
        ends = {
            length: searcher.search(broadcast_cells.value, words, hashes, length)
            for length in lengths
        }
        return {"n_words": words.counts, "runs": _runs(words, hashes, searcher, ends)}

    candidates_df = annotate(
        docs_df.select(doc_key(), "text"),
        search_batch,
        f"n_words bigint, {_RUNS_SCHEMA}",
    )
    candidates_df = materialize(
        candidates_df.select("doc_key", "n_words", inline("runs"))
    )
    broadcast_cells.unpersist()

    # Group repeated occurrences so that each window is looked up only once per document.
    candidates_df = candidates_df.groupBy(
        "doc_key", "n_words", "length", *_WINDOW_JOIN_KEYS
    ).agg(collect_set("first").alias("firsts"))
    windows_df = items_df.select("item_id", inline("runs")).groupBy(*_WINDOW_JOIN_KEYS)
    windows_df = windows_df.agg(collect_set("item_id").alias("item_ids"))
    hit_indexes = flatten(
        transform("firsts", lambda first: sequence(first, first + col("length") - 1))
    )
    nested_arrays = {
        "hit_words": collect_set(hit_indexes),
        "item_ids": collect_set("item_ids"),
    }
    agg_exprs = [
        sort_array(array_distinct(flatten(arrays))).alias(name)
        for name, arrays in nested_arrays.items()
    ]
    return (
        lookup(candidates_df, windows_df, _WINDOW_JOIN_KEYS)
        .groupBy("doc_key", "n_words")
        .agg(*agg_exprs)
    )


def _is_contaminated(threshold: float) -> Column:
    min_ratio = Fraction(threshold).limit_denominator()
    hit_count = F.size("hit_words").cast("bigint")
    return (hit_count > 0) & (
        hit_count * min_ratio.denominator >= col("n_words") * min_ratio.numerator
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold: float = CONTAMINATION_THRESHOLD,
    max_cell_bits: int = MAX_CELL_BITS,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (matched word indexes), ``n_hit``, sorted ``item_ids`` and ``contaminated``.

    A word is a run of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased. A window is
    ``window_words`` consecutive words from the ``text`` of a benchmark item, or the whole item if it is shorter. A word
    is a hit if it falls within a matching window. A document is contaminated if it has at least one hit and the
    fraction of hit words is at least ``threshold``. ``max_cell_bits`` limits the size of the search tables and does not
    affect the results.

    Null or empty text has no words in either input, and an empty benchmark matches nothing. Each ``item_id`` is listed
    once, as a string; items with a null id still match but are not listed. Texts are searched in full regardless of
    length. All rows are preserved, including duplicates, and empty input gives empty output. Other columns pass through
    unless they share a name with an output column.
    """
    array_cols = ("hit_words", "item_ids")
    match_col = unique_column_name(docs_df, "quotes")
    matches_df = _find_benchmark_matches(
        docs_df, benchmark_df, window_words, max_cell_bits
    ).select("doc_key", struct(*array_cols))
    annotated_df = annotate(
        with_document_attribute(docs_df, matches_df, match_col),
        lambda texts: {"n_words": _words(texts).counts},
        "n_words bigint",
    )
    result_df = annotated_df.withColumns(
        {name: coalesce(col(match_col)[name], array()) for name in array_cols}
    ).drop(match_col)
    return result_df.withColumns(
        {
            "n_hit": F.size("hit_words").cast("bigint"),
            "contaminated": _is_contaminated(threshold),
        }
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold: float = CONTAMINATION_THRESHOLD,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated and return the rest unchanged."""
    contaminated_df = _find_benchmark_matches(
        docs_df, benchmark_df, window_words, MAX_CELL_BITS
    ).filter(_is_contaminated(threshold))
    marker_col = unique_column_name(docs_df, "contaminated")
    return (
        with_document_attribute(
            docs_df, contaminated_df.select("doc_key", "n_words"), marker_col
        )
        .filter(isnull(marker_col))
        .drop(marker_col)
    )
