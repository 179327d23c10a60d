"""Corpus-wide deduplication of long repeated passages, using a word-level sparse suffix array.

A *window* is ``min_words`` consecutive words. Its *anchor* is the start of its ``anchor_words``-gram with the lowest
hash. This is a minimiser: it depends only on the window's content and is usually shared by adjacent windows. Only
suffixes that start at anchors are indexed, and identical windows always have their anchor at the same offset.

Suffixes with a common prefix are shuffled to the same task, each with the words of its own windows. The task sorts
them, compares adjacent suffixes and extends the matches in both directions to determine exactly which windows are
identical. A long passage is the union of its windows, so no task needs any more of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from logkiln.llm import spans
from logkiln.llm.corpus import (
    annotate,
    doc_key,
    recurring,
    with_span_content,
    with_document_attribute,
)
from logkiln.llm.texts import ByteSpans, Texts, rolling_hashes
from logkiln.scratch import materialize
from logkiln.workers import rebatch_by_key

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    anchor_words: int = 20,
    group_suffixes: int = 2000,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also occurs earlier in the corpus.

    An occurrence is earlier if it is in an earlier document or starts earlier in the same one. Words are split on
    ASCII whitespace and compared exactly; the whitespace between them is ignored. Adds ``removed`` and ``repeated``
    (which also includes first occurrences) as UTF-8 byte spans of the original text, and their total lengths as
    ``removed_bytes`` and ``repeated_bytes``.

    Null texts and texts shorter than ``min_words`` are unchanged. Duplicate rows count as one document, so they are
    not deduplicated against each other, and rows without an id are ordered last. Texts are never truncated, and empty
    input gives empty output. Other columns pass through unless their name collides with an output column.

    ``anchor_words`` trades more suffixes against fewer spurious candidate matches, and suffixes with a common prefix
    are salted into groups of about ``group_suffixes``. Neither parameter affects the result.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be at least 1 and at most min_words")
    repeated_spans = _find_repeated_spans(docs, min_words, anchor_words, group_suffixes)
    labeled_spans = repeated_spans.withColumn(
        "is_copy", explode(array_distinct(array(lit(False), "is_copy")))
    )
    spans_agg = struct(
        spans.collect_spans(~col("is_copy")).alias("all"),
        spans.collect_spans(col("is_copy")).alias("copies"),
    )
    passages = spans.merge_spans(
        labeled_spans.repartition("doc_key"), ["doc_key", "is_copy"]
    )
    annotated = with_document_attribute(
        docs, passages.groupBy("doc_key").agg(spans_agg.alias("repeated")), "repeated"
    ).withColumns(
        {
            "repeated": coalesce("repeated.all", array()),
            "removed": coalesce("repeated.copies", array()),
        }
    )
    byte_totals = {
        f"{name}_bytes": spans.total_length(name) for name in ("repeated", "removed")
    }
    return annotated.withColumns(
        {"text": spans.remove_spans("text", "removed"), **byte_totals}
    )


def _find_repeated_spans(
    docs: DataFrame, min_words: int, anchor_words: int, group_suffixes: int
) -> DataFrame:
    """Return ``doc_key``, ``start`` and ``end`` of each run of repeated windows; ``is_copy`` flags later occurrences."""

    def sample_batch(texts: Texts) -> dict:
        return _sample_suffixes(texts, min_words, anchor_words)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            yield from _compare_suffixes(batch, min_words, anchor_words)

    sample_schema = """suffixes array<struct<start int, end int, hash bigint, words_before int>>,
        inner array<struct<start int, end int, is_copy boolean>>"""
    sampled = materialize(
        annotate(docs.select(doc_key(), "text"), sample_batch, sample_schema).drop(
            "text"
        )
    )
    suffixes = with_span_content(
        docs, recurring(sampled.select("doc_key", inline("suffixes")))
    )
    num_salts = ceil(col("occurrences") / group_suffixes)
    salted_key = col("hash").bitwiseXOR(pmod(xxhash64("doc_key", "start"), num_salts))
    salted_suffixes = suffixes.select(
        salted_key.alias("group"),
        (num_salts > 1).alias("is_part"),
        "doc_key",
        "start",
        "words_before",
        "content",
    )
    match_schema = f"doc_key {dict(sampled.dtypes)['doc_key']}, start int, end int, is_copy boolean, digest binary"
    sorted_suffixes = salted_suffixes.repartition("group").sortWithinPartitions(
        "group", "doc_key", "start"
    )
    compared = materialize(sorted_suffixes.mapInArrow(compare_partition, match_schema))

    # A window's first occurrence within one salt bucket still has to be compared with those in the other buckets.
    unresolved = compared.filter("digest is not null")
    position = struct("doc_key", "start")
    first_occurrences = unresolved.groupBy("digest").agg(
        F.min(position).alias("first"), count("*").alias("parts")
    )
    cross_bucket_matches = unresolved.join(
        materialize(first_occurrences.filter("parts > 1")), "digest"
    )
    return (
        sampled.select("doc_key", inline("inner"))
        .union(compared.filter("digest is null").drop("digest"))
        .union(
            cross_bucket_matches.select(
                "doc_key", "start", "end", position != col("first")
            )
        )
    )


def _sample_suffixes(
    texts: Texts, min_words: int, anchor_words: int
) -> dict[str, pa.Array]:
    """Return each text's ``suffixes``: per anchor, the span of its windows, its ``hash`` and its ``words_before`` offset.

    In periodic text nearly every word is an anchor, and most have the same windows as an earlier anchor. These are
    deduplicated locally: they are reported as runs of ``inner`` repeats, and only the earliest suffix is kept.
    """
    words = texts.words()
    word_hashes = words.hashes()
    window_starts = words.windows(min_words)
    ngram_starts = np.arange(max(len(words) - anchor_words + 1, 0))
    ngram_hashes = rolling_hashes(
        word_hashes, ngram_starts, ngram_starts + anchor_words
    )
    minimisers = _sliding_minimum(
        (ngram_hashes & ~_LOW_32_BITS_MASK) | ngram_starts.view(np.uint64),
        min_words - anchor_words + 1,
    )
    window_anchors = (minimisers[window_starts] & _LOW_32_BITS_MASK).view(np.int64)
    run_bounds = np.flatnonzero(np.diff(window_anchors, prepend=-1, append=-1))
    anchors = window_anchors[run_bounds[:-1]]
    starts = window_starts[run_bounds[:-1]]
    ends = window_starts[run_bounds[1:] - 1] + min_words
    suffix_spans = ByteSpans(texts, words.start[starts], words.end[ends - 1])

    is_repeated, is_copy = _duplicate_masks(
        rolling_hashes(word_hashes, starts, ends) + suffix_spans.owner.view(np.uint64)
    )
    is_first = ~is_copy
    inner_spans = suffix_spans[is_repeated]
    is_copy = is_copy[is_repeated]
    is_boundary = np.ones(len(inner_spans) + 1, bool)
    is_boundary[1:-1] = (inner_spans.start[1:] > inner_spans.end[:-1]) | (
        is_copy[1:] != is_copy[:-1]
    )
    return {
        "suffixes": suffix_spans[is_first].listed(
            hash=ngram_hashes[anchors[is_first]].view(np.int64),
            words_before=(anchors - starts)[is_first],
        ),
        "inner": ByteSpans(
            texts, inner_spans.start[is_boundary[:-1]], inner_spans.end[is_boundary[1:]]
        ).listed(is_copy=is_copy[is_boundary[:-1]]),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: values that occur more than once, and occurrences after the first."""
    _, first_index, inverse, counts = np.unique(
        values, return_index=True, return_inverse=True, return_counts=True
    )
    return counts[inverse] > 1, first_index[inverse] != np.arange(len(values))


class _SortedRows:
    """Sort order of rows of word ids, with the longest common prefix (LCP) length of each adjacent pair."""

    def __init__(self, rows: np.ndarray):
        rows = np.ascontiguousarray(rows, np.int32)
        self._order = np.argsort(
            rows.view(f"S{rows.itemsize * rows.shape[1]}")[:, 0], kind="stable"
        )
        sorted_rows = rows[self._order]
        mismatches = sorted_rows[1:] != sorted_rows[:-1]
        self._shared = np.concatenate(
            [
                [0],
                np.where(
                    mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]
                ),
            ]
        )

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return an equivalence class id per row; rows with the same first ``prefix_length`` values share an id."""
        class_ids = np.empty(len(self._order), np.int64)
        class_ids[self._order] = np.cumsum(self._shared < prefix_length)
        return class_ids


def _compare_suffixes(
    batch: pa.RecordBatch, min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated windows in a batch of suffix groups. Each group must be complete and in corpus order."""
    texts = Texts(batch["content"])
    words = texts.words()
    word_ids = words.strings().dictionary_encode().indices.to_numpy()
    starts = words.bounds[:-1, None]
    ends = words.bounds[1:, None]
    anchors = starts + batch["words_before"].to_numpy()[:, None]
    group_ids = batch["group"].dictionary_encode().indices.to_numpy()

    def sort_by_context(offsets: np.ndarray) -> _SortedRows:
        positions = anchors + offsets
        context_ids = np.where(
            (starts <= positions) & (positions < ends),
            word_ids.take(positions, mode="clip"),
            -1,
        )
        return _SortedRows(np.column_stack([group_ids, context_ids]))

    # Column n represents the window that starts n words before the anchor.
    shifts = np.arange(min_words - anchor_words + 1)
    right_context = sort_by_context(np.arange(min_words))
    left_context = sort_by_context(-shifts[1:])
    in_bounds = (starts <= anchors - shifts) & (anchors - shifts + min_words <= ends)
    is_repeated = np.zeros_like(in_bounds)
    is_copy = np.zeros_like(in_bounds)
    for shift in shifts:
        rows = np.flatnonzero(in_bounds[:, shift])
        window_ids = right_context.classes(1 + min_words - shift) * (
            len(texts) + 1
        ) + left_context.classes(1 + shift)
        is_repeated[rows, shift], is_copy[rows, shift] = _duplicate_masks(
            window_ids[rows]
        )

    def to_byte_spans(
        rows: np.ndarray, max_shift: np.ndarray, min_shift: np.ndarray
    ) -> ByteSpans:
        positions = anchors[rows, 0]
        return ByteSpans(
            texts,
            words.start[positions - max_shift],
            words.end[positions - min_shift + min_words - 1],
        )

    def to_record_batch(
        rows: np.ndarray,
        byte_spans: ByteSpans,
        are_copies: bool,
        digests: pa.Array | None = None,
    ) -> pa.RecordBatch:
        base_offsets = batch["start"].to_numpy()[rows] - texts.offsets[rows]
        return pa.record_batch(
            {
                "doc_key": batch["doc_key"].take(rows),
                "start": (base_offsets + byte_spans.start).astype(np.int32),
                "end": (base_offsets + byte_spans.end).astype(np.int32),
                "is_copy": np.full(len(rows), are_copies),
                "digest": (
                    pa.nulls(len(rows), pa.binary()) if digests is None else digests
                ),
            }
        )

    # All windows of a suffix overlap at its anchor, so any subset of them forms one contiguous span.
    for mask, are_copies in ((is_copy, True), (is_repeated & ~is_copy, False)):
        rows = np.flatnonzero(mask.any(axis=1))
        byte_spans = to_byte_spans(
            rows,
            shifts[-1] - mask[rows, ::-1].argmax(axis=1),
            mask[rows].argmax(axis=1),
        )
        yield to_record_batch(rows, byte_spans, are_copies)

    rows, shift = np.nonzero(
        in_bounds & ~is_copy & batch["is_part"].to_numpy(zero_copy_only=False)[:, None]
    )
    byte_spans = to_byte_spans(rows, shift, shift)
    normalised = (
        b" ".join(texts.content[start:stop].split())
        for start, stop in zip(byte_spans.start, byte_spans.end)
    )
    yield to_record_batch(
        rows,
        byte_spans,
        False,
        pa.array(map(xxhash.xxh3_128_digest, normalised), pa.binary()),
    )
