"""Corpus-wide deduplication of multi-line boilerplate such as menus, footers and licence headers.

Chunks are sliding windows of a few lines, one starting at every line, so even a short duplicate block is detected
regardless of the surrounding text. Rolling hashes find candidate duplicates, which are confirmed by comparing bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    decode,
    expr,
    inline,
    regexp_replace,
    struct,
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

_BLANK_LINES_PATTERN = r"\n[\x20\x09-\x0D]*\n"


def remove_repeated_chunks(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Remove every sequence of at least ``min_lines`` lines that duplicates an earlier one from ``text``.

    Blank lines are neither counted nor compared, and those within or after a duplicate are removed with it. A duplicate
    must not overlap the earlier sequence, so the first ``min_lines`` of many consecutive identical lines are kept. The
    first occurrence of each line in the corpus is always kept.

    Adds ``removed``, the removed UTF-8 byte spans of the original text, and ``removed_bytes``, their total length.
    An exact duplicate of an earlier text becomes empty. Null texts and texts with fewer than ``min_lines`` lines are
    unchanged. Duplicate rows count as one document and are not deduplicated against each other. Rows with a null id
    sort last. Texts are not truncated, and empty input gives empty output. Other columns pass through unless their
    names collide with an output column.
    """
    if min_lines < 2:
        raise ValueError("min_lines must be at least 2")

    def extract_chunks(texts: Texts) -> dict:
        return {"chunks": chunks(texts, min_lines)}

    schema = "chunks array<struct<start int, end int, hash bigint, gap int>>"
    chunks_df = materialize(
        annotate(docs.select(doc_key(), "text"), extract_chunks, schema).drop("text")
    )
    candidates_df = materialize(
        recurring(chunks_df.select("doc_key", inline("chunks"))).drop("occurrences")
    )
    # Latin-1 maps each byte to one character, so distinct byte sequences stay distinct even if they are invalid UTF-8.
    normalized_content = regexp_replace(
        decode("content", "ISO-8859-1"), _BLANK_LINES_PATTERN, "\n"
    )
    originals = with_span_content(docs, candidates_df.drop("gap")).groupBy(
        "hash", normalized_content
    )
    originals = originals.agg(
        F.min(struct("doc_key", "start", "end", "hash")).alias("first")
    ).select("first")
    overlaps_original = expr(
        "doc_key = first.doc_key and hash = first.hash and start between first.start and first.end"
    )
    duplicates_df = candidates_df.join(
        originals, overlaps_original, "left_anti"
    ).withColumn("end", expr("end + gap"))

    removed_df = (
        spans.merge_spans(duplicates_df, ["doc_key"])
        .groupBy("doc_key")
        .agg(spans.collect_spans().alias("removed"))
    )
    annotated_df = with_document_attribute(docs, removed_df, "removed").withColumn(
        "removed", coalesce("removed", array())
    )
    return annotated_df.withColumns(
        {
            "text": spans.remove_spans("text", "removed"),
            "removed_bytes": spans.total_length("removed"),
        }
    )


def chunks(texts: Texts, size: int) -> pa.Array:
    """Return each text's sliding windows of ``size`` non-blank lines.

    Each chunk has the ``start`` offset of its first line, the ``end`` offset of its last line, a ``hash`` of its lines,
    and ``gap``, the number of bytes up to the next line or the end of the text.
    """
    lines = texts.lines()
    first_line = lines.windows(size)
    chunk_spans = ByteSpans(
        texts, lines.start[first_line], lines.end[first_line + size - 1]
    )
    next_line_start = np.append(lines.start, len(texts.content))[first_line + size]
    gap = (
        np.minimum(next_line_start, texts.offsets[chunk_spans.owner + 1] - 1)
        - chunk_spans.end
    )
    return chunk_spans.listed(
        hash=rolling_hashes(lines.hashes(), first_line, first_line + size).view(
            np.int64
        ),
        gap=gap,
    )
