"""Tests for line deduplication against a brute-force search for repeated runs of lines. Texts built here are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from logkiln.llm import line_chunks, queries
from logkiln.llm.texts import Texts
from tests.llm.support import (
    corpus,
    deduplicate_and_sort,
    make_edge_case_rows,
    generate_text,
    records,
    read_sample_table,
)
from tests.support import get_data_folder, collect_rows


def block(seed, num_lines):
    return "\n".join(generate_text(1000 * seed + i, 6) for i in range(num_lines))


def get_chunks(text, size=2):
    (chunks,) = line_chunks.chunks(
        Texts(pa.array([text], pa.string())), size
    ).to_pylist()
    return [
        (chunk["hash"], text.encode()[chunk["start"] : chunk["end"]].decode())
        for chunk in chunks
    ]


def reference_remove_repeated_lines(rows, min_lines=2):
    """Remove each run of `min_lines` to five lines that matches an earlier, non-overlapping run."""
    seen, cleaned = set(), {}
    for doc_id, text in deduplicate_and_sort(rows):
        content = (text or "").encode()
        lines = []
        line_offsets = []
        offset = 0
        for line in content.split(b"\n"):
            if line.strip():
                lines.append(line)
                line_offsets.append(offset)
            offset += len(line) + 1
        line_offsets.append(len(content))
        keep_mask = np.ones(len(content), bool)
        for i, size in product(range(len(line_offsets)), range(min_lines, 6)):
            if i >= size:
                seen.add(tuple(lines[i - size : i]))
            if i + size <= len(lines) and tuple(lines[i : i + size]) in seen:
                keep_mask[line_offsets[i] : line_offsets[i + size]] = False
        remaining_text = np.frombuffer(content, np.uint8)[keep_mask].tobytes().decode()
        cleaned[doc_id, text] = (
            doc_id,
            text and remaining_text,
            int((~keep_mask).sum()),
        )
    return Counter(cleaned[row] for row in rows)


@pytest.mark.parametrize("size", [2, 4])
def test_chunks_form_a_sliding_window_over_lines(size):
    for text in [
        block(1, 300),
        "same\n" * 99 + "same",
        *(block(2, num_lines) for num_lines in range(size, 12)),
    ]:
        lines = text.split("\n")
        expected = [
            "\n".join(lines[i : i + size]) for i in range(len(lines) - size + 1)
        ]
        assert [chunk for _, chunk in get_chunks(text, size)] == expected
    assert get_chunks("\n\nonly one line\n \n") == get_chunks(None) == []


def test_chunks_are_shift_invariant():
    original_chunks = set(get_chunks(block(1, 200)))
    for lines_before in range(1, 8):
        shifted_chunks = set(
            get_chunks(f"{block(2, lines_before)}\n{block(1, 200)}\n{block(3, 5)}")
        )
        assert len(original_chunks) == 199 and original_chunks <= shifted_chunks


@pytest.mark.parametrize("min_lines", [2, 3])
def test_fully_removes_short_repeated_blocks_regardless_of_context(spark, min_lines):
    rows, expected = [], []
    for n, (size, lines_above, lines_below) in enumerate(
        product(range(1, 6), range(4), range(4))
    ):
        prefix = "".join(f"line {i} above {n}\n" for i in range(lines_above))
        suffix = "".join(f"line {i} below {n}\n" for i in range(lines_below))
        rows.append((n, f"{prefix}{block(size, size)}\n{suffix}"))
        is_first = lines_above == lines_below == 0
        expected.append(
            rows[-1] if is_first or size < min_lines else (n, prefix + suffix)
        )
    assert (
        collect_rows(
            line_chunks.remove_repeated_chunks(corpus(spark, rows), min_lines),
            "doc_id",
            "text",
        )
        == expected
    )


@pytest.mark.parametrize("min_lines", [2, 3])
def test_overlapping_runs_and_runs_with_blank_lines_match_reference(spark, min_lines):
    rng = random.Random(2)
    lines = [*"abcdefghijklmné", " a", "a\r", "", " \t"]
    texts = [
        "x\n" * 3,
        "y\n" * 9,
        "p\nq\n" * 5,
        *("\n".join(rng.choices(lines, k=n % 14)) for n in range(200)),
    ]
    rows = list(enumerate(texts))
    result = line_chunks.remove_repeated_chunks(corpus(spark, rows), min_lines)
    assert Counter(
        collect_rows(result, "doc_id", "text", "removed_bytes")
    ) == reference_remove_repeated_lines(rows, min_lines)


def test_line_deduplication_matches_reference(spark):
    rng = random.Random(1)
    shared_blocks = [
        block(1, 20),
        block(2, 12),
        "same\n" * 70,
        "a single shared line",
        "crlf\r\n\r\nlines\r\n" * 3,
    ]
    texts = [
        f"{block(10 + n, n % 5)}\n{rng.choice(shared_blocks)}\n\n{block(200 + n, n % 4)}"
        for n in range(150)
    ]
    rows = [
        *enumerate([*texts, *[block(3, 9)] * 30, block(4, 9)]),
        *make_edge_case_rows(),
        (None, block(3, 9)),
    ]
    result = line_chunks.remove_repeated_chunks(corpus(spark, rows, clashing=True))
    assert Counter(
        collect_rows(result, "doc_id", "text", "removed_bytes")
    ) == reference_remove_repeated_lines(rows)
    rows_by_id = {row["doc_id"]: row for row in records(result)}
    assert [rows_by_id[n]["text"] for n in (150, 151, 180)] == [
        block(3, 9),
        "",
        block(4, 9),
    ]
    assert (
        rows_by_id[151]["removed"] == [{"start": 0, "end": len(block(3, 9).encode())}]
        and rows_by_id[151]["hash"] == "own"
    )


def test_keeps_distinct_chunks_on_hash_collision(spark, monkeypatch):
    original_recurring = line_chunks.recurring
    monkeypatch.setattr(
        line_chunks,
        "recurring",
        lambda spans: original_recurring(spans.withColumn("hash", lit(0))),
    )
    docs = corpus(spark, [(1, "a\nb"), (2, "c\nd"), (3, "a\nb")])
    assert collect_rows(line_chunks.remove_repeated_chunks(docs), "doc_id", "text") == [
        (1, "a\nb"),
        (2, "c\nd"),
        (3, ""),
    ]


def test_handles_sample_data_and_empty_corpus(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_table()]
    result = queries.without_repeated_lines(spark, get_data_folder("sf0.01"))
    assert Counter(
        collect_rows(result, "doc_id", "text", "removed_bytes")
    ) == reference_remove_repeated_lines(rows)
    assert line_chunks.remove_repeated_chunks(corpus(spark, [])).collect() == []
