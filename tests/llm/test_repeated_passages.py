"""Tests for passage deduplication with a sparse suffix array against a brute-force index of all word windows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from logkiln.llm import queries
from logkiln.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    corpus,
    deduplicate_and_sort,
    make_edge_case_rows,
    generate_text,
    records,
    read_sample_table,
)
from tests.support import get_data_folder, collect_rows

RESULT_COLUMNS = ["doc_id", "text", "removed_bytes", "repeated_bytes"]


def reference_remove_repeated_passages(rows, min_words):
    windows_by_doc = {}
    for row in deduplicate_and_sort(rows):
        word_matches = list(re.finditer(rb"\S+", (row[1] or "").encode()))
        words = [match[0] for match in word_matches]
        window_ends = enumerate(word_matches[min_words - 1 :])
        windows_by_doc[row] = [
            (
                hash(tuple(words[n : n + min_words])),
                word_matches[n].start(),
                last_word.end(),
            )
            for n, last_word in window_ends
        ]
    counts = Counter(
        window_hash
        for windows in windows_by_doc.values()
        for window_hash, _, _ in windows
    )
    seen = set()
    cleaned = {}
    for (doc_id, text), windows in windows_by_doc.items():
        content = np.frombuffer((text or "").encode(), np.uint8)
        removed_mask, repeated_mask = np.zeros((2, len(content)), bool)
        for window_hash, start, end in windows:
            if counts[window_hash] > 1:
                repeated_mask[start:end] = True
                removed_mask[start:end] |= window_hash in seen
                seen.add(window_hash)
        remaining_text = content[~removed_mask].tobytes().decode()
        cleaned[doc_id, text] = (
            doc_id,
            text and remaining_text,
            int(removed_mask.sum()),
            int(repeated_mask.sum()),
        )
    return Counter(cleaned[row] for row in rows)


@pytest.mark.parametrize(
    ("min_words", "anchor_words", "group_suffixes"),
    [(12, 3, 2000), (12, 5, 4), (9, 9, 2000)],
)
def test_passage_deduplication_matches_reference(
    spark, min_words, anchor_words, group_suffixes
):
    # A two-word vocabulary yields many matches of every length, with suffixes that share only a short prefix sorted between them.
    rng = random.Random(min_words)
    texts = [
        "".join(rng.choices(["a ", "a\n ", "é "], k=rng.randrange(40)))
        for _ in range(150)
    ]
    passage = generate_text(1, 60).split()
    excerpts = [" ".join(passage[n % 23 :][: 8 + n % 31]) for n in range(90)]
    texts += [
        f"{generate_text(10 + n, n % 9)} {excerpt} {generate_text(200 + n, 20)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += ["same " * 300, "one two three " * 50, *[generate_text(2, 80)] * 25]
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, generate_text(2, 80))]
    result = remove_repeated_passages(
        corpus(spark, rows, clashing=True), min_words, anchor_words, group_suffixes
    )
    assert Counter(
        collect_rows(result, *RESULT_COLUMNS)
    ) == reference_remove_repeated_passages(rows, min_words)


def test_default_minimum_passage_length_is_50_words(spark):
    rows = [
        (n, f"start{n} {generate_text(num_words, num_words)} end{n}")
        for n, num_words in enumerate([50, 50, 49, 49])
    ]
    first, second, *others = records(
        remove_repeated_passages(corpus(spark, rows)).orderBy("doc_id")
    )
    expected_spans = [{"start": 7, "end": 7 + len(generate_text(50, 50).encode())}]
    assert (first["text"], first["repeated"], first["removed"]) == (
        rows[0][1],
        expected_spans,
        [],
    )
    assert (second["text"], second["repeated"], second["removed"]) == (
        "start1  end1",
        expected_spans,
        expected_spans,
    )
    assert [(row["text"], row["repeated"]) for row in others] == [
        (text, []) for _, text in rows[2:]
    ]


def test_handles_sample_data_and_empty_corpus(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_table()]
    result = queries.without_repeated_passages(spark, get_data_folder("sf0.01"))
    assert Counter(
        collect_rows(result, *RESULT_COLUMNS)
    ) == reference_remove_repeated_passages(rows, 50)
    assert remove_repeated_passages(corpus(spark, [])).collect() == []
