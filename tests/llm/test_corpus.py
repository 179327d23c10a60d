"""Tests for applying per-document results to a corpus and for merging and redacting spans."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sequence

from logkiln.llm import corpus as helpers
from logkiln.llm import spans
from logkiln.operators import membership
from tests.llm.support import corpus, records
from tests.support import collect_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(0, 20_000, 20)
    matched_ids = {
        row.id
        for row in spark.range(20_000)
        .filter(membership.bloom_might_contain(col("id"), keys, 1000))
        .collect()
    }
    assert matched_ids >= set(range(0, 20_000, 20)) and len(matched_ids) < 2000


@pytest.mark.parametrize("bitmap_bytes", [1, 16, membership.MAX_FILTER_BYTES])
def test_results_are_independent_of_bloom_filter_size(spark, monkeypatch, bitmap_bytes):
    monkeypatch.setattr(membership, "MAX_FILTER_BYTES", bitmap_bytes)
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(100)] + [
        (3, "text 3"),
        (None, None),
        (None, None),
    ]
    docs = corpus(spark, rows, clashing=True)
    keep_flags_df = docs.select(
        helpers.doc_key(), expr("coalesce(doc_id % 3 = 0, true) as kept")
    )

    kept_df = helpers.select_kept_documents(docs, keep_flags_df)
    assert kept_df.columns == docs.columns
    assert collect_rows(kept_df, "doc_id") == [
        (None,),
        *((doc_id,) for doc_id in range(0, 100, 3)),
    ]
    flagged_df = helpers.with_document_attribute(
        docs, keep_flags_df.filter("kept").distinct(), "fact"
    )
    assert collect_rows(flagged_df.filter("fact"), "doc_id") == collect_rows(
        docs.filter("coalesce(doc_id % 3 = 0, true)"), "doc_id"
    )
    assert flagged_df.count() == len(rows)


@pytest.mark.parametrize("size", [0, 1, 256, 700])
def test_prefix_scan_accumulates_across_block_boundaries(spark, size):
    values = F.slice(sequence(lit(1), lit(1000)), 1, size)
    totals = (
        spark.range(1)
        .select(spans.prefix_scan(values, lambda acc, x: acc + x))
        .first()[0]
    )
    assert totals == [count * (count + 1) // 2 for count in range(size + 1)]


def test_merges_adjacent_and_nested_spans(spark):
    rows = [
        ("a", 0, 10),
        ("a", 2, 4),
        ("a", 10, 12),
        ("a", 13, 14),
        ("b", 3, 5),
        ("b", 3, 5),
    ]
    merged_df = spans.merge_spans(
        spark.createDataFrame(rows, "key string, start int, end int"), ["key"]
    )
    assert collect_rows(merged_df) == [("a", 0, 12), ("a", 13, 14), ("b", 3, 5)]


def test_redaction_uses_code_point_offsets_and_merges_overlaps(spark):
    rows = [
        ("é😀 abc def!", [("x", 3, 6), ("y", 5, 8), ("z", 8, 10)]),
        ("plain", []),
        (None, []),
    ]
    df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind string, start int, end int>>"
    )
    redacted = records(df.select(spans.redact_spans("text", "spans").alias("text")))
    assert [row["text"] for row in redacted] == ["é😀 [x][z]!", "plain", None]
