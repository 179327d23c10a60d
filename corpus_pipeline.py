"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns, regardless of name. Every
stage accepts nulls in any column and returns an empty DataFrame for empty input.

Usage: spark-submit corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    coalesce,
    col,
    expr,
    length,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from logkiln.llm import quality
from logkiln.llm.corpus import doc_key, select_kept_documents, join_document_text
from logkiln.llm.decontamination import drop_contaminated
from logkiln.llm.encoders import TokenizerFile
from logkiln.llm.line_chunks import remove_repeated_chunks
from logkiln.llm.near_duplicates import near_duplicate_groups
from logkiln.llm.packing import pack_documents
from logkiln.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, read_table
from logkiln.paths import ManagedFolder
from logkiln.scratch import get_application_folder, materialize, temporary_tables
from logkiln.session import get_session, apply_tuning


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and short texts. Thresholds are calibrated per language.

    Texts are never truncated, a document exactly at a threshold is kept, and duplicate rows are kept or dropped together.
    """
    return quality.drop_low_quality(
        docs, quality.calibrate(docs, read_table(spark, sf_dir, "labels"), "lang")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, update ``n_chars``, and drop documents that become blank as a result.

    Rows with nothing removed pass through unchanged, including null and empty texts and duplicate rows. Texts are
    never truncated, and a duplicate chunk is retained in the document with the smallest id.
    """
    apply_tuning(spark)
    deduplicated = remove_repeated_chunks(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    is_unchanged = col("removed_bytes") == 0
    updated_row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    remaining = deduplicated.filter(is_unchanged | col("text").rlike(r"\S"))
    return remaining.select(
        when(is_unchanged, col("original")).otherwise(updated_row).alias("row")
    ).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group and one copy of duplicate rows. Blank texts are not grouped.

    Line deduplication removes the lines that two near duplicates share, so they may no longer match. A document that
    lost lines is therefore compared using both its current and its original text, and is dropped if either duplicates
    an earlier document. Texts are never truncated, and the similarity threshold is inclusive.
    """
    originals = materialize(_restore_original_texts(docs, read_table(spark, sf_dir)))
    groups = materialize(
        near_duplicate_groups(docs.select("doc_id", "text").union(originals))
    )
    modified = groups.join(originals.select("doc_id"), "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    modified = modified.agg(expr("bool_and(component_id = doc_id) as is_first"))
    keep_flags = groups.join(modified, "doc_id", "left").select(
        "doc_key", coalesce("is_first", "kept").alias("kept")
    )
    return select_kept_documents(docs, keep_flags)


def _restore_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the original ``doc_id`` and ``text`` of documents that lost lines in ``docs``, skipping ambiguous ids."""

    def hash_lines(df: DataFrame, name: str) -> DataFrame:
        line_hashes = transform(
            array_remove(split("text", "\n"), ""), lambda line: xxhash64(line)
        ).alias("lines")
        return df.select("doc_id", struct(doc_key(), line_hashes).alias(name))

    versions = hash_lines(docs, "cut").unionByName(
        hash_lines(originals, "whole"), allowMissingColumns=True
    )
    unique_value_aggs = [
        when(F.min(name) == F.max(name), F.min(name)).alias(name)
        for name in ("cut", "whole")
    ]
    pairs = (
        versions.filter("doc_id is not null").groupBy("doc_id").agg(*unique_value_aggs)
    )
    is_shorter = size("cut.lines").between(1, size("whole.lines") - 1)
    modified = pairs.filter(
        is_shorter & (size(array_except("cut.lines", "whole.lines")) == 0)
    )
    return join_document_text(originals, modified.select("whole.doc_key")).select(
        "doc_key.doc_id", "text"
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Texts are never truncated, null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments of each sequence with their token ids.

    A null or empty text yields only the end token, and a long text spans sequences. Rows keep read order and duplicates.
    """
    apply_tuning(spark)
    return pack_documents(docs, TokenizerFile.load(PACKING_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared folder for the next stage.

    Once a stage's output is written, its temporary tables and the previous stage's output are deleted. This limits
    storage to what a single stage needs instead of one copy of the corpus per stage.
    """
    docs = read_table(spark, sf_dir)
    previous_output = None
    for name, stage in STAGES:
        output = ManagedFolder(get_application_folder(spark), name)
        with temporary_tables():
            docs = materialize(stage(spark, docs, sf_dir), output.path)
        if previous_output:
            previous_output.remove()
        previous_output = output
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(get_session("corpus pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
