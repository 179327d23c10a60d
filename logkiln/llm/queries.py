"""Predefined queries for each operator. Each takes ``(spark, folder)`` and runs over all documents in the folder.

The folder contains the Parquet table ``documents`` (``doc_id``, ``text``, ``lang``). Some queries use ``labels``
(``doc_id``, ``quality``), ``benchmark`` (``item_id``, ``text``) or ``pages`` (``page_id``, ``url``). Tokenizers are
loaded from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from logkiln.llm import language, personal_data, quality, secret_scan, url_filters
from logkiln.llm.decontamination import find_contamination
from logkiln.llm.encoders import TokenizerFile
from logkiln.llm.labelers import PII_TYPES
from logkiln.llm.line_chunks import remove_repeated_chunks
from logkiln.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from logkiln.llm.packing import DEFAULT_SEQUENCE_LENGTH, pack_documents
from logkiln.llm.repeated_passages import remove_repeated_passages
from logkiln.llm.token_counts import count_tokens
from logkiln.paths import literal_path
from logkiln.scratch import create_scratch_folder
from logkiln.session import apply_tuning

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
COUNTING_TOKENIZER = "piece_bpe_32k.model"

# Default site rules, as (action, host, path prefix).
SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def read_table(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return apply_tuning(spark).read.parquet(literal_path(f"{folder}/{table}.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages. A third of the documents is ``held_out`` from model training."""
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    docs = read_table(spark, folder)
    predictions = language.identify_languages(
        docs.select("doc_id", "text"), language.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credentials in each document: counts and a digest of the fixed-rule matches, plus all spans."""
    docs = read_table(spark, folder)
    detections = secret_scan.find_secrets(
        docs, secret_scan.train(secret_scan.generate_training_samples(docs))
    )
    return _build_span_report(
        detections, "secrets", [rule.kind for rule in secret_scan.RULES]
    )


def document_quality(
    spark: SparkSession, folder: str, stratum: str = "lang"
) -> DataFrame:
    """Return each document's quality metrics and rule results, calibrated on ``labels`` for each ``stratum``."""
    docs = read_table(spark, folder)
    evaluated = quality.apply_rules(
        docs, quality.calibrate(docs, read_table(spark, folder, "labels"), stratum)
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the personal data in each document: counts and a digest of the ``certain`` spans, plus all spans."""
    docs = read_table(spark, folder)
    detections = personal_data.find_personal_data(docs, personal_data.train(docs))
    return _build_span_report(
        detections,
        "personal_data",
        [pii_type.name for pii_type in PII_TYPES if pii_type.certain],
    )


def _build_span_report(
    detections: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession,
    folder: str,
    tokenizer: str = PACKING_TOKENIZER,
    length: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, folder),
        TokenizerFile.load(tokenizer),
        END_OF_DOCUMENT,
        length,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(
    spark: SparkSession, folder: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group, identified by its smallest id, and whether the document is kept."""
    groups = near_duplicate_groups(
        read_table(spark, folder), SimilarityConfig(threshold)
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id as kept"
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = 4096,
    cache: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over ``limit`` tokens. Uses a new ``cache`` by default."""
    cache = cache or create_scratch_folder(spark, "token-counts")
    counts = count_tokens(
        read_table(spark, folder), TokenizerFile.load(tokenizer), cache
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        "cached",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's ``benchmark`` overlap: matched word and item counts, and a digest of the item ids."""
    contamination = find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    item_count = size("item_ids").cast("bigint").alias("n_items")
    return contamination.select(
        "doc_id", "n_words", "n_hit", item_count, digest, "contaminated"
    )


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the chunks of lines that already occur earlier in the corpus."""
    return remove_repeated_chunks(read_table(spark, folder).select("doc_id", "text"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the passages of 50 or more words that already occur earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, folder).select("doc_id", "text"))


def page_verdicts(
    spark: SparkSession,
    folder: str,
    sites: Sequence[tuple[str, str, str]] = SITE_RULES,
    patterns: Sequence[str] = url_filters.DEFAULT_BLOCK_PATTERNS,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching site rule or pattern."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    classified = url_filters.classify_urls(
        pages, url_filters.compile_rules_from_lists(spark, sites, patterns)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")
