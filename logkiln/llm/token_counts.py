"""Token counting with a cache keyed by content digest, so the same content is encoded only once per tokenizer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)

from logkiln.llm.corpus import doc_key, select_kept_documents
from logkiln.llm.encoders import TokenizerFile, with_token_count
from logkiln.paths import Location, ManagedFolder, literal_path
from logkiln.scratch import materialize, materialize_with_metric


class TokenCountCache:
    """Persistent token counts for one tokenizer version, keyed by the SHA-256 ``digest`` of the content.

    The cache is append-only. Each run writes its own Parquet directory, because concurrent Spark jobs appending to
    the same directory delete each other's uncommitted files. The count for a digest is deterministic, so concurrent
    or interrupted runs can at worst write duplicate rows.
    """

    SCHEMA = "digest binary, n_tokens bigint"

    def __init__(self, spark: SparkSession, cache_dir: str, tokenizer: TokenizerFile):
        self.location = Location(spark, cache_dir) / f"tokenizer={tokenizer.version()}"

    def read(self) -> DataFrame:
        spark = self.location.spark
        if not self.location.exists():
            return spark.createDataFrame([], self.SCHEMA).limit(0)
        return spark.read.schema(self.SCHEMA).parquet(
            literal_path(self.location.path), recursiveFileLookup=True
        )

    def append(self, counts: DataFrame) -> DataFrame:
        """Write the counts to the cache and return only the newly written rows."""
        return materialize(
            counts.select("digest", "n_tokens"),
            ManagedFolder(self.location, "counts").path,
        )


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cached`` (whether it was a cache hit) for every row.

    Each text is converted to valid UTF-8, with null treated as empty, and passed through ``normalise`` if given. The
    digest covers exactly the content that is encoded, so cached counts are exact. Content missing from ``cache_dir``
    for this tokenizer is encoded once, in the task that reads its first document, and appended to the cache.

    Texts are encoded without truncation or BOS/EOS tokens. Duplicate rows and rows without an id each get a count.
    Other columns are dropped, and empty input gives empty output.
    """
    content = make_valid_utf8(coalesce("text", lit("")))
    content = coalesce(normalise(content), lit("")) if normalise else content
    digest = unhex(sha2(content, 256)).alias("digest")
    cache = TokenCountCache(docs.sparkSession, cache_dir, tokenizer)

    docs = docs.select("doc_id", "text")
    doc_digests = materialize(
        docs.select(
            doc_key(), digest, expr("bigint(zeroifnull(octet_length(text))) as n_bytes")
        )
    )
    distinct_digests = doc_digests.groupBy("digest").agg(
        F.min("doc_key").alias("first")
    )
    cache_lookup = distinct_digests.join(
        cache.read().dropDuplicates(["digest"]), "digest", "left"
    )
    is_miss = isnull("n_tokens")
    cache_lookup, num_misses = materialize_with_metric(cache_lookup, count_if(is_miss))
    counts = cache_lookup.filter(~is_miss).selectExpr(
        "digest", "n_tokens", "true as cached"
    )
    if num_misses:
        docs_with_misses = doc_digests.join(
            cache_lookup.filter(is_miss), "digest", "left"
        )
        docs_to_encode = select_kept_documents(
            docs, docs_with_misses.selectExpr("doc_key", "doc_key <=> first as kept")
        )
        new_counts = cache.append(
            with_token_count(docs_to_encode, tokenizer, content).withColumn(
                "digest", digest
            )
        )
        counts = counts.union(new_counts.withColumn("cached", lit(False)))
    return doc_digests.join(counts, "digest").select(
        "doc_key.doc_id", "n_bytes", "n_tokens", "cached"
    )
