"""Helpers for deriving columns from text and joining corpus-level results back to documents.

Text accounts for nearly all of a corpus's size, so operators shuffle narrow rows keyed by ``doc_key``. Documents are
prefiltered with a Bloom filter so that only those that may be affected take part in the join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    substring,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logkiln.functions.columns import ColumnOrName, let, once
from logkiln.llm.texts import BATCH_BYTES, Texts, release_memory, iter_batch_slices
from logkiln.operators.membership import bloom_might_contain
from logkiln.scratch import materialize_with_count, materialize_with_metric
from logkiln.workers import distribute_package


def doc_key() -> Column:
    """Return the non-null key that identifies a document. Keys sort by ``doc_id`` (nulls last), then by text hash."""
    return expr(
        "struct(doc_id is null as unnamed, doc_id, xxhash64(text) as text_hash)"
    ).alias("doc_key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct once per row."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, once(struct_col))
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def annotate(
    docs_df: DataFrame,
    compute: Callable[[Texts], Mapping[str, Any]],
    schema_ddl: str,
    text: ColumnOrName = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by running ``compute`` on batches of text. Only the text is sent to Python."""
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def to_struct_array(values: Mapping[str, Any]) -> pa.Array:
        arrays = [values[field.name] for field in fields]
        typed_arrays = [
            (
                array.cast(field.type)
                if isinstance(array, pa.Array)
                else pa.array(array, field.type)
            )
            for array, field in zip(arrays, fields)
        ]
        return pa.StructArray.from_arrays(typed_arrays, fields=fields)

    def process_batch(column: pa.Array) -> pa.Array:
        chunks = [
            to_struct_array(compute(Texts(column[batch_slice])))
            for batch_slice in iter_batch_slices(column, batch_bytes)
        ]
        release_memory()
        return pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    distribute_package(docs_df.sparkSession)
    return with_struct_fields(docs_df, arrow_udf(process_batch, schema)(text))


def join_document_text(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join each document's ``text`` to ``keys_df``, which has one row per ``doc_key``."""
    keys_df, key_count = materialize_with_count(keys_df)
    candidates_df = docs_df.where(
        bloom_might_contain(doc_key(), keys_df.select("doc_key"), key_count)
    )
    return (
        candidates_df.select(doc_key(), "text")
        .dropDuplicates(["doc_key"])
        .join(keys_df, "doc_key")
    )


def recurring(spans: DataFrame) -> DataFrame:
    """Return rows whose ``hash`` occurs more than once, with the count as ``occurrences``. Scans ``spans`` twice."""
    hashes_df = spans.groupBy("hash").agg(count("*").alias("occurrences"))
    hashes_df, hash_count = materialize_with_count(hashes_df.where("occurrences > 1"))
    return spans.where(
        bloom_might_contain(col("hash"), hashes_df.select("hash"), hash_count)
    ).join(hashes_df, "hash")


def with_span_content(docs_df: DataFrame, spans: DataFrame) -> DataFrame:
    """Deduplicate ``spans`` and add ``content``, the bytes from ``start`` to ``end`` of each span's document."""
    span_struct = struct(*(column for column in spans.columns if column != "doc_key"))
    doc_spans_df = join_document_text(
        docs_df, spans.groupBy("doc_key").agg(collect_set(span_struct).alias("spans"))
    )

    def extract_spans(text: Column) -> Column:
        def add_content(span: Column) -> Column:
            return span.withField(
                "content",
                substring(text, span["start"] + 1, span["end"] - span["start"]),
            )

        return transform("spans", add_content)

    return doc_spans_df.select(
        "doc_key", inline(let(col("text").cast("binary"), extract_spans))
    )


def with_document_attribute(
    docs_df: DataFrame, attribute_df: DataFrame, name: str
) -> DataFrame:
    """Left-join ``attribute_df`` (``doc_key`` and one value column) as column ``name``. Unmatched rows get null."""
    attribute_df, key_count = materialize_with_count(attribute_df)
    might_match = bloom_might_contain(
        doc_key(), attribute_df.select("doc_key"), key_count
    )
    docs_df, key_col = docs_df.drop(name), unique_column_name(docs_df, f"{name}_key")
    joined_df = (
        docs_df.where(might_match)
        .join(attribute_df.toDF(key_col, name), doc_key() == col(key_col), "left")
        .drop(key_col)
    )
    return joined_df.union(docs_df.where(~might_match).withColumn(name, lit(None)))


def select_kept_documents(docs_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return one row per kept document. ``verdicts_df`` must have ``doc_key`` and ``kept`` for every input row."""
    verdicts_df = verdicts_df.groupBy("doc_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    has_dropped_rows = ~col("kept") | (col("rows") > 1)
    verdicts_df, (kept_count, affected_count) = materialize_with_metric(
        verdicts_df, F.array(count_if("kept"), count_if(has_dropped_rows))
    )
    kept_keys_df = verdicts_df.where("kept").select("doc_key")
    key_col = unique_column_name(docs_df, "doc_key")
    might_keep = bloom_might_contain(doc_key(), kept_keys_df, kept_count)
    might_drop = bloom_might_contain(
        doc_key(), verdicts_df.where(has_dropped_rows).select("doc_key"), affected_count
    )
    ambiguous_df = (
        docs_df.where(might_keep & might_drop)
        .withColumn(key_col, doc_key())
        .dropDuplicates([key_col])
    )
    resolved_df = ambiguous_df.join(
        kept_keys_df.toDF(key_col), key_col, "left_semi"
    ).drop(key_col)
    return docs_df.where(might_keep & ~might_drop).union(resolved_df)


def filter_preserving_columns(
    docs_df: DataFrame, filter_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the original rows that ``filter_func`` keeps, discarding any columns it adds or overwrites."""
    original_col = unique_column_name(docs_df, "original")
    return filter_func(docs_df.withColumn(original_col, struct("*"))).select(
        f"{original_col}.*"
    )
