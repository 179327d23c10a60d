"""Sequence packing: concatenate all documents into one stream of token ids and split it into fixed-length sequences.

The first pass tokenizes each document and records its offset within its partition. Prefix sums over the partition
totals convert that to a global offset, which the second pass uses to split the stream. Tokens are not shuffled unless
there are too many partitions to broadcast their offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    repeat,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from logkiln.functions.columns import let
from logkiln.llm.encoders import (
    ENCODING_BATCH_BYTES,
    ID_BYTES,
    TokenizerFile,
    get_worker_encoder,
)
from logkiln.llm.texts import Texts, to_binary_array, release_memory, iter_batch_slices
from logkiln.operators.ordered import with_running_aggregates
from logkiln.scratch import materialize, materialize_with_count
from logkiln.workers import distribute_package

DEFAULT_SEQUENCE_LENGTH = 2048
# The broadcast holds two numbers per partition. At 128 MB per partition, this limit covers a 500 TB corpus.
MAX_BROADCAST_PARTITIONS = 4_000_000


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    length: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack documents into sequences of ``length`` token ids, returning one row per document piece in each sequence.

    A document consists of its token ids followed by ``end_id``, ``doc_tokens`` in total. Each piece holds ``length``
    of them from ``start``, stored in ``ids`` (little-endian uint32), and sits at ``offset`` in sequence
    ``sequence_id``. Sequences are numbered from 0, and only the last one can be short.

    Documents are packed in input partition and row order; sort or shuffle the input first for a different order.
    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only ``end_id``, and
    a long text spans as many sequences as needed. ``doc_id`` is the only input column returned, and an empty corpus
    returns no rows.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    # Materialize so that both downstream steps see the same data, even if a retried task reads rows in another order.
    encoded = materialize(_encode(docs, tokenizer, end_id))
    with_offsets = encoded.join(_partition_offsets(encoded), "partition")

    doc_start = col("before") + col("partition_offset")
    doc_end = doc_start + col("doc_tokens")

    def split_into_pieces(ids: Column) -> Column:
        def build_piece(sequence_start: Column) -> Column:
            start = greatest(doc_start, sequence_start)
            size = least(doc_end, sequence_start + length) - start
            return struct(
                (start - doc_start).alias("start"),
                size.alias("length"),
                call_function("div", sequence_start, lit(length)).alias("sequence_id"),
                (start - sequence_start).alias("offset"),
                substring(
                    ids,
                    (start - doc_start).cast("int") * ID_BYTES + 1,
                    size.cast("int") * ID_BYTES,
                ).alias("ids"),
            )

        return transform(
            sequence(doc_start - doc_start % length, doc_end - 1, lit(length)),
            build_piece,
        )

    return with_offsets.select(
        "doc_id", "doc_tokens", inline(let(col("ids"), split_into_pieces))
    )


def _partition_offsets(encoded: DataFrame) -> DataFrame:
    """Return each ``partition`` with the total number of tokens ``before`` it."""
    totals = encoded.groupBy("partition").agg(F.sum("doc_tokens").alias("tokens"))
    running_totals = with_running_aggregates(
        totals, [], ["partition"], {"end": (F.sum, "tokens")}
    )
    offsets, num_partitions = materialize_with_count(
        running_totals.selectExpr("partition", "end - tokens as before")
    )
    return (
        broadcast(offsets)
        if num_partitions <= MAX_BROADCAST_PARTITIONS
        else offsets.hint("shuffle_hash")
    )


def _encode(docs: DataFrame, tokenizer: TokenizerFile, end_id: int) -> DataFrame:
    version = tokenizer.version()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_count = 0
        for batch in batches:
            for rows in iter_batch_slices(batch["text"], ENCODING_BATCH_BYTES):
                offsets, ids = get_worker_encoder(tokenizer, version).encode(
                    Texts(batch["text"][rows])
                )
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "partition_offset": token_count + offsets[:-1],
                        "doc_tokens": np.diff(offsets),
                        "ids": to_binary_array(offsets, ids).cast(pa.binary()),
                    }
                )
                token_count += len(ids)
                release_memory()

    distribute_package(docs.sparkSession)
    docs = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    schema = f"doc_id {docs.dtypes[0][1]}, partition_offset bigint, doc_tokens bigint, ids binary"
    return docs.mapInArrow(encode_partition, schema).withColumn(
        "partition", spark_partition_id()
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assemble ``pack_documents`` output into sequences with ``ids``, ``n_tokens`` and document ``boundaries``.

    A short sequence is padded to ``length`` with ``pad_id``, unless its token count is a power of two.
    """
    piece_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece_struct)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(length - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    boundaries = transform("pieces", lambda piece: piece.dropFields("ids")).alias(
        "boundaries"
    )
    return sequences.select(
        "sequence_id", "n_tokens", concat(ids, padding).alias("ids"), boundaries
    )
