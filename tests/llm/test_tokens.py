"""Test encoding, sequence packing and token counting against the tokenizer libraries run on full texts."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logkiln.llm import packing, queries
from logkiln.llm.encoders import Encoder, TokenizerFile
from logkiln.llm.texts import Texts
from logkiln.llm.token_counts import TokenCountCache, count_tokens
from tests.llm.support import (
    corpus,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    records,
    read_sample_table,
)
from tests.support import get_data_folder, collect_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def reference_token_ids(tokenizer_name, texts):
    path, texts = str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name)), [
        text or "" for text in texts
    ]
    if tokenizer_name == PIECES:
        return SentencePieceProcessor(model_file=path).encode(texts)
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
def test_chunked_encoding_matches_full_text_encoding(name):
    parts = [
        "the",
        "É",
        "ß",
        "'s",
        "'",
        "12",
        ".",
        "...",
        ",",
        "!",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        " ",
        "\u0085",
    ]
    parts += [
        "　",
        " ",
        "日本",
        "😀",
        "<|endoftext|>",
        "<s>",
        "▁",
        "\x00",
        "\x1c",
        "é",
    ]
    rng = random.Random(1)
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4000)),
    ]
    encoder = Encoder(TokenizerFile.load(name))
    for batch in (texts[:2000], texts[2000:]):
        offsets, ids = encoder.encode(Texts(pa.array(batch)))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(name, batch)


def test_packed_sequences_round_trip_all_documents(spark):
    rows = [
        *((i, generate_text(i, i % 90)) for i in range(120)),
        *make_edge_case_rows(),
    ]
    pieces_df = packing.pack_documents(
        corpus(spark, rows, clashing=True),
        TokenizerFile.load(BYTES),
        end_id=1,
        length=100,
    )
    sequences = sorted(
        records(packing.assemble_sequences(pieces_df, pad_id=7, length=100)),
        key=lambda row: row["sequence_id"],
    )
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    assert {row["n_tokens"] for row in sequences[:-1]} == {100}

    documents = []
    for row in sequences:
        ids, offset = np.frombuffer(row["ids"], "<u4").tolist(), 0
        for piece in row["boundaries"]:
            if piece["start"] == 0:
                documents.append((piece["doc_id"], []))
            doc_id, doc_tokens = documents[-1]
            assert (piece["doc_id"], piece["start"], piece["offset"]) == (
                doc_id,
                len(doc_tokens),
                offset,
            )
            doc_tokens.extend(ids[offset : offset + piece["length"]])
            offset += piece["length"]
        assert offset == row["n_tokens"] and set(ids[offset:]) <= {7}
    expected = reference_token_ids(BYTES, [text for _, text in rows])
    assert documents == [
        (doc_id, [*ids, 1]) for (doc_id, _), ids in zip(rows, expected)
    ]


@pytest.mark.parametrize(
    ("empty_texts", "sizes"), [(0, []), (3, [8]), (4, [4]), (8, [8]), (10, [8, 2])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, empty_texts, sizes
):
    pieces_df = packing.pack_documents(
        corpus(spark, [(1, "")] * empty_texts),
        TokenizerFile.load(BYTES),
        end_id=1,
        length=8,
    )
    assert [
        len(ids) // 4
        for _, ids in collect_rows(
            packing.assemble_sequences(pieces_df, 0, 8), "sequence_id", "ids"
        )
    ] == sizes


def test_packing_shuffle_fallback_matches_broadcast_join(spark, monkeypatch):
    docs_df = corpus(spark, [(i, generate_text(i, 20)) for i in range(30)])
    broadcast_df = packing.pack_documents(
        docs_df, TokenizerFile.load(BYTES), end_id=1, length=64
    )
    monkeypatch.setattr(packing, "MAX_BROADCAST_PARTITIONS", 0)
    shuffled_df = packing.pack_documents(
        docs_df, TokenizerFile.load(BYTES), end_id=1, length=64
    )
    assert "Broadcast" in get_executed_plan(
        broadcast_df
    ) and "Broadcast" not in get_executed_plan(shuffled_df)
    assert collect_rows(shuffled_df) == collect_rows(broadcast_df)


def test_packing_report_includes_checksum_per_piece(spark):
    sample = read_sample_table(scale="sf0.001")
    tokens_by_doc = {
        row["doc_id"]: [*ids, 1]
        for row, ids in zip(
            sample, reference_token_ids(BYTES, [row["text"] for row in sample])
        )
    }
    pieces = records(queries.packed_pieces(spark, get_data_folder("sf0.001")))
    assert sum(piece["length"] for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        doc_tokens = tokens_by_doc[piece["doc_id"]]
        piece_tokens = np.array(doc_tokens[piece["start"] :][: piece["length"]], "<u4")
        assert (piece["ids_crc32"], piece["doc_tokens"]) == (
            zlib.crc32(piece_tokens),
            len(doc_tokens),
        )
        assert piece["offset"] + piece["length"] <= 2048


def test_each_distinct_text_is_encoded_once_per_tokenizer(spark, destination):
    def verify_and_get_cache_size(rows, tokenizer_name, is_cached):
        counts_df = count_tokens(
            corpus(spark, rows, clashing=True),
            TokenizerFile.load(tokenizer_name),
            destination,
        )
        token_counts = map(
            len, reference_token_ids(tokenizer_name, [text for _, text in rows])
        )
        expected = [
            (doc_id, len((text or "").encode()), count, is_cached(text))
            for (doc_id, text), count in zip(rows, token_counts)
        ]
        assert Counter(collect_rows(counts_df)) == Counter(expected)
        return (
            TokenCountCache(spark, destination, TokenizerFile.load(tokenizer_name))
            .read()
            .count()
        )

    rows = [*((i, generate_text(i % 7, 30)) for i in range(40)), *make_edge_case_rows()]
    distinct_count = len({text or "" for _, text in rows})
    assert verify_and_get_cache_size([], PIECES, None) == 0
    assert verify_and_get_cache_size(rows, PIECES, lambda text: False) == distinct_count
    assert (
        verify_and_get_cache_size(
            [*rows, (50, "new"), (51, "new")], PIECES, lambda text: text != "new"
        )
        == distinct_count + 1
    )
    assert (
        verify_and_get_cache_size(rows[:5], PIECES, lambda text: True)
        == distinct_count + 1
    )
    assert verify_and_get_cache_size(rows[:9], BYTES, lambda text: False) == 7


def test_uncommitted_files_of_concurrent_run_are_not_read_or_deleted(spark, tmp_path):
    tokenizer = TokenizerFile.load(PIECES)
    cache = TokenCountCache(spark, str(tmp_path), tokenizer)
    cache.append(spark.createDataFrame([(b"earlier", 3)], TokenCountCache.SCHEMA))
    # Simulate a partially written file in the staging directory Spark uses for in-progress writes.
    uncommitted_file = (
        next(tmp_path.rglob("*.parquet")).parent
        / "_temporary/0/_temporary/attempt/part-0.parquet"
    )
    uncommitted_file.parent.mkdir(parents=True)
    uncommitted_file.write_bytes(b"PAR1")
    assert collect_rows(
        count_tokens(corpus(spark, [(1, "the")]), tokenizer, str(tmp_path))
    ) == [(1, 3, 1, False)]
    assert uncommitted_file.exists() and cache.read().count() == 2


def test_texts_equal_after_normalization_share_cache_entry(spark, destination):
    tokenizer = TokenizerFile.load(PIECES)
    counts_df = count_tokens(
        corpus(spark, [(1, "SOME WORDS"), (2, "some words")]),
        tokenizer,
        destination,
        lower,
    )
    assert (
        collect_rows(counts_df, "n_tokens")
        == [(len(reference_token_ids(PIECES, ["some words"])[0]),)] * 2
    )
    assert TokenCountCache(spark, destination, tokenizer).read().count() == 1


def test_token_count_report_flags_texts_over_limit(spark):
    sample = read_sample_table(scale="sf0.001")
    token_counts = map(
        len, reference_token_ids(PIECES, [row["text"] for row in sample])
    )
    expected = sorted(
        (row["doc_id"], len(row["text"].encode()), count, count > 4096)
        for row, count in zip(sample, token_counts)
    )
    report_df = queries.token_counts(spark, get_data_folder("sf0.001"))
    assert (
        collect_rows(report_df, "doc_id", "n_bytes", "n_tokens", "over_limit")
        == expected
    )
