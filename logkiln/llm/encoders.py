"""Encode text to token ids with a pretrained tokenizer file: ``.json`` (tokenizers) or ``.model`` (sentencepiece).

Most words in a corpus repeat. If the tokenizer's configuration guarantees that no token crosses certain boundaries,
texts are split there, each distinct segment is encoded once, and the ids are reassembled. The result is identical to
encoding the full text. All other tokenizers encode full texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from logkiln.functions.columns import ColumnOrName
from logkiln.llm.corpus import annotate
from logkiln.llm.texts import (
    Texts,
    to_binary_array,
    counts_to_offsets,
    build_byte_class_table,
    from_binary_array,
    iter_batch_slices,
)

ID_BYTES = 4
ENCODING_BATCH_BYTES = 2 << 20
REMEMBERED_BYTES = 24 << 20
_REMEMBERED_CHUNKS = 512
_BYTES_PER_CALL = 64 << 10

_VISIBLE = build_byte_class_table(rb"[!-~]")
_LETTER = build_byte_class_table(rb"[A-Za-z]")
# UTF-8 lead bytes of U+00C0 to U+07FF: two-byte letters and marks, none of which is whitespace.
_TWO_BYTE_LEAD = build_byte_class_table(rb"[\xC3-\xDF]")
_GAP = build_byte_class_table(rb"[ \n]")
_STOP = build_byte_class_table(rb"[.,]")
# An optional space followed by Latin, Greek or Cyrillic letters.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+$"
# Matches added tokens that could span a split point or occur inside a plain word.
_UNSAFE_TOKEN_PATTERN = re.compile(r"[!-~\u00C0-\u07FF][ \n]|[A-Za-z][.,]|^ ?\w*$")


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file. Serialized with the tasks, so only the driver needs access to the file."""

    suffix: str
    content: bytes

    @classmethod
    def load(cls, name: str, base_dir: str | None = None) -> TokenizerFile:
        """Read the file at ``name``, an absolute path or one relative to ``base_dir`` (default ``$TOKENIZER_DIR``)."""
        path = Path(base_dir or os.environ.get("TOKENIZER_DIR", "."), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
        return cls(path.suffix, path.read_bytes())

    def version(self) -> str:
        """Return a digest of everything that determines the token ids: the file contents and the library version."""
        library = tokenizers if self.suffix == ".json" else sentencepiece
        return hashlib.sha256(
            f"{library.__name__} {library.__version__} ".encode() + self.content
        ).hexdigest()


class Encoder:
    """Encodes valid UTF-8 text without BOS, EOS or padding tokens. Caches about ``REMEMBERED_BYTES`` of segments."""

    def __init__(self, file: TokenizerFile):
        self._word_model = None
        if file.suffix == ".json":
            tokenizer = tokenizers.Tokenizer.from_buffer(file.content)
            self._encode = _make_hf_batch_encoder(tokenizer)
            self._word_model = (
                tokenizer.model if _supports_safe_splits(tokenizer) else None
            )
        else:
            self._encode = partial(
                sentencepiece.SentencePieceProcessor(model_proto=file.content).encode,
                num_threads=1,
            )
        self._remembered = pa.table(
            dict.fromkeys(["piece", "ids"], pa.array([], pa.large_binary()))
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(offsets, ids)``, where the token ids of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``."""
        if self._word_model is None:
            return self._each_whole(texts.column.cast(pa.large_binary()).fill_null(b""))

        split_mask = _find_safe_split_points(texts)
        split_mask[texts.offsets] = split_mask[texts.offsets[1:] - 1] = True
        segment_offsets = np.flatnonzero(split_mask)
        segments = to_binary_array(segment_offsets, texts.bytes).dictionary_encode()
        first_segments = np.searchsorted(segment_offsets, texts.offsets)
        # Drop each text's last segment: it is the newline appended by Texts and must not produce ids.
        segment_indices = np.delete(segments.indices.to_numpy(), first_segments[1:] - 1)
        id_offsets, ids = from_binary_array(
            self._recall(segments.dictionary).take(segment_indices), np.uint32
        )
        return id_offsets[first_segments - np.arange(len(first_segments))], ids

    def _each_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts, ids = [], array("I")
        for batch_slice in iter_batch_slices(texts, _BYTES_PER_CALL):
            for text_ids in self._encode(
                [text.decode() for text in texts[batch_slice].to_pylist()]
            ):
                counts.append(len(text_ids))
                ids.fromlist(text_ids)
        return counts_to_offsets(counts), np.frombuffer(ids, np.uint32)

    def _plain_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words that the tokenizer would pass to its model unsplit. About 3x faster than ``_each_whole``."""
        to_byte_level = tokenizers.normalizers.ByteLevel().normalize_str
        counts = []
        ids = array("I")
        tokenize = self._word_model.tokenize
        for batch_slice in iter_batch_slices(words, _BYTES_PER_CALL):
            normalized_words = to_byte_level(
                Texts(words[batch_slice]).content.decode()
            ).split(to_byte_level("\n"))
            tokens = list(map(tokenize, normalized_words[:-1]))
            counts += map(len, tokens)
            ids.fromlist([token.id for word_tokens in tokens for token in word_tokens])
        return counts_to_offsets(counts), np.frombuffer(ids, np.uint32)

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``segments``, encoding and caching any cache misses."""
        positions = pc.index_in(self._remembered["piece"], segments)
        cached = self._remembered.filter(positions.is_valid())
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        is_word = np.asarray(
            pc.match_substring_regex(
                segments.take(miss_indices).cast(pa.large_string()), _PLAIN_WORD_PATTERN
            )
        )
        words = segments.take(miss_indices[is_word])
        non_words = segments.take(miss_indices[~is_word])
        new_entries = [
            pa.table(
                {"piece": words, "ids": to_binary_array(*self._plain_words(words))}
            ),
            pa.table(
                {
                    "piece": non_words,
                    "ids": to_binary_array(*self._each_whole(non_words)),
                }
            ),
        ]
        is_cache_full = (
            self._remembered.nbytes > REMEMBERED_BYTES
            or self._remembered["ids"].num_chunks > _REMEMBERED_CHUNKS
        )
        self._remembered = pa.concat_tables(
            [
                cached.combine_chunks() if is_cache_full else self._remembered,
                *new_entries,
            ]
        )
        input_order = np.argsort(
            np.concatenate([hit_indices, miss_indices[is_word], miss_indices[~is_word]])
        )
        return (
            pa.concat_tables([cached, *new_entries])["ids"]
            .combine_chunks()
            .take(input_order)
        )


def _find_safe_split_points(texts: Texts) -> np.ndarray:
    """Return a mask of spaces or newlines after a visible character, and periods or commas after an ASCII letter."""
    ends_visible_char = texts.marks(_VISIBLE).copy()
    ends_visible_char[1:] |= texts.marks(_TWO_BYTE_LEAD)[:-1] & (
        texts.bytes[1:] >= 0x80
    )
    split_mask = np.zeros(len(texts.content) + 1, bool)
    split_mask[1:-1] = (ends_visible_char[:-1] & texts.marks(_GAP)[1:]) | (
        texts.marks(_LETTER)[:-1] & texts.marks(_STOP)[1:]
    )
    return split_mask


def _supports_safe_splits(tokenizer: tokenizers.Tokenizer) -> bool:
    """Check that the tokenizer splits at every point from ``_find_safe_split_points`` and never inside a plain word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip
            or token.single_word
            or _UNSAFE_TOKEN_PATTERN.search(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _make_hf_batch_encoder(
    tokenizer: tokenizers.Tokenizer,
) -> Callable[[list[str]], list[list[int]]]:
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


_worker_encoders: dict[str, Encoder] = {}


def get_worker_encoder(file: TokenizerFile, version: str) -> Encoder:
    """Return the encoder shared by this Python worker's tasks. It defaults to one thread, as a task has one core."""
    if version not in _worker_encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _worker_encoders.clear()
        _worker_encoders[version] = Encoder(file)
    return _worker_encoders[version]


def with_token_count(
    docs_df: DataFrame, tokenizer: TokenizerFile, text: ColumnOrName = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text. The text must be valid UTF-8."""
    version = tokenizer.version()

    def count_tokens(texts: Texts) -> dict[str, np.ndarray]:
        return {
            "n_tokens": np.diff(get_worker_encoder(tokenizer, version).encode(texts)[0])
        }

    return annotate(docs_df, count_tokens, "n_tokens bigint", text)
