"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each word is assumed to come from a single language, with a likelihood computed from its byte n-grams.
Expectation-maximisation (EM) estimates the maximum-likelihood mixture weights for each document. Languages are then
ranked by weight, and the top-k subset with the highest penalised likelihood is selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, make_valid_utf8

from logkiln.llm.corpus import annotate
from logkiln.llm.texts import (
    BATCH_BYTES,
    GOLDEN,
    Texts,
    to_list_array,
    counts_to_offsets,
    build_byte_class_table,
    iter_batch_slices,
)
from logkiln.scratch import materialize_with_metric
from logkiln.workers import distribute_package

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# N-grams are hashed into 2^bits buckets. Above 128 languages, fewer buckets are used to stay within the size limit.
MAX_BUCKET_BITS, MAX_MODEL_BYTES = 18, 128 << 20
# One language's count rows take up to 6 MB, so collecting all languages at once could exceed Spark's max result size.
LANGUAGES_PER_FETCH = 16
# Interpolation weight of the cross-language mean in each language's n-gram frequencies.
SMOOTHING = 0.01
SHARE_TOLERANCE = 1e-3

_WORD_BYTES = build_byte_class_table(rb"[A-Za-z\x80-\xFF]")
_MIN_LIKELIHOOD = 1e-20


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log frequencies, with one row per hash bucket and one column per entry in ``languages``."""

    languages: list[str]
    log_frequencies: np.ndarray

    @property
    def bucket_bits(self) -> int:
        return len(self.log_frequencies).bit_length() - 1


class _Vocabulary:
    """The distinct words in a batch and the hash buckets of their lowercased n-grams."""

    def __init__(self, texts: Texts):
        words = texts.words(_WORD_BYTES)
        encoded = words.strings().dictionary_encode()
        self.words_per_text = words.counts
        self.index = encoded.indices.to_numpy()
        self.spelled = Texts(pc.utf8_lower(encoded.dictionary.cast(pa.large_string())))

    def buckets(self, bits: int) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the bucket of the n-gram ending at each byte. Newlines mark word boundaries."""
        last_byte = self.spelled.bytes.astype(np.uint64)
        ngram = last_byte
        for length in range(MAX_NGRAM_LENGTH):
            if length:
                ngram = (
                    np.roll(np.where(last_byte == ord("\n"), last_byte, ngram), 1) << 8
                    | last_byte
                )
            yield ((ngram | length << 56) * GOLDEN >> (64 - bits)).view(np.int64)


def train(docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of ``text`` per ``lang``, skipping rows where either is null.

    The model uses 1 MB per language regardless of corpus size, capped at ``MAX_MODEL_BYTES``. Texts are not truncated,
    duplicate rows are counted each time, and other columns are ignored. Empty input gives a model with no languages.
    """
    labelled_df = docs.filter("lang is not null and text is not null")
    labelled_df = labelled_df.selectExpr(
        "string(lang) as lang", "make_valid_utf8(text) as text"
    )
    max_buckets = (
        MAX_MODEL_BYTES
        // np.float32().itemsize
        // max(docs.select("lang").dropna().distinct().count(), 1)
    )
    bits = min(max(max_buckets.bit_length() - 1, 1), MAX_BUCKET_BITS)

    distribute_package(docs.sparkSession)
    partial_df = labelled_df.mapInArrow(
        partial(_count_ngrams, bits=bits), "lang string, bucket bigint, count bigint"
    )
    totals_df = partial_df.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    totals_df, observed_languages = materialize_with_metric(
        totals_df, collect_set("lang")
    )
    languages = sorted(observed_languages)
    counts = np.zeros((1 << bits, len(languages)), np.float32)
    if not languages:
        return LanguageModel(languages, counts)
    for language_batch in batched(languages, LANGUAGES_PER_FETCH):
        counts_table = totals_df.filter(col("lang").isin(*language_batch)).toArrow()
        language_indices = pc.index_in(
            counts_table["lang"], pa.array(languages)
        ).to_numpy()
        counts[counts_table["bucket"].to_numpy(), language_indices] = counts_table[
            "count"
        ].to_numpy()
    frequencies = counts / counts.sum(axis=0, dtype=np.float64).astype(np.float32)
    smoothed = (1 - SMOOTHING) * frequencies + SMOOTHING * frequencies.mean(
        axis=1, keepdims=True
    )
    # N-grams unseen in every language carry no information, so their log frequency is set to 0.
    return LanguageModel(languages, np.log(np.where(smoothed > 0, smoothed, 1)))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            bucket_counts = counts_by_language.setdefault(language, np.zeros(1 << bits))
            for row_slice in iter_batch_slices(texts):
                words = _Vocabulary(Texts(texts[row_slice]))
                occurrences = np.repeat(
                    np.bincount(words.index), np.diff(words.spelled.offsets)
                )
                for buckets in words.buckets(bits):
                    bucket_counts += np.bincount(
                        buckets, occurrences, len(bucket_counts)
                    )
    for language, bucket_counts in counts_by_language.items():
        nonzero = np.flatnonzero(bucket_counts)
        counts = bucket_counts[nonzero].astype(np.int64)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "count": counts,
            }
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Add ``languages`` (each selected ``lang`` and its ``share`` of the words), ``lang_pred`` and ``score``.

    An additional language is selected only if it improves the log-likelihood by ``penalty`` times the log of the word
    count. ``lang_pred`` is the language with the largest share, with ties broken by name. ``score``, from 0 to 1, is
    that share times the posterior probability that a selected language explains the text better than the others.

    Only ``text`` is read, and it is not truncated. If it is null or has no letters, or the model has no languages, the
    result is an empty array, ``UNDETERMINED`` and 0. All rows are preserved, including duplicates, and empty input
    gives empty output. Other columns pass through unless their names collide with an output column.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, languages array<struct<lang string, share double>>"
    # Intermediate arrays hold one value per word and language, so more languages require smaller batches.
    batch_bytes = BATCH_BYTES * 16 // max(len(model.languages), 16)
    return annotate(
        docs,
        lambda texts: _identify_batch(texts, broadcast_model.value, penalty),
        schema,
        make_valid_utf8("text"),
        batch_bytes,
    )


def _identify_batch(texts: Texts, model: LanguageModel, penalty: float) -> dict:
    labels = pa.array([*model.languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(labels)))
    score = np.zeros(len(texts))
    has_letters = (
        pc.match_substring_regex(texts.column, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    if model.languages and has_letters.any():
        words = _Vocabulary(Texts(texts.column.filter(has_letters)))
        word_log_probs = _word_log_likelihoods(words, model)
        weights = _select_languages(
            np.exp(word_log_probs).take(words.index, axis=1),
            words.words_per_text,
            penalty,
        )
        monolingual_log_probs = _segment_sums(
            word_log_probs.take(words.index, axis=1), words.words_per_text
        )
        posterior = np.exp(monolingual_log_probs - monolingual_log_probs.max(axis=0))
        shares[has_letters, :-1] = weights.T
        score[has_letters] = (
            weights.max(axis=0)
            * (posterior * (weights > 0)).sum(axis=0)
            / posterior.sum(axis=0)
        )

    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    is_selected = sorted_shares > 0
    mixture = {
        "lang": labels.take(order[is_selected]),
        "share": sorted_shares[is_selected],
    }
    return {
        "lang_pred": labels.take(
            np.where(is_selected[:, 0], order[:, 0], len(model.languages))
        ),
        "score": np.clip(score, 0, 1),
        "languages": to_list_array(counts_to_offsets(is_selected.sum(axis=1)), mixture),
    }


def _word_log_likelihoods(words: _Vocabulary, model: LanguageModel) -> np.ndarray:
    """Return log-likelihoods by language and distinct word, relative to each word's most likely language.

    Every n-gram length covers the same bytes, so their contributions are averaged to avoid overcounting.
    """
    per_byte = sum(
        model.log_frequencies.take(buckets, axis=0)
        for buckets in words.buckets(model.bucket_bits)
    )
    log_probs = (
        _segment_sums(np.ascontiguousarray(per_byte.T), np.diff(words.spelled.offsets))
        / MAX_NGRAM_LENGTH
    )
    return np.maximum(
        log_probs - log_probs.max(axis=0), np.log(_MIN_LIKELIHOOD)
    ).astype(np.float32)


def _segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive segments along the last axis. Segments must be non-empty."""
    return np.add.reduceat(values, counts_to_offsets(counts)[:-1], axis=-1).astype(
        np.float64
    )


def _fit_mixture_weights(
    likelihoods: np.ndarray, counts: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return the mixture weights by language and text, and each text's log-likelihood.

    Languages with an initial weight of 0 in ``start`` stay at 0. Convergence is checked separately for each text.
    """
    weights = start / start.sum(axis=0)
    log_likelihood = np.zeros(len(counts))
    active = np.arange(len(counts))
    while len(active):
        joint = likelihoods * np.repeat(
            weights[:, active].astype(np.float32), counts, axis=1
        )
        marginal = joint.sum(axis=0)
        expected_counts = _segment_sums(joint / marginal, counts)
        new_weights = expected_counts / expected_counts.sum(axis=0)
        unconverged = (
            np.abs(new_weights - weights[:, active]).max(axis=0) > SHARE_TOLERANCE
        )
        weights[:, active], log_likelihood[active] = new_weights, _segment_sums(
            np.log(marginal), counts
        )
        if not unconverged.all():
            likelihoods = likelihoods.compress(np.repeat(unconverged, counts), axis=1)
            active = active[unconverged]
            counts = counts[unconverged]
    return weights, log_likelihood


def _select_languages(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the mixture weights, by language and text, of the subset with the highest penalised likelihood."""
    full_weights, upper_bound = _fit_mixture_weights(
        likelihoods, counts, np.ones((len(likelihoods), len(counts)))
    )
    rank = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    cost = penalty * np.log(2 + counts)
    best_weights = np.zeros_like(full_weights)
    best_scores = np.full(len(counts), -np.inf)
    for k in range(1, len(likelihoods) + 1):
        # No subset fits better than the full mixture, so most texts are pruned after the first iteration.
        can_improve = upper_bound - k * cost > best_scores
        if not len(rows := np.flatnonzero(can_improve)):
            break
        start = np.where(rank[:, rows] < k, full_weights[:, rows] + SHARE_TOLERANCE, 0)
        weights, scores = _fit_mixture_weights(
            likelihoods.compress(np.repeat(can_improve, counts), axis=1),
            counts[rows],
            start,
        )
        scores -= k * cost[rows]
        improved = scores > best_scores[rows]
        best_weights[:, rows[improved]], best_scores[rows[improved]] = (
            weights[:, improved],
            scores[improved],
        )
    return best_weights
