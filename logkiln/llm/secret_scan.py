"""Credential detection in text, using three regex rules and a token randomness score.

Two character-level Markov models, one for random strings and one for ordinary identifiers, are trained on labelled
samples. A long token is flagged as a secret if it is far more likely under the first model than under the second.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_insert,
    array_join,
    col,
    concat,
    conv,
    explode,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from logkiln.llm.corpus import annotate
from logkiln.llm.texts import (
    ByteSpans,
    Texts,
    counts_to_offsets,
    build_byte_class_table,
    concat_ranges,
)
from logkiln.scratch import materialize


class Rule(NamedTuple):
    """A regex rule. A match is a secret if its last group (or else the full match) is at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int


RULES = [
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
]
RANDOM_KIND = "random"
MIN_LENGTH = 16

ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
# Matches a complete token that is too short to be scored and looks like a word or a number.
_PLAIN_WORD_PATTERN = rf"(?<!{_TOKEN_CHAR_PATTERN})(?!{_TOKEN_CHAR_PATTERN}{{{MIN_LENGTH}}})(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?!{_TOKEN_CHAR_PATTERN})"
_TOKEN_BYTES = build_byte_class_table(_TOKEN_CHAR_PATTERN.encode())
_UTF8_START_BYTES = build_byte_class_table(rb"[^\x80-\xBF]")
# Symbol 0 is the start-of-token padding.
_BYTE_TO_SYMBOL = np.array([ALPHABET.find(chr(byte)) + 1 for byte in range(256)])
_NUM_SYMBOLS = len(ALPHABET) + 1
# Smoothing: the number of observations at which a context has the same weight as its lower-order context.
_PRIOR_WEIGHT = 20


@dataclass(frozen=True)
class SecretModel:
    """Trigram model: ``log_ratio[a, b, c]`` is the log-likelihood ratio (random vs. ordinary) of symbol c after a, b."""

    log_ratio: np.ndarray

    def scores(self, tokens: ByteSpans) -> np.ndarray:
        """Return the total log-likelihood ratio of each token."""
        lengths = tokens.end - tokens.start
        symbols = _BYTE_TO_SYMBOL[
            tokens.texts.bytes[concat_ranges(tokens.start, lengths)]
        ]
        positions = concat_ranges(0, lengths)
        char_scores = self.log_ratio[
            np.roll(symbols, 2) * (positions >= 2),
            np.roll(symbols, 1) * (positions >= 1),
            symbols,
        ]
        return np.add.reduceat(
            char_scores, counts_to_offsets(lengths)[:-1], dtype=np.float64
        )


def train(samples: DataFrame) -> SecretModel:
    """Fit both second-order Markov models to ``samples``, which has a ``value`` column and an ``is_random`` label.

    Rows with a null in either column are ignored. A class with no samples gets a uniform character distribution.
    """
    tokens = samples.dropna(subset=["value", "is_random"]).select(
        "is_random",
        explode(regexp_extract_all("value", lit(f"{_TOKEN_CHAR_PATTERN}+"), 0)).alias(
            "token"
        ),
    )
    trigram_array = regexp_extract_all(concat(lit("  "), "token"), lit("(?=(...))"), 1)
    trigrams = tokens.select("is_random", explode(trigram_array).alias("triple"))
    # Safe to collect to the driver: there are at most two rows per distinct trigram.
    trigram_counts = trigrams.groupBy("is_random", "triple").count().toArrow()
    symbols = _BYTE_TO_SYMBOL[
        np.frombuffer("".join(trigram_counts["triple"].to_pylist()).encode(), np.uint8)
    ].reshape(-1, 3)
    counts = np.zeros((2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS))
    counts[(trigram_counts["is_random"].to_numpy().astype(int), *symbols.T)] = (
        trigram_counts["count"].to_numpy()
    )

    probs = np.full((2, 1, 1, _NUM_SYMBOLS), 1 / len(ALPHABET))
    for sum_axes in ((1, 2), (1,), ()):
        ngram_counts = counts.sum(axis=sum_axes, keepdims=True)
        probs = (ngram_counts + _PRIOR_WEIGHT * probs) / (
            ngram_counts.sum(axis=3, keepdims=True) + _PRIOR_WEIGHT
        )
    return SecretModel(np.log(probs[1] / probs[0]).astype(np.float32))


def generate_training_samples(
    docs: DataFrame, max_documents: int = 2000, random_strings: int = 10_000
) -> DataFrame:
    """Generate labelled samples for ``train`` from an unlabelled corpus.

    Ordinary samples come from up to ``max_documents`` documents, sampled by hash. They are the distinct short words
    and numbers that match no rule, plus identifiers in common naming styles built from adjacent words. Long tokens
    from the corpus are excluded because some are real keys. As a result, no scored token leaks into the training data,
    and a real key cannot teach the model to miss similar ones. Random samples are ``random_strings`` digests, each
    in every common key encoding.

    Texts are never truncated, null texts produce no samples, and duplicate rows count once. Other columns are
    ignored, and empty input gives only the random samples.
    """
    sample_fraction = 2 * max_documents / max(docs.count(), 1)
    candidates = docs.selectExpr(
        "text", "pmod(xxhash64(doc_id, text), 1000000000000L) / 1e12 as draw"
    )
    candidates = materialize(
        candidates.filter(col("draw") < sample_fraction).dropDuplicates(["draw"])
    )
    sampled_docs = candidates.join(
        candidates.select("draw").orderBy("draw").limit(max_documents),
        "draw",
        "left_semi",
    )
    scrubbed_text = regexp_replace(
        "text", "|".join(rule.pattern for rule in RULES), " "
    )
    phrases = regexp_extract_all(
        scrubbed_text, lit(f"{_PLAIN_WORD_PATTERN}(?: {_PLAIN_WORD_PATTERN}){{0,2}}"), 0
    )
    words = sampled_docs.select(explode(phrases).alias("run")).select(
        split("run", " ").alias("words")
    )
    ordinary_samples = words.select(
        explode(array_append("words", _synthesize_identifier(col("words")))).alias(
            "value"
        )
    ).distinct()

    digests = docs.sparkSession.range(random_strings).selectExpr(
        "sha2(string(id), 256) as digest"
    )
    random_samples = digests.select(
        explode(_encode_digest(col("digest"))).alias("value")
    )
    return ordinary_samples.withColumn("is_random", lit(False)).union(
        random_samples.withColumn("is_random", lit(True))
    )


def _synthesize_identifier(words: Column) -> Column:
    lower_words = transform(words, lambda word: lower(word))
    pascal_case = array_join(transform(words, lambda word: initcap(word)), "")
    number = pmod(F.hash(words), lit(2100)).cast("string")
    styles = [
        pascal_case,
        concat(lower_words[0], substr(pascal_case, length(lower_words[0]) + 1)),
        concat(pascal_case, number),
        upper(array_join(words, "_")),
        *(array_join(lower_words, separator) for separator in "_-/"),
        *(
            array_join(array_insert(lower_words, 2, number), separator)
            for separator in "_-/"
        ),
    ]
    return array(*styles)[pmod(xxhash64(words), lit(len(styles))).cast("int")]


def _encode_digest(digest: Column) -> Column:
    """Derive hex, base36, base62, base64 and URL-safe base64 strings from a 64-character hex digest."""
    base64 = left(F.base64(unhex(digest)), lit(40))
    base36 = concat(
        *(
            right(conv(substring(digest, start, 15), 16, 36), lit(10))
            for start in (1, 17, 33)
        )
    )
    hexadecimal = left(digest, lit(32))
    case_variants = [
        convert_case(value)
        for value in (hexadecimal, base36)
        for convert_case in (lower, upper)
    ]
    return array(
        *case_variants,
        base64,
        translate(base64, "+/", "-_"),
        translate(reverse(base64), "+/", ""),
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_length: int = MIN_LENGTH,
    min_score: float = 15.0,
) -> DataFrame:
    """Add a ``secrets`` array with each secret's ``kind``, ``start`` and ``end`` (in code points).

    Secrets are sorted by start, then by rule. Each rule in ``RULES`` reports the full span of its leftmost
    non-overlapping matches. A token of at least ``min_length`` characters that contains a letter and is not inside a
    rule match is reported as ``RANDOM_KIND`` if its log-likelihood ratio is at least ``min_score``; only these have a
    ``score``. Use ``spans.redact_spans`` to mask the secrets.

    Texts are never truncated, and null or empty texts have no secrets. All rows are preserved, including duplicates,
    and empty input gives empty output. Other columns pass through, but an existing ``secrets`` column is replaced.
    """
    schema = "secrets array<struct<kind string, start int, end int, score double>>"
    return annotate(
        docs,
        lambda texts: {"secrets": _scan(texts, model, min_length, min_score)},
        schema,
    )


def _scan(
    texts: Texts, model: SecretModel, min_length: int, min_score: float
) -> list[list[tuple]]:
    findings: list[list[tuple]] = [[] for _ in range(len(texts))]
    for kind, pattern, rule_min_length in RULES:
        # Prefilter with Arrow's regex engine, which rejects non-matching texts many times faster than Python's re.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts.column, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row], re.ASCII)
            findings[row] += [
                (kind, *match.span(), None)
                for match in matches
                if len(match[match.lastindex or 0]) >= rule_min_length
            ]

    tokens = texts.words(_TOKEN_BYTES)
    tokens = tokens[tokens.end - tokens.start >= min_length]
    scores = model.scores(tokens)
    has_letter = pc.match_substring_regex(tokens.strings(), "[A-Za-z]").to_numpy(
        zero_copy_only=False
    )
    is_random = has_letter & (scores >= min_score)
    tokens, scores = tokens[is_random], scores[is_random]
    for row in np.flatnonzero(tokens.counts):
        row_slice = slice(tokens.bounds[row], tokens.bounds[row + 1])
        text_offset = texts.offsets[row]
        content = texts.content[text_offset : texts.offsets[row + 1]]
        byte_to_char = counts_to_offsets(
            np.frombuffer(content.translate(_UTF8_START_BYTES), bool)
        )
        max_match_end = np.zeros(len(byte_to_char), np.int64)
        for _, start, end, _ in findings[row]:
            max_match_end[start] = max(max_match_end[start], end)
        max_match_end = np.maximum.accumulate(max_match_end)
        starts, ends = (
            byte_to_char[tokens.start[row_slice] - text_offset].tolist(),
            byte_to_char[tokens.end[row_slice] - text_offset].tolist(),
        )
        findings[row] += [
            (RANDOM_KIND, *span)
            for span in zip(starts, ends, scores[row_slice])
            if max_match_end[span[0]] < span[1]
        ]
    return [sorted(spans, key=lambda span: span[1]) for spans in findings]
