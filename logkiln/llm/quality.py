"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Two base rules always apply. The other rules reject a document if one of its ``SIGNALS`` exceeds a cutoff chosen by
learn-then-test (Angelopoulos et al., 2021). A third of the labelled documents is used to propose cutoffs, which are
relaxed into a sequence of strictness levels. The rest is held out, and each stratum advances to stricter levels as
long as an exact binomial bound on its false rejection rate stays within the limit.

Fixed-sequence testing of the levels needs no multiple-testing correction, and a Bonferroni correction covers the
strata. The limit therefore holds in all strata simultaneously at the stated confidence, for documents drawn from the
same distribution as the labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    ceil,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from logkiln.llm import binomial
from logkiln.llm.corpus import annotate, unique_column_name, filter_preserving_columns
from logkiln.llm.texts import Texts, build_byte_class_table, rolling_hashes
from logkiln.operators.grouping import lookup
from logkiln.operators.membership import bloom_might_contain
from logkiln.scratch import materialize, materialize_with_count

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

# Ratios from 0 to 1, computed from the columns added by ``measure``. Higher values suggest lower quality.
SIGNALS = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "punctuation": "n_punctuation / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "short_words": "n_words / greatest(word_chars, 1)",
    "long_words": "(word_chars - n_words) / greatest(word_chars, 1)",
}
NUM_LEVELS = 20
CUTOFF_STEPS = 1000
MIN_RULE_GAIN = 0.01

_COUNTED_BYTES = {
    # Every UTF-8 code point has exactly one non-continuation byte.
    "word_chars": build_byte_class_table(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": build_byte_class_table(rb"[#*$%&|<>]"),
    "n_capitals": build_byte_class_table(rb"[A-Z]"),
    "n_punctuation": build_byte_class_table(rb"[!-/:-@\[-`{-~]"),
}
_METRIC_COLUMNS = [
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class Thresholds:
    """Result of ``calibrate``. A signal's cutoff at a given level is ``proposal ** (level / NUM_LEVELS)``."""

    stratum: str
    proposals: Mapping[str, float]
    strata: DataFrame
    """Per ``stratum``: its ``level``, its held-out ``good`` and ``rejected`` counts, and the rate's upper ``bound``."""


def measure(docs: DataFrame) -> DataFrame:
    """Add the count metrics used by the rules, plus ``base_failed``. All counts are 0 for a null or blank text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, and ``n_symbols`` those in
    ``#*$%&|<>``; ``n_capitals`` and ``n_punctuation`` count ASCII only. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words in a trigram that occurs more
    than once. A text fails the base rules if it has fewer than ``MIN_WORDS`` words, or if more than
    ``MAX_REPEATED_PERCENT`` percent of them are in repeated trigrams.
    """
    with_metrics = annotate(
        docs, _count, ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)
    )
    fail_condition = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return with_metrics.withColumn("base_failed", expr(fail_condition))


def _count(texts: Texts) -> dict[str, np.ndarray]:
    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    def find_duplicate_pairs(
        hashes: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = hashes + text_indices.view(np.uint64)
        order = np.argsort(keys)
        ties = np.flatnonzero(np.diff(keys[order]) == 0)
        return order[ties], order[ties + 1]

    words, lines = texts.words(), texts.lines()
    window_starts = words.windows(REPEAT_WINDOW)
    window_hashes = rolling_hashes(
        words.hashes(), window_starts, window_starts + REPEAT_WINDOW
    )
    repeat_starts = window_starts[
        np.concatenate(find_duplicate_pairs(window_hashes, words.owner[window_starts]))
    ]
    in_repeat = np.zeros(len(words), bool)
    in_repeat[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return {
        "n_words": words.counts,
        **{
            name: texts.count(byte_class) for name, byte_class in _COUNTED_BYTES.items()
        },
        "n_lines": lines.counts,
        "n_dup_lines": count_per_text(
            lines.owner[find_duplicate_pairs(lines.hashes(), lines.owner)[1]]
        ),
        "n_repeat_words": count_per_text(words.owner[in_repeat]),
    }


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> Thresholds:
    """Calibrate cutoffs for each value of the ``stratum`` column, using all documents that have ``labels``.

    A label is a ``doc_id`` and its ``quality``: 1 for good, 0 for bad. Labels containing a null and conflicting labels
    are ignored. ``max_false_rejection`` limits the fraction of good documents rejected by the calibrated rules, among
    those that pass the base rules. Duplicate texts count once, since they are not independent samples. Null is treated
    as a regular stratum. A stratum with too few labels to certify the limit stays at level 0, which rejects nothing.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    doc_labels = (
        labels.filter("doc_id is not null")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    doc_labels = doc_labels.filter("quality in (0, 1)").selectExpr(
        "doc_id", "quality = 1 as good"
    )
    doc_labels, num_labels = materialize_with_count(doc_labels)
    prefiltered = docs.filter(
        bloom_might_contain(
            col("doc_id").cast("string"),
            doc_labels.selectExpr("string(doc_id)"),
            num_labels,
        )
    )
    prefiltered = prefiltered.select(
        "doc_id",
        col(stratum).alias("stratum"),
        xxhash64("text").alias("content"),
        "text",
    )
    labelled = measure(prefiltered).filter("not base_failed").join(doc_labels, "doc_id")
    labelled = materialize(
        labelled.select("stratum", "content", "good", *_METRIC_COLUMNS).distinct()
    )

    is_train = pmod("content", lit(3)) == 0
    proposals = _propose_cutoffs(labelled.filter(is_train))
    rejections_by_level = [
        count_if(_is_rejected(proposals, lit(level)))
        for level in range(1, NUM_LEVELS + 1)
    ]
    held_out = labelled.filter(~is_train & col("good")).groupBy("stratum")
    stratum_counts = held_out.agg(
        count("*").alias("good"), array(*rejections_by_level).alias("rejected")
    )
    stratum_counts, num_strata = materialize_with_count(stratum_counts)
    alpha = (1 - confidence) / max(num_strata, 1)

    def select_level(
        num_good: int, rejection_counts: list[int]
    ) -> tuple[int, int, float]:
        def is_certified(num_rejected: int) -> bool:
            return (
                binomial.binomial_cdf(num_rejected, num_good, max_false_rejection)
                <= alpha
            )

        if not (certified := list(takewhile(is_certified, rejection_counts))):
            return 0, 0, 0.0
        return (
            len(certified),
            certified[-1],
            binomial.upper_confidence_bound(certified[-1], num_good, alpha),
        )

    def calibrate_strata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            level, rejected, bound = zip(
                *map(
                    select_level,
                    batch["good"].to_pylist(),
                    batch["rejected"].to_pylist(),
                )
            )
            results = {
                "level": level,
                "good": batch["good"],
                "rejected": rejected,
                "bound": bound,
            }
            yield pa.record_batch({"stratum": batch["stratum"], **results})

    schema = f"stratum {stratum_counts.dtypes[0][1]}, level bigint, good bigint, rejected bigint, bound double"
    return Thresholds(
        stratum, proposals, stratum_counts.mapInArrow(calibrate_strata, schema)
    )


def _cutoff_violations(
    proposals: Mapping[str, float], level: Column
) -> dict[str, Column]:
    return {
        name: expr(SIGNALS[name]) > F.pow(lit(cutoff), level / NUM_LEVELS)
        for name, cutoff in proposals.items()
    }


def _is_rejected(proposals: Mapping[str, float], level: Column) -> Column:
    return reduce(or_, _cutoff_violations(proposals, level).values(), lit(False))


def _propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Propose cutoffs by sequential covering: repeatedly add the best rule for the documents not yet rejected.

    A rule's gain is the number of bad documents it rejects minus the number of good ones. The gain must be at least
    ``MIN_RULE_GAIN`` times the total number of bad documents.
    """
    signal_names = list(SIGNALS)
    proposals = {}
    total_bad = None
    bins = array(*(ceil(expr(signal) * CUTOFF_STEPS) for signal in SIGNALS.values()))
    while True:
        remaining = labelled.filter(~_is_rejected(proposals, lit(NUM_LEVELS)))
        grouped = remaining.select(
            "good", posexplode(bins).alias("signal", "step")
        ).groupBy("signal", "step", "good")
        counts = np.zeros((2, len(signal_names), CUTOFF_STEPS + 1), np.int64)
        for row in grouped.count().collect():
            counts[int(row.good), row.signal, row.step] = row["count"]
        total_bad = counts[0, 0].sum() if total_bad is None else total_bad
        net_bad = counts[0] - counts[1]
        gains = net_bad.sum(axis=1, keepdims=True) - net_bad.cumsum(axis=1)
        best_signal = gains.max(axis=1).argmax()
        if gains[best_signal].max() < max(MIN_RULE_GAIN * total_bad, 1):
            return proposals
        # Break ties with the median cutoff, which leaves the widest margin on both sides.
        ties = np.flatnonzero(gains[best_signal] == gains[best_signal].max())
        proposals[signal_names[best_signal]] = (
            float(ties[len(ties) // 2]) / CUTOFF_STEPS
        )


def apply_rules(docs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the ``measure`` columns, the calibrated ``failed_rules``, and ``kept`` (no base or calibrated rule failed).

    Texts are never truncated, and a null or blank text fails the base rules. A signal equal to its cutoff passes.
    Only the base rules apply to a stratum not seen during calibration. All rows are preserved, including duplicates,
    and an empty table stays empty. Other columns pass through unless their names collide with an output column.
    """
    key_col = unique_column_name(docs, "stratum_key")
    level_col = unique_column_name(docs, "stratum_level")
    levels = thresholds.strata.select(
        struct("stratum").alias(key_col), col("level").alias(level_col)
    )
    keyed_docs = docs.withColumn(
        key_col, struct(col(thresholds.stratum).alias("stratum"))
    )
    violations = _cutoff_violations(thresholds.proposals, zeroifnull(level_col))
    failed_rules = array_compact(
        array(*(when(violated, name) for name, violated in violations.items())).cast(
            "array<string>"
        )
    )
    evaluated = (
        lookup(measure(keyed_docs), levels, [key_col], "left")
        .withColumn("failed_rules", failed_rules)
        .drop(key_col, level_col)
    )
    return evaluated.withColumn(
        "kept", expr("not base_failed and size(failed_rules) = 0")
    )


def drop_low_quality(docs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the rows that ``apply_rules`` marks as ``kept``, unchanged."""
    return filter_preserving_columns(
        docs, lambda df: apply_rules(df, thresholds).filter("kept")
    )
