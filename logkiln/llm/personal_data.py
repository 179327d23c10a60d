"""Personal data (PII) detection by weak supervision, using only built-in Spark functions.

Patterns generate candidates, and regex, gazetteer and context labelers vote on each one (see ``labelers``).
Expectation-maximisation estimates each labeler's reliability from vote agreement across the corpus. The resulting
labels train a span classifier, which also uses features that no labeler checks. The model also learns *cues*: words
that often precede a span the labelers detect. Cues generalise to values that are not in any gazetteer.

Training is a single aggregation whose row count is bounded by the possible vote patterns and cues. Detection needs
no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    col,
    collect_list,
    concat,
    exp,
    flatten,
    forall,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    right,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from logkiln.functions.columns import let, reused
from logkiln.llm import label_model
from logkiln.llm.corpus import with_struct_fields
from logkiln.llm.labelers import PII_TYPES, CANDIDATE_FEATURES, PiiType
from logkiln.llm.spans import prefix_scan

CONTEXT_CHARACTERS = 48
# The word preceding a candidate is hashed into one of this many cue buckets.
NUM_CUE_BUCKETS = 2048


@dataclass(frozen=True)
class PersonalDataModel:
    """Estimated labeler accuracies and classifier weights (votes, features and bias), keyed by PII type."""

    reliability: Mapping[str, Mapping[str, float]]
    weights: Mapping[str, list[float]]
    cue_chances: Mapping[str, list[float]]
    """For each cue bucket, the probability that a candidate with no votes is personal data."""


def train(docs: DataFrame) -> PersonalDataModel:
    """Train on every candidate in the corpus. For a PII type with no candidates, all labelers are weighted equally.

    Texts are never truncated, null texts contribute nothing, and duplicate rows are each counted. Other columns are
    ignored, and an empty table returns the untrained model.
    """
    candidates = _with_candidates(docs.select("text"), "candidates").select(
        inline("candidates")
    )
    grouped = (
        candidates.groupBy("rank", "evidence", "cue")
        .count()
        .groupBy("rank", "evidence")
    )
    evidence_rows = grouped.agg(
        map_from_entries(collect_list(struct("cue", "count"))).alias("counts")
    ).collect()
    reliability, weights, cue_priors = {}, {}, {}
    for rank, pii_type in enumerate(PII_TYPES):
        type_rows = sorted(
            (row.evidence, row.counts) for row in evidence_rows if row.rank == rank
        )
        evidence = np.array([row for row, _ in type_rows], float).reshape(
            -1, len(pii_type.labelers) + len(CANDIDATE_FEATURES)
        )
        cue_counts = np.array(
            [
                [counts.get(cue, 0) for cue in range(NUM_CUE_BUCKETS)]
                for _, counts in type_rows
            ],
            float,
        ).reshape(-1, NUM_CUE_BUCKETS)
        counts = cue_counts.sum(axis=1)
        votes = evidence[:, : len(pii_type.labelers)]
        accuracy, soft_labels = label_model.estimate_reliability(votes, counts)
        initial_weights = np.append(
            label_model.log_odds(accuracy), np.zeros(len(CANDIDATE_FEATURES))
        )
        # Treat candidates with no positive vote as negative examples.
        soft_labels = np.where((votes > 0).any(axis=1), soft_labels, 0)
        with_bias = np.column_stack([evidence, np.ones(len(evidence))])
        reliability[pii_type.name] = {
            labeler.name: value
            for labeler, value in zip(pii_type.labelers, accuracy.tolist())
        }
        weights[pii_type.name] = label_model.fit_classifier(
            with_bias, soft_labels, counts, np.append(initial_weights, 0)
        ).tolist()
        cue_priors[pii_type.name] = _estimate_cue_priors(
            pii_type, votes, soft_labels, cue_counts
        ).tolist()
    return PersonalDataModel(reliability, weights, cue_priors)


def _estimate_cue_priors(
    pii_type: PiiType,
    votes: np.ndarray,
    soft_labels: np.ndarray,
    cue_counts: np.ndarray,
) -> np.ndarray:
    """Estimate each cue's prior, measuring the value labelers' recall on the spans found by the context labelers."""
    is_context = np.array(
        [labeler.name.startswith("context:") for labeler in pii_type.labelers]
    )
    has_value_vote = (votes[:, ~is_context] > 0).any(axis=1)
    has_context_vote = (votes[:, is_context] > 0).any(axis=1)
    context_positives = cue_counts.sum(axis=1) * soft_labels * has_context_vote
    recall = (context_positives @ has_value_vote + label_model.PRIOR_VOTES / 2) / (
        context_positives.sum() + label_model.PRIOR_VOTES
    )
    return label_model.estimate_cue_probabilities(
        (soft_labels * ~has_context_vote) @ cue_counts,
        ~votes.any(axis=1) @ cue_counts,
        recall,
    )


def find_personal_data(
    docs: DataFrame, model: PersonalDataModel, min_probability: float = 0.6
) -> DataFrame:
    """Add ``personal_data``: spans with ``kind``, ``start`` and ``end`` (in code points), sorted by start, then kind.

    Well-formed email addresses, IP addresses, card numbers and international phone numbers are always reported and
    marked ``certain``. Other candidates are reported if the classifier's ``chance`` is at least ``min_probability``.
    Spans of the same kind never overlap, but spans of different kinds may. Use ``spans.redact_spans`` to mask them.

    Texts are never truncated, and a null or empty text has no spans. All rows are preserved, including duplicates,
    and an empty table stays empty. Other columns pass through, but an existing ``personal_data`` column is replaced.
    """
    weights = array(
        *(array(*map(lit, model.weights[pii_type.name])) for pii_type in PII_TYPES)
    )
    type_names = array(*(lit(pii_type.name) for pii_type in PII_TYPES))
    uncertain_names = array(
        *(
            lit(f"{pii_type.name}_like" if pii_type.certain else pii_type.name)
            for pii_type in PII_TYPES
        )
    )
    priors_csv = ",".join(
        f"{prior:.3g}"
        for pii_type in PII_TYPES
        for prior in model.cue_chances[pii_type.name]
    )
    cue_priors = split(lit(priors_csv), ",").cast("array<double>")
    labeler_counts = lit([len(pii_type.labelers) for pii_type in PII_TYPES])

    def classify(candidate: Column) -> Column:
        rank = candidate["rank"]
        terms = zip_with(
            array_append(candidate["evidence"], 1),
            weights[rank],
            lambda feature, weight: feature * weight,
        )
        logit = aggregate(terms, lit(0.0), lambda total, term: total + term)
        has_no_votes = forall(
            F.slice(candidate["evidence"], 1, labeler_counts[rank]),
            lambda vote: vote == 0,
        )
        cue_prior = when(
            has_no_votes, cue_priors[rank * NUM_CUE_BUCKETS + candidate["cue"]]
        )
        return struct(
            when(candidate["certain"], type_names[rank])
            .otherwise(uncertain_names[rank])
            .alias("kind"),
            *(candidate[field].alias(field) for field in ("start", "end", "certain")),
            greatest(1 / (1 + exp(-logit)), cue_prior).alias("chance"),
        )

    spans = transform(sort_array("personal_data"), classify)
    reported_spans = F.filter(
        spans, lambda span: span["certain"] | (span["chance"] >= min_probability)
    )
    return _with_candidates(docs, "personal_data").withColumn(
        "personal_data", reported_spans
    )


def _with_candidates(docs: DataFrame, output_col: str) -> DataFrame:
    return with_struct_fields(docs, struct(_extract_all_candidates().alias(output_col)))


@reused
def _extract_all_candidates() -> Column:
    """Extract candidates from ``text``: ``start``, PII type ``rank``, ``end``, ``certain``, ``evidence``, ``cue``."""
    text = col("text")
    candidates_by_hint = {pii_type.hint: [] for pii_type in PII_TYPES}
    for rank, pii_type in enumerate(PII_TYPES):
        candidates_by_hint[pii_type.hint].append(
            _extract_candidates(text, rank, pii_type)
        )
    searches = [
        when(text.rlike(hint), concat(*candidates))
        for hint, candidates in candidates_by_hint.items()
    ]
    return flatten(array_compact(array(*searches)))


def _extract_candidates(text: Column, rank: int, pii_type: PiiType) -> Column:
    def build_candidate(match: Column) -> Column:
        votes = [
            labeler.applies(match).cast("int") * labeler.vote
            for labeler in pii_type.labelers
        ]
        return struct(
            match["start"].alias("start"),
            lit(rank).alias("rank"),
            match["end"].alias("end"),
            (
                pii_type.certain(match["value"]) if pii_type.certain else lit(False)
            ).alias("certain"),
            array(
                *votes,
                *(
                    feature(match).cast("int")
                    for feature in CANDIDATE_FEATURES.values()
                ),
            ).alias("evidence"),
            pmod(
                F.hash(lower(substring_index(rtrim(match["before"]), " ", -1))),
                lit(NUM_CUE_BUCKETS),
            ).alias("cue"),
        )

    matches = _find_matches(text, pii_type.pattern)
    if pii_type.plausible:
        matches = F.filter(matches, lambda match: pii_type.plausible(match["value"]))
    return transform(matches, build_candidate)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each leftmost match's ``start``, ``end`` and ``value``, with the context ``before`` and ``after`` it.

    Spark does not return match positions, so they are computed as a prefix sum of the match and gap lengths.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            return struct(
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                right(gaps[index], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            )

        lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            F.slice(prefix_scan(lengths, add), 2, size(values)), build_match
        )

    def split_and_locate(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), split_and_locate)
