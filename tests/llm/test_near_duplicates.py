"""Tests for near-duplicate detection against an all-pairs comparison, and for SuperMinHash signature statistics."""

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from logkiln.llm import near_duplicates, queries, superminhash
from logkiln.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from logkiln.llm.texts import counts_to_offsets
from tests.llm.support import (
    ascii_lower,
    corpus,
    deduplicate_and_sort,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    words_of,
)
from tests.support import get_data_folder, collect_rows


def reference_duplicate_groups(rows, threshold_percent):
    """Compare all pairs; return each row's ID, shingle count, first ID in its connected component, and kept flag."""
    documents = deduplicate_and_sort(rows)
    shingle_sets = []
    for _, text in documents:
        words = words_of(ascii_lower(text))
        shingle_sets.append(
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    components = list(range(len(documents)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and components[i] != components[j]
            and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
        ):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    index_by_row = {row: n for n, row in enumerate(documents)}
    return Counter(
        (row[0], len(shingle_sets[n]), documents[components[n]][0], components[n] == n)
        for row in rows
        for n in [index_by_row[row]]
    )


def edited(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


def make_near_duplicate_rows():
    """Build tight and loose clusters, a transitive chain, exact duplicates, and pairs at and just below the threshold."""
    rng = random.Random(1)
    texts = [edited(generate_text(1, 400), 1, rng) for _ in range(60)]
    texts += [edited(generate_text(2, 150), rng.randrange(6), rng) for _ in range(120)]
    texts += [
        " ".join(generate_text(3, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts += [generate_text(4, 30)] * 20 + ["a B c", "A b  C", "a b", "É", "é"]
    texts += [
        " ".join(generate_text(seed, 104).split()[:length])
        for seed, length in ((5, 104), (5, 89), (6, 104), (6, 88))
    ]
    texts += [generate_text(seed, 50) for seed in range(10, 60)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, generate_text(4, 30))]


@pytest.mark.parametrize(
    ("percent", "block_documents"), [(85, 1000), (85, 7), (80, 25)]
)
def test_groups_match_all_pairs_reference(spark, percent, block_documents):
    rows = make_near_duplicate_rows()
    config = SimilarityConfig(percent / 100, block_documents=block_documents)
    groups = near_duplicate_groups(corpus(spark, rows, clashing=True), config)
    assert Counter(
        collect_rows(groups, "doc_id", "n_shingles", "component_id", "kept")
    ) == reference_duplicate_groups(rows, percent)


def test_verification_scales_linearly_for_large_clusters_and_templated_pages(spark):
    rng = random.Random(2)
    template = generate_text(1, 120)
    pages = [f"{template} {generate_text(100 + n // 2, 40)} end{n}" for n in range(300)]
    rows = list(
        enumerate(
            [*pages, *(edited(generate_text(2, 400), 1, rng) for _ in range(300))]
        )
    )
    with mock.patch.object(
        near_duplicates, "_joined_groups", wraps=near_duplicates._joined_groups
    ) as verification_spy:
        groups = near_duplicate_groups(
            corpus(spark, rows), SimilarityConfig(block_documents=10)
        )
    assert Counter(
        collect_rows(groups, "doc_id", "n_shingles", "component_id", "kept")
    ) == reference_duplicate_groups(rows, 80)
    assert verification_spy.call_count == 2
    assert sum(
        call.args[0].count() for call in verification_spy.call_args_list
    ) < 4 * len(rows)


def test_report_matches_all_pairs_reference_on_sample_data(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_table(scale="sf0.001")]
    assert Counter(
        collect_rows(queries.near_duplicates(spark, get_data_folder("sf0.001")))
    ) == reference_duplicate_groups(rows, 85)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (4, None),
        (5, None),
        (6, generate_text(2, 100)),
    ]
    docs = corpus(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and collect_rows(
        deduplicated_df, "doc_id", "kept"
    ) == [(n, "own") for n in (2, 4, 5, 6)]
    assert drop_near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("slots", [16, 300])
def test_early_stopping_does_not_change_signatures(slots):
    set_sizes = np.array([1, 0, 2, 9, 150])
    elements = np.random.default_rng(1).integers(0, 2**64, set_sizes.sum(), np.uint64)
    expected = np.full((len(set_sizes), slots), superminhash.EMPTY_SLOT, np.uint64)
    permutations = [list(range(slots)) for _ in elements]
    for rank in range(slots):
        draws = zip(
            np.repeat(np.arange(len(set_sizes)), set_sizes),
            permutations,
            *superminhash._draw_swap_and_hash(elements, rank, slots),
        )
        for set_index, permutation, swap_index, hash_value in draws:
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            expected[set_index, permutation[rank]] = min(
                expected[set_index, permutation[rank]], hash_value
            )
    assert np.array_equal(
        superminhash.compute_signatures(counts_to_offsets(set_sizes), elements, slots),
        expected,
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_pairs, slots = 2000, 160
    union = np.random.default_rng(2).integers(0, 2**64, (num_pairs, 40), np.uint64)
    offsets = counts_to_offsets(np.full(num_pairs, 30))
    left, right = (
        superminhash.compute_signatures(offsets, subset.reshape(-1), slots)
        for subset in (union[:, :30], union[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / slots
