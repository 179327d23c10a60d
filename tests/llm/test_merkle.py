"""Tests for Merkle manifests against reference trees built level by level. Documents are synthetic; some are tampered with."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import isnotnull, lit

from logkiln.llm.merkle import Manifest, MerkleConfig, build_manifest
from logkiln.llm.merkle_blocks import Block, address, tree_size
from tests.llm.support import corpus, make_edge_case_rows, records
from tests.support import collect_rows

EXTRA_COLUMNS_DDL = ", source string, lang string, n_chars bigint"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc_id, text, source, lang, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_tree(nodes, arity):
    """Build a tree from the given leaf nodes and return its root hash and each leaf's inclusion proof."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, arity) for position in positions)
        ):
            proof.append(
                {
                    "before": "".join(sibling_groups[group_index][:offset]),
                    "after": "".join(sibling_groups[group_index][offset + 1 :]),
                }
            )
        nodes, positions = [digest(*group) for group in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, arity=16):
    """Return the root hash and a mapping from each leaf hash to the subroot and proof of its first occurrence."""
    sources = sorted(
        {row[2] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], reference_leaf_hash(*row))
    )
    leaves_per_source = [
        [reference_leaf_hash(*row) for row in sorted_rows if row[2] == source]
        for source in sources
    ]
    subtrees = [reference_tree(leaves, arity) for leaves in leaves_per_source]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], arity)
    entries = {}
    for leaves, (subroot, proofs), subroot_proof in zip(
        leaves_per_source, subtrees, subroot_proofs
    ):
        for leaf, proof in zip(leaves, proofs):
            entries.setdefault(leaf, (subroot, proof + subroot_proof))
    return root, entries


def make_synthetic_rows():
    """Build sources sized around sibling-group and block boundaries, one skewed source, and one of edge-case rows."""
    source_sizes = {
        None: 2,
        "": 1,
        "é": 16,
        "z": 17,
        "\uffff": 9,
        "😀": 81,
        "hot": 730,
    } | {f"s{n}": 1 for n in range(14)}
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    random.Random(1).shuffle(sources)
    rows = [
        (7 * i - 50, f"text {i}", source, "en", i) for i, source in enumerate(sources)
    ]
    return rows + [(*row, "odd", None, None) for row in make_edge_case_rows()]


def recursive_order(depth, index, levels, arity):
    if levels == 1:
        return [(depth, index)]
    top_levels = levels // 2
    order = recursive_order(depth, index, top_levels, arity)
    for subtree_index in range(
        index * arity**top_levels, (index + 1) * arity**top_levels
    ):
        order += recursive_order(
            depth + top_levels, subtree_index, levels - top_levels, arity
        )
    return order


@pytest.mark.parametrize(
    ("levels", "arity"), [(1, 2), (2, 16), (4, 16), (5, 3), (9, 2)]
)
def test_addresses_follow_van_emde_boas_layout(levels, arity):
    order = recursive_order(0, 0, levels, arity)
    assert [address(*node, levels, arity) for node in order] == list(
        range(tree_size(levels, arity))
    )


def test_paths_touch_fewer_pages_than_level_order_across_page_sizes():
    levels, leaves = 16, np.arange(0, 2**15, 37)
    paths = [leaves >> (levels - 1 - depth) for depth in range(levels)]
    recursive_layout = np.array(
        [address(depth, index, levels, 2) for depth, index in enumerate(paths)]
    )
    level_order_layout = np.array(
        [tree_size(depth, 2) + index for depth, index in enumerate(paths)]
    )
    for page_size in (16, 64, 512):
        page_crossings = [
            np.count_nonzero(np.diff(layout // page_size, axis=0))
            for layout in (recursive_layout, level_order_layout)
        ]
        assert page_crossings[0] < 0.5 * page_crossings[1]


@pytest.mark.parametrize(
    ("width", "height"), [(1, 0), (2, 1), (16, 1), (17, 2), (257, 3), (4096, 3)]
)
def test_block_proofs_survive_serialization_round_trip(width, height):
    leaves = [digest(str(i)) for i in range(width)]
    block = Block.build([bytes.fromhex(leaf) for leaf in leaves], height, 16)
    restored, (root, proofs) = Block(
        block.nodes.tobytes(), width, height, 16
    ), reference_tree(leaves, 16)
    assert restored.root.hex() == root and len(restored.nodes) <= 1.07 * width + 17
    assert [restored.siblings(leaf) for leaf in range(width)] == [
        [tuple(step.values()) for step in proof] for proof in proofs
    ]


@pytest.mark.parametrize(
    "scheme",
    [
        MerkleConfig(),
        MerkleConfig(block_height=1),
        MerkleConfig(arity=3, block_height=2),
    ],
)
def test_roots_and_proofs_match_reference_across_block_sizes(
    spark, destination, scheme
):
    rows = make_synthetic_rows()
    docs = corpus(spark, rows, EXTRA_COLUMNS_DDL, clashing=True).withColumns(
        dict.fromkeys(["tree", "key", "row"], lit("own"))
    )
    root, entries = reference_manifest(rows, scheme.arity)
    assert build_manifest(docs, destination, scheme).root == root

    manifest = Manifest(spark, destination)
    results = records(manifest.verify(docs))
    assert {row["leaf"]: (row["subroot"], row["proof"]) for row in results} == entries
    assert {(row["root"], row["folded_root"], row["verified"]) for row in results} == {
        (root, root, True)
    }
    assert (len(results), sum(row["copies"] for row in results)) == (
        len(set(rows)),
        len(rows),
    )
    assert dict(collect_rows(manifest.subroots())) == {
        row[2]: entries[reference_leaf_hash(*row)][0] for row in rows
    }


def test_modified_row_fails_verification_and_changes_only_its_subroot(spark):
    rows = [(doc_id, "Text", "ab"[doc_id % 2], "en", 4) for doc_id in range(40)] + [
        (None, "x", "a", "en", 1)
    ]
    manifest = build_manifest(corpus(spark, rows, EXTRA_COLUMNS_DDL))
    modified_rows = [
        (0, "text", "a", "en", 4),
        (2, "Text", "b", "en", 4),
        (4, "Text", "a", None, 4),
        rows[6],
    ]
    modified_rows += [(99, "Text", "b", "en", 4), (None, "y", "a", "en", 1)]
    result = manifest.verify(
        corpus(spark, modified_rows, EXTRA_COLUMNS_DDL)
    ).withColumn("has_proof", isnotnull("folded_root"))
    assert collect_rows(result, "doc_id", "has_proof", "verified") == [
        (None, False, False),
        (0, True, False),
        (2, True, False),
        (4, True, False),
        (6, True, True),
        (99, False, False),
    ]
    new_manifest = build_manifest(
        corpus(spark, [modified_rows[0], *rows[1:]], EXTRA_COLUMNS_DDL)
    )
    assert new_manifest.root != manifest.root and collect_rows(
        new_manifest.subroots().subtract(manifest.subroots()), "source"
    ) == [("a",)]


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark):
    row = (1, "", None, None, 0)
    single_row_df = corpus(spark, [row], EXTRA_COLUMNS_DDL)
    empty_df = corpus(spark, [], EXTRA_COLUMNS_DDL)
    [result] = records(build_manifest(single_row_df).verify(single_row_df))
    assert {result[name] for name in ("leaf", "subroot", "root", "folded_root")} == {
        reference_leaf_hash(*row)
    }
    empty_manifest = build_manifest(empty_df)
    assert (empty_manifest.root, records(empty_manifest.verify(empty_df))) == (None, [])
    assert collect_rows(empty_manifest.verify(single_row_df), "root", "verified") == [
        (None, False)
    ]


def reference_diff(before, after):
    added, removed = (
        Counter(row[0] for row in (Counter(left) - Counter(right)).elements())
        for left, right in ((after, before), (before, after))
    )
    change_types = {
        (True, False): "added",
        (False, True): "removed",
        (True, True): "changed",
    }
    return {
        (key, added[key], removed[key], change_types[key in added, key in removed])
        for key in added | removed
    }


def test_manifest_diff_matches_full_row_comparison(spark):
    before = make_synthetic_rows()
    config = MerkleConfig(arity=3, block_height=3)
    # Delete, edit, duplicate and insert rows (one with a null key), and move one to another source.
    after = [row for i, row in enumerate(before) if i % 300 > 2]
    after += [
        (before[1][0], "edited", *before[1][2:]),
        (*before[2][:2], "moved", *before[2][3:]),
        before[5],
        before[5],
    ]
    after += [(10**6, None, None, None, None), (None, "no key", "hot", "en", 1)]
    old, new, empty = (
        build_manifest(corpus(spark, rows, EXTRA_COLUMNS_DDL), scheme=config)
        for rows in (before, after, [])
    )
    changes = collect_rows(
        new.changes_since(old), "doc_id", "rows_added", "rows_removed", "change"
    )
    assert (
        set(changes) == reference_diff(before, after)
        and len({row[-1] for row in changes}) == 3
    )
    assert set(collect_rows(empty.changes_since(old))) == reference_diff(before, [])
    assert collect_rows(old.changes_since(old)) == []
    with pytest.raises(ValueError, match="different schemes"):
        build_manifest(corpus(spark, [], EXTRA_COLUMNS_DDL)).changes_since(old)


def test_incremental_update_matches_full_rebuild(spark, destination):
    before = make_synthetic_rows()
    config = MerkleConfig(arity=8)
    # Upserts cover an edit, a move to a new source, a duplicate insert and a null key. Deletes empty one source.
    upserts = [
        (before[1][0], "edited", *before[1][2:]),
        (*before[2][:2], "moved", *before[2][3:]),
    ]
    upserts += [(10**6, None, None, None, None)] * 2 + [
        (None, "no key", "hot", "en", 1)
    ]
    deletes = [row for row in before if row[2] == "z"] * 2 + [
        before[1],
        (-7777, "unknown", None, None, None),
    ]
    affected_ids = {row[0] for row in upserts + deletes}
    after = [row for row in before if row[0] not in affected_ids] + upserts

    old = build_manifest(corpus(spark, before, EXTRA_COLUMNS_DDL), scheme=config)
    conflicting_columns = dict.fromkeys(["key", "row"], lit(0))
    new = old.updated(
        *(
            corpus(spark, rows, EXTRA_COLUMNS_DDL).withColumns(conflicting_columns)
            for rows in (upserts, deletes)
        ),
        destination,
    )
    assert (
        new.root
        == Manifest(spark, destination).root
        == reference_manifest(after, config.arity)[0]
    )
    assert set(collect_rows(new.changes_since(old))) == reference_diff(before, after)
    assert old.updated(corpus(spark, [], EXTRA_COLUMNS_DDL)).root == old.root
