"""Tests for conversation repair, checked against a brute-force search over all edits. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from logkiln.llm import edit_trails, turn_grammar
from logkiln.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from logkiln.llm.edit_trails import EditPath
from logkiln.llm.turn_grammar import EditCosts
from tests.llm.support import CONFLICTING_COLUMN_NAMES, records
from tests.support import collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_repair(turns, faults, costs=EditCosts()):
    """Return the cost, audit string and turns of the optimal repair, using uniform-cost search over all edits."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, result = heapq.heappop(heap)
        initials = "".join((role or "?")[0] for role, _ in result)
        if not re.fullmatch("s?(ua)*u?", initials) or (position, initials) in visited:
            continue
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, result
        visited.add((position, initials))
        candidates = [
            ("I", costs.insert, [(role, "")]) for role in ("user", "assistant")
        ]
        if position < len(turns):
            candidates.append(("D", costs.delete, []))
        if position < len(turns) and faults[position] in (None, "truncated"):
            (original_role, text), penalty = turns[position], costs.truncated * bool(
                faults[position]
            )
            candidates.append(("K", penalty, [(original_role or "?", text)]))
            candidates += [
                ("R", costs.rerole + penalty, [(role, text)])
                for role in ("user", "assistant")
            ]
        for edit, edit_cost, new_turns in candidates:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit,
                    position + (edit != "I"),
                    (*result, *new_turns),
                ),
            )


def reference_report(conv_id, rows):
    """Compute the expected report row for one conversation from its (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    faults = []
    for index, (role, text) in enumerate(turns):
        last_char = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in turns[:index],
            "truncated": last_char not in ".!?",
        }
        faults.append(next((fault for fault in checks if checks[fault]), None))
    cost, audit, result = brute_force_repair(turns, faults)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev + curr not in ("su", "ua", "au")
        for prev, curr in pairwise((r or "?")[0] for r, _ in turns)
    )
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in result).encode()
    ).hexdigest()
    return (
        conv_id,
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        cost,
        audit,
        digest,
    )


def reference_reports(rows):
    conv_ids = sorted(
        {row[0] for row in rows}, key=lambda conv_id: (conv_id is not None, conv_id)
    )
    return [
        reference_report(conv_id, [row[1:] for row in rows if row[0] == conv_id])
        for conv_id in conv_ids
    ]


def brute_force_repair_shape(shape, costs=EditCosts()):
    faults = [
        "blank" if symbol == "-" else "truncated" if symbol.isupper() else None
        for symbol in shape
    ]
    return brute_force_repair(
        [(symbol.lower(), "text") for symbol in shape], faults, costs
    )[:2]


def make_random_rows(seed, num_conversations, max_turns):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = [
        "Yes.",
        "Why?\n",
        "So!",
        "and then",
        "é😀",
        "",
        " \t",
        None,
        *(f"Point {n}." for n in range(12)),
    ]
    return [
        (
            conv_id,
            rng.choice([None, 2 * turn, turn, turn, turn]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(num_conversations)]
        for turn in range(rng.randint(1, max_turns))
    ]


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(1, 1, 1, 0),
        EditCosts(rerole=0, delete=9, insert=2, truncated=5),
    ],
)
def test_repair_minimizes_cost_and_breaks_ties_by_audit_order(costs):
    for shape in (
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoUA-", repeat=length)
    ):
        assert turn_grammar.repair(shape, costs)[:2] == brute_force_repair_shape(
            shape, costs
        ), shape


@pytest.mark.parametrize("modulus", [1, 3, edit_trails.HASH_MODULUS])
def test_edit_paths_compare_lexicographically_despite_hash_collisions(
    monkeypatch, modulus
):
    monkeypatch.setattr(edit_trails, "HASH_MODULUS", modulus)
    rng, paths = random.Random(modulus), [EditPath()]
    for _ in range(600):
        paths.append(EditPath(rng.choice(paths[-6:]), rng.randrange(2)))
    for left, right in (rng.choices(paths, k=2) for _ in range(3000)):
        assert (left < right) == (left.edits() < right.edits())
    for shape in ("".join(rng.choices("suaoUA-", k=30)) for _ in range(10)):
        assert turn_grammar.repair.__wrapped__(shape, EditCosts())[
            :2
        ] == brute_force_repair_shape(shape)


def test_comparison_visits_few_nodes_when_long_paths_diverge_early():
    class CountingEditPath(EditPath):
        looks = 0

        def __getattribute__(self, name):
            CountingEditPath.looks += 1
            return super().__getattribute__(name)

    root = CountingEditPath()
    left = CountingEditPath(root, 0)
    right = CountingEditPath(root, 1)
    for _ in range(5000):
        left = CountingEditPath(left, 1)
        right = CountingEditPath(right, 0)
    CountingEditPath.looks = 0
    assert left < right and CountingEditPath.looks < 200


@pytest.mark.parametrize("piece_turns", [1024, 3, 1])
def test_report_matches_brute_force_for_any_chunk_size(spark, piece_turns):
    rows = make_random_rows(piece_turns, 150, 14)
    rows += [
        (900, 0, "user", "x" * 300_000 + "."),
        (900, 1, "assistant", "y" * 300_000),
    ] * 2
    conflicting_names = [
        *CONFLICTING_COLUMN_NAMES,
        "conversation",
        "piece",
        "turns",
        "count",
        "first",
        "audit",
        "row",
        "place",
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {name: lit("own") for name in conflicting_names}
    )
    assert collect_rows(
        build_repair_report(repair_conversations(turns_df, piece_turns=piece_turns))
    ) == reference_reports(rows)


def test_repaired_turns_include_edit_operation(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello!"),
        ("user", "Bye."),
    ]
    turns_df = spark.createDataFrame(
        [(7, 10 * index, *message) for index, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    repaired_df = repair_conversations(turns_df)
    # KKDRKI has the same cost but sorts later.
    assert collect_rows(repaired_df, "audit", "cost", "gaps") == [("KKDIKR", 10, 36)]
    assert [row[3:] for row in collect_rows(explode_repaired_turns(repaired_df))] == [
        ("K", 0, "system", "Be brief."),
        ("K", 10, "user", "Hi."),
        ("I", None, "assistant", ""),
        ("K", 30, "user", "Hello!"),
        ("R", 40, "assistant", "Bye."),
    ]


def test_splits_skewed_conversation_into_bounded_chunks(spark):
    turns_df = spark.range(6000).selectExpr(
        "if(id < 5000, 0, id) as conv_id",
        "if(id < 1500, 0, id) as turn",
        "element_at(array('user', 'assistant', 'tool'), int(pmod(hash(id), 3)) + 1) as role",
        "if(id < 1500, 'Again.', concat(id % 3000, if(id % 7 = 0, '', '.'))) as text",
    )
    repaired_df = repair_conversations(turns_df, piece_turns=100)
    assert (
        max(
            len(row["audit"].replace("I", ""))
            for row in records(repaired_df.select("audit"))
        )
        == 100
    )
    assert collect_rows(build_repair_report(repaired_df)) == collect_rows(
        build_repair_report(repair_conversations(turns_df, piece_turns=5000))
    )


@pytest.mark.parametrize("piece_turns", [1, 2])
def test_gap_count_is_null_on_bigint_overflow(spark, piece_turns):
    turns_df = spark.createDataFrame(
        [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")], TURNS_SCHEMA
    )
    report_df = build_repair_report(
        repair_conversations(turns_df, piece_turns=piece_turns), turns_df
    )
    assert collect_rows(report_df, "gaps", "audit") == [(None, "KK")]


def test_empty_input_returns_no_rows_or_zeros_for_expected_conversations(spark):
    repaired_df = repair_conversations(spark.createDataFrame([], TURNS_SCHEMA))
    assert (
        collect_rows(build_repair_report(repaired_df))
        == collect_rows(explode_repaired_turns(repaired_df))
        == []
    )
    assert collect_rows(
        build_repair_report(
            repaired_df, spark.sql("select explode(array(5L, 5L)) conv_id")
        )
    ) == [reference_report(5, [])]


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)
