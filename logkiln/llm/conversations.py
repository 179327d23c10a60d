"""Repair the turn structure of conversations and record an audit trail of the edits.

Each conversation's turns are collected into one row, and only their symbol sequence (see ``turn_grammar``) is sent to
Python. Very long conversations are split into chunks. Each chunk computes its best edits between every pair of
states, then a lightweight pass picks the boundary states, so the result matches repairing the conversation unsplit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    isnull,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_subtract,
    upper,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from logkiln.functions.columns import once
from logkiln.llm import turn_grammar
from logkiln.llm.turn_grammar import END, START, INVALID_SYMBOL, EditCosts, SegmentPath
from logkiln.operators.grouping import lookup
from logkiln.operators.ordered import with_row_number
from logkiln.scratch import materialize, materialize_with_count
from logkiln.workers import map_partition_rows, distribute_package

TURNS_PER_CHUNK = 1024

BLANK, DUPLICATE, TRUNCATED = FAULTS = ["blank", "duplicate", "truncated"]
COUNT_COLUMNS = ["gaps", *FAULTS, "illegal", "cost"]

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
LEGAL_PAIRS = ["su", "ua", "au"]

_REPAIR_SCHEMA = "struct<cost bigint, audit string, turns array<struct<edit string, index int, role string>>>"
_CROSSINGS_SCHEMA = "array<struct<first int, last int, cost bigint, rank int>>"
_CHUNK_KEYS = ["conversation", "piece"]


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    piece_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Repair each conversation (``conv_id``, ``turn``, ``role``, ``text``) so that it conforms to ``turn_grammar``.

    A turn's fault is the first that applies: ``blank`` (only whitespace), ``duplicate`` (same role and text as an
    earlier turn) or ``truncated`` (no sentence-ending punctuation). A repair can keep a turn, relabel it as user or
    assistant, delete it, or insert an empty turn. Blank and duplicate turns are always deleted. The minimum-cost repair
    is chosen, with ties broken by the lexicographically smallest ``audit`` (the first letter of each edit, in order).
    Roles are identified by their first letter.

    Returns one row per chunk of up to ``piece_turns`` turns, numbered by ``piece``. Most conversations fit in a single
    chunk, flagged by ``is_whole``. Each row has the repaired ``turns`` (``edit``, original ``turn``, ``role``,
    ``text``), the ``audit``, its ``cost``, and counts of each fault, of missing turn numbers (``gaps``) and of invalid
    adjacent role pairs (``illegal``).

    Turns are sorted by number with nulls first, then by role and text; a repeated row counts as a duplicate. Null text
    is blank, a null role is unknown, and all rows with a null ``conv_id`` form one conversation. Text length is not
    limited. ``gaps`` is null on bigint overflow. Empty input gives empty output, and other columns are ignored.
    """
    distribute_package(turns_df.sparkSession)
    # Wrap the id in a struct to make the join key null-safe.
    turns_df = turns_df.selectExpr(
        "struct(conv_id) as conversation",
        "bigint(turn)",
        "string(role)",
        "string(text)",
    )
    long_sizes_df = (
        turns_df.groupBy("conversation.conv_id")
        .count()
        .where(col("count") > piece_turns)
    )
    long_ids_df, long_count = materialize_with_count(
        long_sizes_df.select(struct("conv_id").alias("conversation"))
    )

    short_df = (
        lookup(turns_df, long_ids_df, ["conversation"], "left_anti", long_count)
        if long_count
        else turns_df
    )
    short_df = _collect_turns(
        short_df.withColumn("was_seen", lit(False)), ["conversation"]
    ).withColumn("piece", expr("0L"))
    single_chunk_cols = {
        "first": lit(START),
        "last": lit(END),
        "before": F.slice("turns", 1, 0),
        "is_whole": lit(True),
    }
    repaired_df = _repair_chunks(short_df.withColumns(single_chunk_cols), costs)
    if long_count:
        pieces = _split_into_chunks(
            lookup(turns_df, long_ids_df, ["conversation"], "left_semi", long_count),
            costs,
            piece_turns,
        )
        repaired_df = repaired_df.union(
            _repair_chunks(pieces.withColumn("is_whole", lit(False)), costs)
        )
    return repaired_df


def _collect_turns(turns_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Aggregate to one row per chunk, with its sorted ``turns`` and their ``faults``."""

    def detect_fault(turn: Column, index: Column) -> Column:
        text = rtrim(turn["said"]["text"], lit(WHITE_SPACE))
        return (
            when(zeroifnull(octet_length(text)) == 0, BLANK)
            .when(
                turn["was_seen"] | (array_position("said", turn["said"]) <= index),
                DUPLICATE,
            )
            .when(~right(text, lit(1)).isin(*SENTENCE_ENDS), TRUNCATED)
        )

    turn = struct("turn", struct("role", "text").alias("said"), "was_seen")
    # Repartition first: map-side aggregation with collect_list would not reduce the shuffle size.
    pieces = (
        turns_df.repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )
    pieces = pieces.withColumn("said", once("turns.said"))
    return pieces.select(
        *group_keys, "turns", once(transform("turns", detect_fault)).alias("faults")
    )


def _role_code(turn: Column) -> Column:
    initial = left(turn["said"]["role"], lit(1))
    return when(initial.isin(*"sua"), initial).otherwise("o")


def _apply_grammar_udf(func, result_schema: str, *extra_cols: str) -> Column:
    """Apply a ``turn_grammar`` function to each chunk's symbol sequence and ``extra_cols`` as an Arrow UDF."""

    def to_symbol(turn: Column, fault: Column) -> Column:
        role_code = _role_code(turn)
        return (
            when(fault.isNull(), role_code)
            .when(fault == TRUNCATED, upper(role_code))
            .otherwise(INVALID_SYMBOL)
        )

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        )

    result_type = DataType.fromDDL(result_schema)
    arrow_type = to_arrow_type(result_type)
    symbols = array_join(zip_with("turns", "faults", to_symbol), "")
    return once(arrow_udf(process_batch, result_type)(symbols, *extra_cols))


def _split_into_chunks(
    turns_df: DataFrame, costs: EditCosts, piece_turns: int
) -> DataFrame:
    """Split long conversations into chunks with their ``first`` and ``last`` state and preceding turn (``before``)."""
    # A unique row id breaks ties, so even many identical rows can be spread across partitions.
    turns_df = turns_df.withColumn("row", monotonically_increasing_id())
    turns_df = materialize(
        with_row_number(
            turns_df, ["conversation"], ["turn", "role", "text", "row"], "place"
        )
    )
    turns_df = turns_df.withColumn(
        "content", struct("conversation", "role", sha2("text", 256).alias("digest"))
    )
    turns_df = lookup(
        turns_df,
        turns_df.groupBy("content").agg(F.min("place").alias("first_place")),
        ["content"],
    )
    chunk_cols = {
        "piece": expr(f"(place - 1) div {piece_turns}"),
        "was_seen": expr("place > first_place"),
    }
    pieces = materialize(_collect_turns(turns_df.withColumns(chunk_cols), _CHUNK_KEYS))

    segment_paths = _apply_grammar_udf(
        partial(turn_grammar.crossings, costs=costs), _CROSSINGS_SCHEMA
    )
    paths_df = pieces.select(
        *_CHUNK_KEYS, segment_paths.alias("crossings")
    ).repartition("conversation")
    schema = f"conversation {turns_df.schema['conversation'].dataType.simpleString()}, piece bigint, first int, last int"
    states_df = map_partition_rows(
        paths_df.sortWithinPartitions(*_CHUNK_KEYS),
        partial(_resolve_chunk_states, costs=costs),
        schema,
    )
    prev_turn_df = pieces.select(
        "conversation",
        (col("piece") + 1).alias("piece"),
        F.slice("turns", -1, 1).alias("before"),
    )
    pieces = pieces.join(states_df, _CHUNK_KEYS).join(prev_turn_df, _CHUNK_KEYS, "left")
    return pieces.withColumn("before", coalesce("before", array()))


def _resolve_chunk_states(pieces: Iterable[dict], costs: EditCosts) -> Iterator[dict]:
    for conversation, chunks in groupby(pieces, itemgetter("conversation")):
        states = turn_grammar.route(
            ([SegmentPath(**path) for path in chunk["crossings"]] for chunk in chunks),
            costs,
        )
        for chunk_index, (first, last) in enumerate(pairwise(states)):
            yield {
                "conversation": conversation,
                "piece": chunk_index,
                "first": first,
                "last": last,
            }


def _repair_chunks(pieces: DataFrame, costs: EditCosts) -> DataFrame:
    def sum_over_adjacent_turns(metric) -> Column:
        turns = concat("before", "turns")
        values = zip_with(
            F.slice(turns, 1, size(turns) - 1), F.slice(turns, 2, size(turns)), metric
        )
        return aggregate(values, lit(0).cast("bigint"), lambda acc, x: try_add(acc, x))

    def gap_size(prev: Column, curr: Column) -> Column:
        return when(
            prev["turn"] < curr["turn"], try_subtract(curr["turn"] - 1, prev["turn"])
        ).otherwise(0)

    def is_illegal_pair(prev: Column, curr: Column) -> Column:
        return (~concat(_role_code(prev), _role_code(curr)).isin(LEGAL_PAIRS)).cast(
            "int"
        )

    def apply_edit(edit: Column) -> Column:
        original = get("turns", edit["index"])
        role = coalesce(edit["role"], original["said"]["role"])
        text = coalesce(original["said"]["text"], lit(""))
        return struct(
            edit["edit"].alias("edit"),
            original["turn"].alias("turn"),
            role.alias("role"),
            text.alias("text"),
        )

    def count_fault(fault: str) -> Column:
        return (
            size(F.filter("faults", lambda x: x == fault)).cast("bigint").alias(fault)
        )

    repair = _apply_grammar_udf(
        lambda symbols, *states: turn_grammar.repair(symbols, costs, *states),
        _REPAIR_SCHEMA,
        "first",
        "last",
    )
    return pieces.withColumn("repair", repair).select(
        "conversation.conv_id",
        "piece",
        "is_whole",
        sum_over_adjacent_turns(gap_size).alias("gaps"),
        *map(count_fault, FAULTS),
        sum_over_adjacent_turns(is_illegal_pair).alias("illegal"),
        "repair.cost",
        "repair.audit",
        transform("repair.turns", apply_edit).alias("turns"),
    )


def explode_repaired_turns(pieces: DataFrame) -> DataFrame:
    """Explode the output of ``repair_conversations`` to one row per turn. ``piece`` and ``place`` give the order."""
    exploded_df = pieces.select(
        "conv_id", "piece", posexplode("turns").alias("place", "repaired")
    )
    return exploded_df.select("conv_id", "piece", "place", "repaired.*")


def build_repair_report(
    pieces: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Summarize the output of ``repair_conversations`` as one row per conversation.

    Each row has the ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256``, the digest of the repaired turns as
    newline-separated ``role:text`` lines. Hashing is sequential, so all chunks of a long conversation stream through a
    single task. A ``conv_id`` in ``expected_df`` with no turns gets zero counts, an empty audit and the digest of the
    empty string.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    digest = sha2(array_join(lines, "\n"), 256).alias("repaired_sha256")
    whole_df = pieces.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    chunked_df = pieces.where("not is_whole")
    chunked_df = chunked_df.select(
        "conv_id",
        "piece",
        *COUNT_COLUMNS,
        "audit",
        lines.cast("array<binary>").alias("lines"),
    )
    chunked_df = chunked_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "piece"
    )
    report_df = whole_df.union(
        map_partition_rows(
            chunked_df, _merge_chunk_reports, whole_df.schema.simpleString()
        )
    )
    if expected_df is None:
        return report_df
    expected_ids_df = expected_df.selectExpr("conv_id as expected_id").distinct()
    report_df = report_df.join(expected_ids_df, expr("conv_id <=> expected_id"), "full")
    defaults = dict.fromkeys(COUNT_COLUMNS, lit(0)) | {
        "audit": lit(""),
        "repaired_sha256": sha2(lit(""), 256),
    }
    filled_cols = [
        when(isnull("audit"), value).otherwise(col(name)).alias(name)
        for name, value in defaults.items()
    ]
    return report_df.select(
        coalesce("conv_id", "expected_id").alias("conv_id"), *filled_cols
    )


def _merge_chunk_reports(pieces: Iterable[dict]) -> Iterator[dict]:
    for conv_id, chunks in groupby(pieces, itemgetter("conv_id")):
        counts, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for chunk in chunks:
            counts = {
                name: total + (2**63 if chunk[name] is None else chunk[name])
                for name, total in counts.items()
            }
            audits.append(chunk["audit"])
            for line in chunk["lines"]:
                digest.update(separator + line)
                separator = b"\n"
        counts = {name: total for name, total in counts.items() if total < 2**63}
        yield {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
