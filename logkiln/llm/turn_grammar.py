"""The role grammar of a well-formed conversation, and minimum-cost edits that make a turn sequence conform to it.

A conversation is empty, or has an optional system turn followed by one or more user/assistant turn pairs.

Edits depend only on the *shape*, a string with one symbol per turn: the role's initial (``s``, ``u`` or ``a``, or ``o``
for any other role), in upper case if the turn is truncated; or ``-`` for an invalid turn that must be deleted.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple, dataclass
from functools import cache, lru_cache
from itertools import chain
from typing import NamedTuple

from logkiln.llm.edit_trails import Transition, TransitionTable, find_min_cost_paths

DELETE, INSERT, KEEP, REROLE = b"DIKR"
INVALID_SYMBOL = "-"

# Each state identifies the role of the most recent turn; END is the terminal state after the last turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
END = 4

_TRANSITIONS = {
    START: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
_TURNS_TO_END = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a ``truncated`` turn. Keeping a turn is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if self.insert <= 0 or min(astuple(self)) < 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class RepairedTurn(NamedTuple):
    """An output turn, with its original ``index`` (None if inserted) and its new ``role`` (None if unchanged)."""

    edit: str
    index: int | None
    role: str | None


class Repair(NamedTuple):
    cost: int
    audit: str
    turns: list[RepairedTurn]


def _expected_transition(state: int) -> tuple[str, int]:
    """Return the only role an edit can assign in this state, and the resulting state."""
    return ("assistant", ASSISTANT) if state == USER else ("user", USER)


@cache
def _build_turn_step(symbol: str, costs: EditCosts) -> TransitionTable:
    """Build the transition table for one turn.

    Two inserts before a turn are never optimal, and an insert before a delete loses the tie-break to the reverse order,
    so both are omitted.
    """
    transitions = {
        state: [Transition([DELETE], costs.delete, state)] for state in STATES
    }
    if symbol == INVALID_SYMBOL:
        return transitions
    for state in STATES:
        for edits, cost, prev_state in ([], 0, state), (
            [INSERT],
            costs.insert,
            _expected_transition(state)[1],
        ):
            cost += costs.truncated * symbol.isupper()
            transitions[state].append(
                Transition(
                    [*edits, REROLE],
                    cost + costs.rerole,
                    _expected_transition(prev_state)[1],
                )
            )
            if symbol.lower() in _TRANSITIONS[prev_state]:
                transitions[state].append(
                    Transition(
                        [*edits, KEEP], cost, _TRANSITIONS[prev_state][symbol.lower()]
                    )
                )
    return transitions


def _build_final_step(costs: EditCosts) -> TransitionTable:
    return {
        state: [Transition([INSERT] * count, costs.insert * count, END)]
        for state, count in _TURNS_TO_END.items()
    }


@lru_cache(maxsize=1024)
def repair(shape: str, costs: EditCosts, first: int = START, last: int = END) -> Repair:
    """Return the minimum-cost edits from state ``first`` to ``last``, breaking ties lexicographically by edit code."""
    steps = [_build_turn_step(symbol, costs) for symbol in shape] + [
        _build_final_step(costs)
    ] * (last == END)
    cost, path = find_min_cost_paths(first, steps)[last]
    edits = path.edits()
    turns = []
    index = 0
    state = first
    for edit in edits:
        if edit == KEEP:
            state = _TRANSITIONS[state][shape[index].lower()]
            turns.append(RepairedTurn(chr(edit), index, None))
        elif edit != DELETE:
            role, state = _expected_transition(state)
            turns.append(
                RepairedTurn(chr(edit), None if edit == INSERT else index, role)
            )
        index += edit != INSERT
    return Repair(cost, bytes(edits).decode(), turns)


class SegmentPath(NamedTuple):
    """The optimal path through a conversation segment between two states, ranked among the paths from ``first``."""

    first: int
    last: int
    cost: int
    rank: int


def crossings(shape: str, costs: EditCosts) -> list[SegmentPath]:
    """Summarize a segment by its optimal path for each reachable state pair, which is all that ``route`` needs."""
    steps = [_build_turn_step(symbol, costs) for symbol in shape]
    segment_paths = []
    for first in STATES:
        sorted_paths = sorted(
            (path, last, cost)
            for last, (cost, path) in find_min_cost_paths(first, steps).items()
        )
        segment_paths += [
            SegmentPath(first, last, cost, rank)
            for rank, (_, last, cost) in enumerate(sorted_paths)
        ]
    return segment_paths


def route(segments: Iterable[Iterable[SegmentPath]], costs: EditCosts) -> list[int]:
    """Return the states before, between and after a conversation's segments in its globally optimal repair.

    Each segment path is encoded as a single edit that sorts by rank, which preserves the order of its underlying edits.
    """

    def build_segment_step(segment: Iterable[SegmentPath]) -> TransitionTable:
        transitions: dict[int, list[Transition]] = {state: [] for state in STATES}
        for first, last, cost, rank in segment:
            transitions[first].append(
                Transition([rank * len(STATES) + last], cost, last)
            )
        return transitions

    final_step = {
        state: [t._replace(edits=[]) for t in transitions]
        for state, transitions in _build_final_step(costs).items()
    }
    _, path = find_min_cost_paths(
        START, chain(map(build_segment_step, segments), [final_step])
    )[END]
    return [START, *(edit % len(STATES) for edit in path.edits()[:-1]), END]
