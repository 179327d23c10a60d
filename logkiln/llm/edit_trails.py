"""Find minimum-cost edit sequences using dynamic programming with shared prefixes.

Ties on cost are broken lexicographically. Copying the sequence into every DP cell would take quadratic time and
memory, so each cell holds a node of a prefix tree instead, and two paths are compared in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

HASH_BASE, HASH_MODULUS = 1_000_003, 2**61 - 1


class EditPath:
    """An immutable sequence of integer edit codes that extends its ``parent`` by one edit.

    ``ancestors[k]`` is this path without its last 2^k edits (binary lifting), and ``hash`` is a rolling hash of the
    whole sequence. Paths that share the same empty root compare lexicographically.
    """

    __slots__ = ("edit", "length", "hash", "ancestors")

    def __init__(self, parent: EditPath | None = None, edit: int = 0):
        self.edit = edit
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if parent is not None:
            self.length = parent.length + 1
            self.hash = (parent.hash * HASH_BASE + edit + 1) % HASH_MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def edits(self) -> list[int]:
        edits, node = [], self
        while node.length:
            edits.append(node.edit)
            node = node.ancestors[0]
        return edits[::-1]

    def prefix(self, length: int) -> EditPath:
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def __lt__(self, other: EditPath) -> bool:
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        # Binary search for the end of the longest common prefix. Different hashes guarantee different prefixes.
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].hash != right.ancestors[level].hash
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        # Equal hashes may be a collision, so walk up to the common ancestor. Without collisions it is one step away.
        is_less = self.length < other.length
        while left is not right:
            if left.edit != right.edit:
                is_less = left.edit < right.edit
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less


class Transition(NamedTuple):
    """A state transition: the edits applied, their cost and the target state."""

    edits: Sequence[int]
    cost: int
    state: int


TransitionTable = Mapping[int, Sequence[Transition]]


def find_min_cost_paths(
    start: int, steps: Iterable[TransitionTable]
) -> dict[int, tuple[int, EditPath]]:
    """Return the minimum cost and its path for each reachable state. Each step maps states to their transitions.

    Ties are broken by the lexicographically smallest path. This also holds for any extension of the path, provided that
    no transition's edits are a prefix of another's from the same state.
    """
    best = {start: (0, EditPath())}
    for transitions in steps:
        next_best: dict[int, tuple[int, EditPath]] = {}
        for state, (cost, path) in best.items():
            for transition in transitions[state]:
                existing = next_best.get(transition.state)
                if existing is None or cost + transition.cost <= existing[0]:
                    candidate = (
                        cost + transition.cost,
                        reduce(EditPath, transition.edits, path),
                    )
                    next_best[transition.state] = (
                        candidate if existing is None else min(existing, candidate)
                    )
        best = next_best
    return best
