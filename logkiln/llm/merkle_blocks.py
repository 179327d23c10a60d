"""An aligned subtree of a Merkle tree, stored in van Emde Boas order.

The tree is split at half its height. The top subtree is stored first, followed by each bottom subtree, all laid out
recursively. The layout is cache-oblivious: a path and its siblings span few cache lines or pages, whatever their
size. A node's address can be computed from its depth and index alone.
"""

from __future__ import annotations

import hashlib

import numpy as np

DIGEST_BYTES = 32
_DIGEST_HEX_LENGTH = 2 * DIGEST_BYTES


def tree_size(levels: int, arity: int) -> int:
    return (arity**levels - 1) // (arity - 1)


def address(
    depth: int, index: np.ndarray | int, levels: int, arity: int
) -> np.ndarray | int:
    """Return the array offsets of the nodes at ``depth`` and ``index`` in a full tree with ``levels`` levels."""
    if not depth:
        return index
    top_levels = levels // 2
    if depth < top_levels:
        return address(depth, index, top_levels, arity)
    subtree_index, local_index = divmod(index, arity ** (depth - top_levels))
    subtree_offset = tree_size(top_levels, arity) + subtree_index * tree_size(
        levels - top_levels, arity
    )
    return subtree_offset + address(
        depth - top_levels, local_index, levels - top_levels, arity
    )


class Block:
    """The ``nodes`` of a subtree with ``width`` leaves and a root ``height`` levels above them.

    Each parent is the SHA-256 of the concatenated hex digests of a *run* of ``arity`` sibling nodes. The last run in a
    level may be shorter, down to a single node. The array ends at the last leaf.
    """

    def __init__(self, nodes: bytes | bytearray, width: int, height: int, arity: int):
        self.nodes = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST_BYTES)
        self._width = width
        self._height = height
        self._arity = arity
        self._runs: dict[tuple[int, int], str] = {}

    @classmethod
    def build(cls, leaves: list[bytes], height: int, arity: int) -> Block:
        size = address(height, len(leaves) - 1, height + 1, arity) + 1
        block = cls(bytearray(size * DIGEST_BYTES), len(leaves), height, arity)
        digests = leaves
        for level in range(height + 1):
            if level:
                runs = (
                    block._run(level - 1, run_index)
                    for run_index in range(block._width_at(level))
                )
                digests = [hashlib.sha256(run.encode()).digest() for run in runs]
            packed = np.frombuffer(b"".join(digests), np.uint8).reshape(
                -1, DIGEST_BYTES
            )
            block.nodes[block._addresses(level, 0, len(digests))] = packed
        return block

    @property
    def root(self) -> bytes:
        return self.nodes[0].tobytes()

    def siblings(self, leaf_index: int) -> list[tuple[str, str]]:
        """Return the hex digests of the left and right siblings at each level, from the leaf up to the root."""
        proof = []
        for level in range(self._height):
            run_index, offset = divmod(leaf_index // self._arity**level, self._arity)
            run = self._run(level, run_index)
            proof.append(
                (
                    run[: offset * _DIGEST_HEX_LENGTH],
                    run[(offset + 1) * _DIGEST_HEX_LENGTH :],
                )
            )
        return proof

    def _run(self, level: int, run_index: int) -> str:
        if (level, run_index) not in self._runs:
            start = run_index * self._arity
            end = min((run_index + 1) * self._arity, self._width_at(level))
            self._runs[level, run_index] = (
                self.nodes[self._addresses(level, start, end)].tobytes().hex()
            )
        return self._runs[level, run_index]

    def _width_at(self, level: int) -> int:
        return -(-self._width // self._arity**level)

    def _addresses(self, level: int, start: int, end: int) -> np.ndarray:
        return address(
            self._height - level, np.arange(start, end), self._height + 1, self._arity
        )
