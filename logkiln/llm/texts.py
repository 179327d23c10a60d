"""Vectorised word and line splitting and hashing for batches of texts, based on arrays of byte offsets."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 512 << 10

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MULTIPLIER, _SECOND_MULTIPLIER = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table that flags the bytes matching a regex character class."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def rolling_hashes(
    hashes: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return a polynomial hash of each ``[start, end)`` range of ``hashes``, in constant time per range."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), GOLDEN)), out=prefix_sums[1:])
    inverse_powers = np.cumprod(np.full(len(prefix_sums), _GOLDEN_INVERSE))
    return mix64((prefix_sums[end] - prefix_sums[start]) * inverse_powers[start])


def to_list_array(
    offsets: np.ndarray,
    values: np.ndarray | pa.Array | dict[str, np.ndarray | pa.Array],
) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``. A dict of arrays gives lists of structs."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at ``offsets``, without copying the values."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary_array(
    column: pa.Array, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a binary array. Inverse of ``to_binary_array``."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(
        column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
    )
    content = memoryview(column.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    return (offsets - offsets[0]) // np.dtype(dtype).itemsize, np.frombuffer(
        content, dtype
    )


def iter_batch_slices(
    column: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``batch_bytes`` bytes to keep intermediate arrays small. Texts are never split."""
    row_overhead = 64
    row_offsets = counts_to_offsets(
        pc.binary_length(column).fill_null(0).to_numpy() + row_overhead
    )[:-1]
    starts = np.flatnonzero(np.diff(row_offsets // batch_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(column)])
    )


def release_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators.

    Workers are reused, and neither allocator can use memory retained by the other.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class Texts:
    """A batch of texts in one contiguous UTF-8 buffer. Each is newline-terminated, so no word or line spans two texts."""

    def __init__(self, column: pa.Array):
        self.column = column
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        terminated = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        self.offsets, content = from_binary_array(terminated, np.uint8)
        self.content = content.tobytes()

    def __len__(self) -> int:
        return len(self.column)

    def __getitem__(self, row: int) -> str:
        return self.content[self.offsets[row] : self.offsets[row + 1] - 1].decode(
            errors="replace"
        )

    @property
    def bytes(self) -> np.ndarray:
        return np.frombuffer(self.content, np.uint8)

    def lower(self) -> Texts:
        """Return a copy with ASCII letters lowercased, which preserves byte offsets."""
        return Texts(pc.ascii_lower(self.column))

    def marks(self, byte_class: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``byte_class``, a table from ``build_byte_class_table``."""
        return np.frombuffer(self.content.translate(byte_class), bool)

    def count(self, byte_class: bytes) -> np.ndarray:
        """Count each text's bytes in ``byte_class``, which must exclude the newline."""
        return np.add.reduceat(
            self.marks(byte_class), self.offsets[:-1], dtype=np.int64
        )

    def words(self, byte_class: bytes = NOT_SPACE) -> ByteSpans:
        """Return the maximal runs of bytes in ``byte_class``, which must exclude the newline."""
        boundaries = np.flatnonzero(np.diff(self.marks(byte_class), prepend=False))
        return ByteSpans(self, boundaries[0::2].copy(), boundaries[1::2].copy())

    def lines(self) -> ByteSpans:
        """Return the non-blank lines, without their trailing newlines."""
        end = np.flatnonzero(self.bytes == ord("\n"))
        start = np.concatenate([[0], end[:-1] + 1])
        is_non_blank = np.logical_or.reduceat(self.marks(NOT_SPACE), start)
        return ByteSpans(self, start[is_non_blank], end[is_non_blank])


@dataclass
class ByteSpans:
    """Byte ranges within a ``Texts``, sorted by ``start``."""

    texts: Texts
    start: np.ndarray
    end: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def __getitem__(self, index: np.ndarray) -> ByteSpans:
        return ByteSpans(self.texts, self.start[index], self.end[index])

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first span, followed by the total number of spans."""
        return np.searchsorted(self.start, self.texts.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """The row index of the text that contains each span."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` spans that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the spans at ``indices``, or of all spans by default. Spans must not overlap."""
        boundaries = np.append(
            np.column_stack([self.start, self.end]), len(self.texts.content)
        )
        return to_binary_array(boundaries, self.texts.bytes).take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes, read in 8-byte chunks."""
        content = self.texts.content
        uint64_view = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=1)
        lengths = self.end - self.start
        sums = (
            mix64(uint64_view[self.start] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN
        )
        if len(long_spans := np.flatnonzero(lengths > 8)):
            extra_chunks = (lengths[long_spans] - 1) >> 3
            chunk_indices = concat_ranges(1, extra_chunks)
            chunk_starts = (
                np.repeat(self.start[long_spans], extra_chunks) + 8 * chunk_indices
            )
            chunks = (
                uint64_view[chunk_starts]
                & _LOW_BYTE_MASKS[
                    np.minimum(
                        np.repeat(self.end[long_spans], extra_chunks) - chunk_starts, 8
                    )
                ]
            )
            sums[long_spans] += np.add.reduceat(
                mix64(chunks + chunk_indices.view(np.uint64) * GOLDEN),
                counts_to_offsets(extra_chunks)[:-1],
            )
        return mix64(sums)

    def listed(self, **fields: np.ndarray) -> pa.Array:
        """Return each text's spans as a list of structs with text-relative ``start`` and ``end``, plus any ``fields``."""
        text_offsets = self.texts.offsets[self.owner]
        return to_list_array(
            self.bounds,
            {
                "start": self.start - text_offsets,
                "end": self.end - text_offsets,
                **fields,
            },
        )
