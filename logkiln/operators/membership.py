"""Approximate key membership tests that are cheap enough to apply at scan time.

Once the keys are too large to broadcast, a join shuffles every row to keep only a few. A size-bounded Bloom filter
drops nearly all non-matching rows first. Its false positive rate grows with the number of keys, so it never replaces
an exact join.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    split,
    xxhash64,
)

from logkiln.functions.columns import ColumnOrName

# These give a false positive rate of about 0.1% for up to eight million keys.
BITS_PER_KEY, MARKS_PER_KEY = 32, 4
MIN_FILTER_BYTES = 2 << 10
MAX_FILTER_BYTES = 32 << 20


def build_bit_array(word_masks: DataFrame, size: int) -> np.ndarray:
    """Build an array of ``size`` 64-bit words from (word index, bitmask) rows, combining the masks on the executors."""
    merged = (
        word_masks.toDF("word", "bits")
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    words = np.zeros(size, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return words


class KeyBloomFilter:
    """A blocked Bloom filter over the single column of ``keys`` (``count`` rows). Each key sets bits in one word."""

    def __init__(self, keys: DataFrame, count: int, max_bytes: int):
        self._spark = keys.sparkSession
        self._count = count
        self._words = None
        if not 0 < count < 8 * max_bytes:
            return
        self._size = (
            min(max(count * BITS_PER_KEY // 8, MIN_FILTER_BYTES), max(max_bytes, 8))
            // 8
        )
        self._marks = min(max(32 * self._size // count, 1), MARKS_PER_KEY)
        self._words = build_bit_array(
            keys.select(*self._word_and_marks(keys.columns[0])), self._size
        )

    def may_hold(self, value: Column, as_literal: bool = False) -> Column:
        """Return a predicate that is true for every key and may have false positives.

        By default the bit array is a scalar subquery, which keeps query plans short. Set ``as_literal`` to inline
        it, which Spark requires for file pruning.
        """
        if self._words is None:
            return lit(self._count > 0)
        if as_literal:
            words = split(lit(",".join(map(str, self._words.tolist()))), ",").cast(
                "array<bigint>"
            )
        else:
            words_table = pa.table(
                {"words": pa.ListArray.from_arrays([0, self._size], self._words)}
            )
            words = self._spark.createDataFrame(words_table).scalar()
        word_index, mask = self._word_and_marks(value)
        return bitwise_not(get(words, word_index)).bitwiseAND(mask) == 0

    def _word_and_marks(self, key: ColumnOrName) -> tuple[Column, Column]:
        key_hash = xxhash64(key)
        offsets = [
            shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
            for i in range(self._marks)
        ]
        masks = [
            call_function("shiftleft", lit(1).cast("bigint"), offset)
            for offset in offsets
        ]
        return pmod(key_hash, lit(self._size)).cast("int"), reduce(
            Column.bitwiseOR, masks
        )


def bloom_might_contain(value: Column, keys: DataFrame, count: int) -> Column:
    """Test whether ``value`` is in the single column of ``keys`` (``count`` rows), allowing false positives."""
    return KeyBloomFilter(keys, count, MAX_FILTER_BYTES).may_hold(value)
