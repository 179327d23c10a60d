"""Test vectorized word splitting, line splitting and hashing against pure Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logkiln.llm.texts import Texts, rolling_hashes, iter_batch_slices
from tests.llm.support import words_of

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text("ab\x00é日 \t\n", max_size=40), min_size=1, max_size=8
)


@settings(deadline=None, database=None)
@given(TEXT_LIST_STRATEGY)
def test_word_and_line_splitting_matches_reference(texts):
    batch = Texts(pa.array(["skipped", *texts], pa.string())[1:])
    lines = [
        [line for line in (text or "").split("\n") if words_of(line)] for text in texts
    ]
    for spans, expected in (
        (batch.words(), list(map(words_of, texts))),
        (batch.lines(), lines),
    ):
        assert spans.counts.tolist() == list(map(len, expected))
        assert spans.strings().to_pylist() == [
            part.encode() for parts in expected for part in parts
        ]


@settings(deadline=None, database=None)
@given(TEXT_LIST_STRATEGY)
def test_hashes_are_equal_iff_bytes_are_equal(texts):
    lines = Texts(pa.array(texts * 2, pa.string())).lines()
    pairs = set(zip(lines.strings().to_pylist(), lines.hashes().tolist()))
    assert (
        len(pairs)
        == len({line for line, _ in pairs})
        == len({line_hash for _, line_hash in pairs})
    )


def test_rolling_hash_depends_on_content_and_order_but_not_position():
    hashes = Texts(pa.array(["a b c a b b a"])).words().hashes()
    ab, bc, _, ab_again, _, ba = rolling_hashes(hashes, np.arange(6), np.arange(6) + 2)
    assert ab == ab_again and len({ab, bc, ba}) == 3


def test_batch_slices_cover_all_rows_without_splitting_texts():
    column = pa.array(["a" * 500, None, "b" * 5000, "", "c" * 700, "d"])
    slices = list(iter_batch_slices(column, 1000))
    assert (
        len(slices) > 1
        and [text for row_slice in slices for text in column[row_slice].to_pylist()]
        == column.to_pylist()
    )
    assert not list(iter_batch_slices(column[:0]))
