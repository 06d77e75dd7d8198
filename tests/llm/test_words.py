"""Tokenisation and hashing on byte arrays match plain Python string handling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from demandcast.llm.arrays import (
    to_binary_array,
    from_binary_array,
    compress_symbols,
    iter_text_slices,
    decompress_symbols,
)
from demandcast.llm.words import WordSpans

TEXT_LISTS = st.lists(
    st.none() | st.text("ab\x00é\U0001f695 \n", max_size=60), min_size=1, max_size=8
)


@given(TEXT_LISTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    spans = WordSpans.split(pa.array(["skipped", *texts], pa.string())[1:])
    expected_words = [(text or "").encode().split() for text in texts]
    assert spans.counts.tolist() == [len(words) for words in expected_words]
    for max_bytes in (None, 3, 11):
        prefixes = [word[:max_bytes] for words in expected_words for word in words]
        hashes = spans.hashes(max_bytes).tolist()
        assert (
            len(set(prefixes))
            == len(set(hashes))
            == len(set(zip(prefixes, hashes, strict=True)))
        )


def test_start_and_end_tokens_are_added_even_to_empty_texts():
    spans = WordSpans.split(pa.array(["", "a b", None, "c"]))
    assert spans.framed(np.array([7, 8, 9]), [0, 1], [2]).tolist() == [
        0,
        1,
        2,
        0,
        1,
        7,
        8,
        2,
        0,
        1,
        2,
        0,
        1,
        9,
        2,
    ]


@given(TEXT_LISTS, st.integers(1, 100))
def test_slicing_never_splits_a_text(texts, max_size):
    batches = [pa.array([], pa.string()), pa.array(texts, pa.string())]
    assert [
        text
        for text_slice in iter_text_slices(batches, max_size)
        for text in text_slice.to_pylist()
    ] == texts


def test_binary_array_round_trip():
    values, lengths = from_binary_array(
        to_binary_array(np.arange(6, dtype=np.uint16), np.array([1, 0, 5]))[1:],
        np.uint16,
    )
    assert (values.tolist(), lengths.tolist()) == ([1, 2, 3, 4, 5], [0, 5])


@given(st.integers(0, 3000), st.integers(1, 2**16))
def test_symbol_compression_round_trip(count, alphabet_size):
    symbols = np.random.default_rng(count).integers(0, alphabet_size, count, np.uint16)
    assert (
        decompress_symbols(compress_symbols(symbols), count).tolist()
        == symbols.tolist()
    )
