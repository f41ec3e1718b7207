"""Test the vectorized text kernels against pure-Python reference implementations."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from tillroll.llm.chunking import GEAR_TABLE, chunk_texts, gear_hashes
from tillroll.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedTexts,
    sliding_minimum,
    slice_texts_by_size,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "abcdefgh",
    "ż",
    "7",
    "\0",
    ",",
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1c",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join).map(str.encode),
    max_size=5,
)
no_deadline = settings(deadline=None)


@no_deadline
@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    whitespace_tokens = [re.findall(rb"[^\x20\x09-\x0D]+", text) for text in texts]
    alnum_tokens = [
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()) for text in texts
    ]
    for words, expected in (
        (TokenizedTexts(texts), whitespace_tokens),
        (TokenizedTexts(texts, ALPHANUMERIC_TRANSLATION), alnum_tokens),
    ):
        assert [
            words.run(start, end).split()
            for start, end in zip(words.first, words.first[1:])
        ] == expected


@no_deadline
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, length):
    words = TokenizedTexts(texts)
    starts = words.window_starts(length)
    ngrams = [words.run(start, start + length) for start in starts]
    hashes = words.run_hashes(starts, starts + length)
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@no_deadline
@given(st.lists(st.integers(0, 5), max_size=20), st.integers(1, 9))
def test_sliding_minimum(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_minimum(np.array(values, np.int64), width).tolist() == expected


@no_deadline
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b"]), max_size=25).map(b" ".join), max_size=4
    )
)
def test_each_window_has_one_minimiser_determined_by_its_words(texts):
    words = TokenizedTexts(texts)
    minimiser_by_window = {}
    covered = []
    for minimiser, start, end in zip(*words.minimisers(2, 5)):
        for window_start in range(start, end - 4):
            covered.append(window_start)
            assert (
                minimiser_by_window.setdefault(
                    words.run(window_start, window_start + 5), minimiser
                )
                == minimiser
            )
    assert covered == words.window_starts(5).tolist()


def test_batches_contain_each_text_once_and_respect_size_limits():
    texts = pa.array(
        [None] * 9000 + [b"x" * 3_000_000] + [b"y" * 400_000] * 7, pa.binary()
    )
    batches = [texts[batch_slice] for batch_slice in slice_texts_by_size(texts)]
    assert pa.concat_arrays(batches).equals(texts)
    assert max(map(len, batches)) == 4096
    assert all(
        sum(len(text or b"") for text in batch.to_pylist()[:-1]) <= 1 << 20
        for batch in batches
    )


def test_gear_hashes_match_rolling_hash_reference():
    data = generate_text(1, 30).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        expected.append(
            rolling_hash := ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        )
    assert gear_hashes(data).tolist() == expected


def test_chunks_cover_text_and_insertion_changes_only_adjacent_chunks():
    text = generate_text(2, 2000)
    texts = [text.encode(), b"", f"{text[:5000]} inserted words {text[5000:]}".encode()]
    original, empty, edited = chunk_texts(texts, 4).to_pylist()
    assert empty == [] and 150 < len(original) < 300
    assert [chunk["start"] for chunk in original] + [2000] == [0] + [
        chunk["end"] for chunk in original
    ]
    assert (
        len(
            {chunk["digest"] for chunk in original}
            - {chunk["digest"] for chunk in edited}
        )
        <= 3
    )
    assert chunk_texts(texts[2:], 4).to_pylist() == [edited]
