"""Tests for the vectorised word helpers against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lintel.llm.batches import slice_batches
from lintel.llm.words import (
    WHITESPACE_TABLE,
    CASE_FOLD_TABLE,
    WORD_PATTERN,
    RollingHash,
    Words,
    sliding_extreme,
)

TEXTS = st.lists(st.none() | st.text("abAé\x00 😀 \n.", max_size=40), max_size=6)


def is_same_grouping(keys, hashes):
    return len(set(keys)) == len(set(hashes)) == len(set(zip(keys, hashes)))


@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_match_regex_tokenisation(texts):
    column = pa.array([None, *texts], pa.string()).slice(1)
    case_folded_words = [
        re.findall(WORD_PATTERN, (text or "").replace("A", "a")) for text in texts
    ]
    raw_words = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    for translation_table, expected in (
        (CASE_FOLD_TABLE, case_folded_words),
        (WHITESPACE_TABLE, raw_words),
    ):
        words = Words(column, translation_table)
        expected_flat = sum(expected, [])
        assert words.strings().to_pylist() == expected_flat
        assert words.counts.tolist() == list(map(len, expected))
        assert is_same_grouping(expected_flat, words.hashes().tolist())


@settings(deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=40), st.integers(1, 6))
def test_rolling_hashes_are_equal_for_equal_windows_only(words, window_size):
    hashes = (
        RollingHash(Words(pa.array([" ".join(words)]), CASE_FOLD_TABLE).hashes())
        .everywhere(window_size)
        .tolist()
    )
    windows = [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]
    assert len(hashes) == len(windows) and is_same_grouping(windows, hashes)


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, window_size):
    expected = [
        min(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    assert (
        sliding_extreme(np.minimum, np.array(values), window_size).tolist() == expected
    )


def test_slice_batches_preserves_rows_and_bounds_slice_size():
    texts = ["x" * size for size in (5, 0, 900, 30, 30, 30, 30, 1)] + [None]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 100)
    ]
    assert sum(slices, []) == texts
    assert all(
        sum(len(text or "") for text in slice_texts[1:]) <= 100
        for slice_texts in slices
    )
