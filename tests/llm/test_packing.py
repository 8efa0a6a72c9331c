"""Tests that tokenisation, layout planning and sequence packing round-trip exactly with minimal padding."""

import random
import struct
import zlib
from collections import Counter
from math import ceil
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lintel.llm import packing
from lintel.llm.jobs import default_tokenizer_path
from lintel.llm.layouts import best_fit, plan_layouts
from lintel.llm.tokens import CachingTokenizer
from tests.llm.corpus import to_multiset, generate_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "a",
    "The",
    "'s",
    "é",
    "7",
    "!",
    "😀",
    "中",
    "<|endoftext|>",
]
HISTOGRAMS = st.dictionaries(
    st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)
)


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def caching():
    return CachingTokenizer(Path(default_tokenizer_path()).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_caching_tokenizer_matches_uncached_tokenizer(plain, caching, texts):
    token_ids, offsets = caching.encode(pa.array(texts))
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(plain, texts))


@settings(deadline=None)
@given(HISTOGRAMS, st.sampled_from([plan_layouts, best_fit]))
def test_layouts_match_histogram_and_respect_capacity(histogram, planner):
    packed_counts = Counter()
    for length_counts, repeats in planner(histogram, 40):
        assert repeats > 0 and 0 < sum(length_counts.elements()) <= 40
        packed_counts.update(
            {length: count * repeats for length, count in length_counts.items()}
        )
    assert packed_counts == histogram


def test_exact_complements_use_fewer_sequences_than_best_fit():
    histogram = {51: 6, 27: 6, 26: 6, 23: 12}
    assert sum(layout.repeats for layout in plan_layouts(histogram, 100)) == 9
    assert sum(layout.repeats for layout in best_fit(histogram, 100)) == 11


def test_padding_is_negligible_for_realistic_lengths():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6, 1)) % 2048 + 1 for _ in range(20_000)]
    assert sum(
        layout.repeats for layout in plan_layouts(Counter(lengths), 2048)
    ) <= 1.001 * ceil(sum(lengths) / 2048)


def test_documents_round_trip_through_packed_sequences(documents, plain, monkeypatch):
    monkeypatch.setattr(packing, "LEAST_SHARD", 4)
    rows = [(n, generate_text(n, n)) for n in range(40)] + [
        (100 + n, "same length") for n in range(30)
    ]
    rows += [
        (50, None),
        (None, "no id"),
        *[(51, "twice")] * 2,
        (52, " a" * 31),
        (53, " a" * 32),
        (54, " a" * 63),
    ]
    rows += [(55, generate_text("long", 3_000))]
    packed_df = packing.pack_documents(
        documents(rows), default_tokenizer_path(), capacity=32
    )
    actual = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        token_ids = [*plain(text), 0]
        for chunk_index, end in enumerate(reversed(range(len(token_ids), 0, -32))):
            chunk = token_ids[max(end - 32, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append(
                (doc_id, chunk_index, end - len(chunk), len(chunk), checksum, *chunk)
            )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert to_multiset(
        (*row[:5], *sequences[row.sequence_id][row.offset :][: row.length])
        for row in actual
    ) == to_multiset(expected)
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 32
    )
    assert len(sequences) <= ceil(sum(row.length for row in actual) / 32) + 1

    repacked_df = packing.pack_documents(
        documents(rows[::-1]).coalesce(1),
        default_tokenizer_path(),
        capacity=32,
        with_ids=False,
    )
    assert to_multiset(repacked_df.collect()) == to_multiset(row[:-1] for row in actual)
