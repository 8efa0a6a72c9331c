"""Tests for substring deduplication against a brute-force reference that enumerates every window."""

import re

import pytest
from pyspark.sql import functions as F

from lintel.llm import repeats
from lintel.llm.batches import map_slices
from tests.llm.corpus import to_multiset, generate_text


def tokenize(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force(rows, window):
    def extract_ngrams(text):
        words = tokenize(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    for doc_id, text in rows:
        earlier_ngrams = {
            ngram
            for other_id, other_text in rows
            if None not in (other_id, doc_id) and other_id < doc_id
            for ngram in extract_ngrams(other_text)
        }
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(extract_ngrams(text))
            if ngram in earlier_ngrams
            for offset in range(window)
        }
        remaining_words = [
            word
            for position, word in enumerate(tokenize(text))
            if position not in duplicate_positions
        ]
        yield doc_id, len(tokenize(text)), len(duplicate_positions), " ".join(
            remaining_words
        )


@pytest.mark.parametrize("window, busy_windows", [(50, 4096), (50, 1), (3, 1)])
def test_matches_brute_force(documents, monkeypatch, window, busy_windows):
    monkeypatch.setattr(repeats, "BUSY_WINDOWS", busy_windows)
    passage = generate_text("passage", 70)
    short_passage = generate_text("short", 49)
    rows = [
        (
            n,
            f"{generate_text(n, 30)}\n{passage} {generate_text(-n, 10)}\t{short_passage}",
        )
        for n in range(1, 15)
    ]
    rows += [(-5, passage.replace(" ", " \r\n")), (20, None), (21, ""), (22, " \n")]
    rows += [(None, passage), (23, passage.upper())]
    rows += [
        (24, "ha " * 200),
        (25, "ha " * 60),
        (26, generate_text("twice", 60)),
        (26, generate_text("twice", 60)),
        (26, passage),
    ]
    rows += [
        (27, generate_text("long", 30_000) + " " + passage),
        (28, passage.replace(" ", " ")),
    ]

    actual = repeats.remove_repeated_passages(documents(rows), window).collect()
    normalised = (
        (row.doc_id, row.n_words, row.n_removed, " ".join(tokenize(row.text)))
        for row in actual
    )
    assert to_multiset(normalised) == to_multiset(brute_force(rows, window))
    assert all(
        a.end < b.start for row in actual for a, b in zip(row.removed, row.removed[1:])
    )


def test_passage_occurring_once_per_slice_does_not_cause_skew(documents, monkeypatch):
    outputs_by_func = {}

    def spy_map_slices(df, compute, *args):
        outputs_by_func[compute.func] = map_slices(df, compute, *args)
        return outputs_by_func[compute.func]

    monkeypatch.setattr(repeats, "map_slices", spy_map_slices)
    monkeypatch.setattr(repeats, "SLICE_BYTES", 1)
    rows = [(n, f"own{n} {generate_text('licence', 150)}") for n in range(600)]
    result_df = repeats.remove_repeated_passages(documents(rows))
    assert to_multiset(result_df.select("n_removed").collect()) == {
        (0,): 1,
        (150,): 599,
    }

    # Partitioning by anchor alone would send up to 38 windows from each of the 600 texts to one partition.
    route_loads_df = (
        outputs_by_func[repeats._runs]
        .groupBy("route")
        .agg(F.sum(F.size("hashes")).alias("load"))
    )
    assert route_loads_df.agg(F.max("load")).first()[0] < 2 * repeats.BUSY_WINDOWS


def test_merges_adjacent_windows_and_preserves_whitespace(documents):
    rows = [(1, "a b"), (2, "c d"), (3, "x\n\na b c d y\tz")]
    actual = (
        repeats.remove_repeated_passages(documents(rows), window=2)
        .filter("doc_id = 3")
        .first()
    )
    assert (actual.removed, actual.text) == ([(1, 5)], "x\n\ny\tz")
