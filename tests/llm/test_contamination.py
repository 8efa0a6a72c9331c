"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import re

import pytest

from lintel.llm.contamination import find_contamination
from tests.llm.corpus import to_multiset, generate_words, generate_text


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(rows, items):
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, item_words in (
            (item_id, tokenize(item_text)) for item_id, item_text in items
        ):
            ngram_size = min(len(item_words), 10)
            ngrams = {
                tuple(item_words[start : start + ngram_size])
                for start in range(len(item_words) - ngram_size + 1)
            } - {()}
            for start in (
                start
                for start in range(len(words))
                if tuple(words[start : start + ngram_size]) in ngrams
            ):
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(matched_ids - {None})
        ), tuple(sorted(hit_positions))


@pytest.mark.parametrize("gram", [2, 7, 10])
def test_matches_brute_force(documents, frame, gram):
    item_words = generate_words("item", 40)
    items = [
        (10, " ".join(item_words)),
        *[(9, " ".join(item_words[5:25]))] * 2,
        (2, "Quick, Émile!"),
        (3, "zyzzy"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (6, "la " * 12),
        (None, generate_text("nameless", 12)),
        (7, generate_text("nine", 9)),
    ]
    rows = [
        (
            n,
            f"{generate_text(n, n)} {' '.join(item_words[n : n + 10])} {generate_text(-n, 3)}",
        )
        for n in range(31)
    ]
    rows += [
        (40, " ".join(item_words[:9])),
        (41, " ".join(item_words[9:18])),
        (42, "--".join(item_words).encode().upper().decode()),
    ]
    rows += [
        (43, "QUICK Émile quick émile"),
        *[(44, "zyzzy")] * 2,
        (44, "other"),
        (45, "la " * 9),
        (46, "la " * 30),
    ]
    rows += [
        (47, None),
        (48, ""),
        (None, generate_text("nameless", 12)),
        (None, "clean"),
        (49, generate_text("nine", 8)),
    ]
    rows += [(50, f"{generate_text('long', 30_000)} {generate_text('nine', 9)}")]

    results = find_contamination(
        documents(rows), frame("item_id long, text string", items), gram=gram
    ).collect()
    hit_positions = (
        tuple(pos for hit in row.hits for pos in range(*hit)) for row in results
    )
    actual = (
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), positions)
        for row, positions in zip(results, hit_positions)
    )
    assert to_multiset(actual) == to_multiset(brute_force(rows, items))


def test_empty_benchmark_produces_no_matches(documents, frame):
    result = find_contamination(
        documents([(1, "some words")]), frame("item_id string, text string", [])
    )
    assert list(result.first()) == [1, 2, 0, [], []]
