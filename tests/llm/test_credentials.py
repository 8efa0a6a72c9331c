"""Tests for entropy estimation and secret scanning. All credentials are synthetic."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lintel.llm.credentials import find_secrets
from lintel.llm.guessing import SEGMENT_BITS, EntropyEstimator, brute_force_bits

PASSWORD_GUESSER = EntropyEstimator(["correct", "horse"])
HEX = "9f8a61c07be4d2355ac1e90b7f3d8842"


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("P@ssw0rd", ["word"]),
        ("horse1987", ["word", "date"]),
        ("correct-horse24.12.1999", ["word", "word", "date"]),
        ("qwertyuiop", ["walk"]),
        ("abcdefghijk", ["walk"]),
        ("horsehorsehorse", ["word", "repeat"]),
        ("x" * 500, ["brute_force", "repeat"]),
        ("j7#Vq0$zLdragon", ["brute_force", "word"]),
        ("", []),
    ],
)
def test_min_entropy_segmentation_identifies_patterns(value, patterns):
    assert [
        segment.pattern for segment in PASSWORD_GUESSER.cheapest_cut(value)
    ] == patterns


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["horse", "asdf", "1999", "x", "Q", "7", "#", "ab", "İ"]),
        max_size=7,
    ).map("".join)
)
def test_entropy_is_minimal_over_all_segmentations(value):
    segments_by_start = list(PASSWORD_GUESSER.patterns(value))

    @cache
    def min_bits(start):
        candidates = [
            (end, (end - start) * brute_force_bits(value))
            for end in range(start + 1, len(value) + 1)
        ]
        candidates += [
            (segment.end, segment.bits)
            for segments in segments_by_start[start : start + 1]
            for segment in segments
        ]
        return min(
            (bits + SEGMENT_BITS + min_bits(end) for end, bits in candidates), default=0
        )

    assert PASSWORD_GUESSER.bits(value) == pytest.approx(min_bits(0))
    assert PASSWORD_GUESSER.is_hard(value, min_bits(0) - 0.01) == bool(
        value
    ) and not PASSWORD_GUESSER.is_hard(value, min_bits(0) + 0.01)


def test_entropy_check_short_circuits_once_threshold_is_reached(monkeypatch):
    segments_iter = PASSWORD_GUESSER.patterns(HEX * 10)
    assert not PASSWORD_GUESSER.is_hard("x" * 2_000, 32) and PASSWORD_GUESSER.is_hard(
        "x" * 2_000 + HEX, 32
    )
    monkeypatch.setattr(PASSWORD_GUESSER, "patterns", lambda value: segments_iter)
    assert (
        PASSWORD_GUESSER.is_hard(HEX * 10, 32)
        and len(list(segments_iter)) > len(HEX) * 9
    )


def test_detects_known_formats_and_high_entropy_values(documents):
    cases = [
        (
            f'😀 Token = "{HEX}"',
            [("assign", 2, 43), ("hex", 11, 43), ("credential", 11, 43)],
        ),
        ("password=changeme123", [("assign", 0, 20)]),
        ("api_key: your_api_key_here", [("assign", 0, 26)]),
        ("secret=short toKen=abcdefgh".replace("K", "K"), []),
        ("AKIA0123456789AB AKIA0123456789A", [("access", 0, 16)]),
        (HEX[1:], []),
        ("the pwd is x7#Kq!v9$Lm2.", [("credential", 11, 23)]),
        ("db://app:j8Zr3vQx1Tn6@host", [("credential", 9, 21)]),
        ("password: ${DATABASE_PASSWORD}", []),
        ("the token is unverständlich missing", []),
        ("unverständlich is a word here", []),
        ("z" * 300_000 + " " + HEX, [("hex", 300_001, 300_033)]),
        ("", []),
        (None, []),
    ]
    rows = [*enumerate(text for text, _ in cases), (None, "fine"), (6, cases[6][0])]
    actual = find_secrets(documents(rows)).collect()
    assert len(actual) == len(rows)
    assert {row.doc_id: row.spans for row in actual} == {
        None: [],
        **dict(enumerate(spans for _, spans in cases)),
    }
    assert {row.redacted for row in actual if row.doc_id in (0, 5, 6)} == {
        '😀 [secret]"',
        None,
        "the pwd is [secret].",
    }


def test_dictionary_covers_full_corpus_vocabulary(documents):
    frequent_words = " ".join(f"w{n}" for n in range(31_000))
    clean = [
        frequent_words,
        frequent_words,
        "a rare zyglomphax",
        "the secret is zyglomphax",
        "the secret is Zygl0mphax",
    ]
    clean += ["the secretary plays quorbiflex", "the token is quorbiflex"]
    leaks = ["the pwd is j8zr3vqx1tn6, so type j8zr3vqx1tn6"] * 20
    actual = find_secrets(documents(list(enumerate(clean + leaks)))).collect()
    expected = [None] * len(clean) + [
        "the pwd is [secret], so type j8zr3vqx1tn6"
    ] * len(leaks)
    assert {row.doc_id: row.redacted for row in actual} == dict(enumerate(expected))
