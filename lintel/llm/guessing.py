"""Estimate a string's entropy against an attacker who knows common password patterns (based on Wheeler, 2016).

The string is segmented into dictionary words, dates, repeats, keyboard walks and brute-force runs. Each
segment costs log2 of the guesses it requires, and dynamic programming finds the minimum-cost segmentation.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Mapping
from math import inf, log2
from typing import NamedTuple

# Common passwords and placeholder values, most frequent first.
COMMON_VALUES = """
    password secret token key your my example test admin changeme none null true false default here api
    placeholder redacted dummy sample insert replace value user login root guest welcome letmein iloveyou
    dragon monkey master sunshine princess football baseball shadow superman hunter hello love summer winter
""".split()

# US keyboard rows, unshifted and shifted. Rows are staggered, so each key sits between two keys in the row above.
KEYBOARD = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED_KEYBOARD = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
# Maps leetspeak characters to the letters they replace.
LEET_SUBSTITUTIONS = str.maketrans("@4310$57!", "aaeiossti")

# Per-segment cost of choosing one of the five pattern types.
SEGMENT_BITS = log2(5)
MAX_PERIOD = 16
MAX_KEYBOARD_WALK = 32

_KEY_POSITIONS = {
    key: (row, column, shifted)
    for shifted, layout in enumerate((KEYBOARD, SHIFTED_KEYBOARD))
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
    if key != " "
}
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19[0-9][0-9]|20[0-4][0-9])"
# Date formats, each with the size of its search space.
_DATE_PATTERNS = (
    (re.compile(_YEAR), 150),
    (re.compile(f"(?:{_DAY}{_MONTH}|{_MONTH}{_DAY})[0-9][0-9]"), 2 * 372 * 100),
    (
        re.compile(rf"{_DAY}([-./]?){_MONTH}\1{_YEAR}|{_MONTH}([-./]?){_DAY}\2{_YEAR}"),
        2 * 4 * 372 * 150,
    ),
    (re.compile(rf"{_YEAR}([-./]?){_MONTH}\1{_DAY}"), 4 * 372 * 150),
)
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation + " ",
)
_OTHER_CHARSET_SIZE = 64


class Segment(NamedTuple):
    """A span of a value, with the pattern it matches and its entropy in bits."""

    pattern: str
    start: int
    end: int
    bits: float


class EntropyEstimator:
    """Estimates entropy for an attacker who tries the common values first, then ``words`` in order.

    ``ranks`` maps a subset of a larger dictionary, which is tried next, to each word's 1-based rank in it.
    """

    def __init__(
        self, words: Iterable[str] = (), ranks: Mapping[str, int] | None = None
    ):
        self._ranks = {
            word: rank
            for rank, word in enumerate(dict.fromkeys([*COMMON_VALUES, *words]), 1)
        }
        self._ranks = {
            word: len(self._ranks) + rank for word, rank in (ranks or {}).items()
        } | self._ranks
        self._longest = max(map(len, self._ranks))

    def bits(self, value: str) -> float:
        """Return the estimated entropy of ``value``: log2 of the number of guesses it requires."""
        return sum(segment.bits + SEGMENT_BITS for segment in self.cheapest_cut(value))

    def is_hard(self, value: str, min_bits: float) -> bool:
        """Return whether ``value`` requires at least ``2 ** min_bits`` guesses. Always False for an empty value."""
        return self.cheapest_cut(value, below=min_bits) is None

    def cheapest_cut(self, value: str, below: float = inf) -> list[Segment] | None:
        """Return the minimum-cost segmentation of ``value``, or None if it costs at least ``below`` bits.

        Runs in linear time. Costs only increase, so the search stops once every partial segmentation hits the limit.
        """
        bits_per_char = brute_force_bits(value)
        costs: list[float] = [0.0] + [below] * len(value)
        backpointers: list[Segment | None] = [None] * (len(value) + 1)
        brute_start = max_end = 0
        for start, segments in enumerate(self.patterns(value)):
            # Brute force costs the same for every character, so only its best start so far matters.
            if (
                costs[start]
                < costs[brute_start] + (start - brute_start) * bits_per_char
            ):
                brute_start = start
            brute_force = Segment(
                "brute_force",
                brute_start,
                start + 1,
                (start + 1 - brute_start) * bits_per_char,
            )
            for segment in (*segments, brute_force):
                cost = costs[segment.start] + segment.bits + SEGMENT_BITS
                if cost < costs[segment.end]:
                    costs[segment.end], backpointers[segment.end] = cost, segment
                    max_end = max(max_end, segment.end)
            if max_end == start:
                return None

        segmentation, end = [], len(value)
        while end:
            segmentation.append(backpointers[end])
            end = backpointers[end].start
        return segmentation[::-1]

    def patterns(self, value: str) -> Iterator[list[Segment]]:
        """Yield the word, date, keyboard walk and repeat segments that start at each position in ``value``."""
        repeat_ends = dict.fromkeys(range(1, MAX_PERIOD + 1), 0)
        for start in range(len(value)):
            date_matches = (
                (pattern.match(value, start), n_guesses)
                for pattern, n_guesses in _DATE_PATTERNS
            )
            yield [
                *self._words(value, start),
                *(
                    Segment("date", *match.span(), log2(n_guesses))
                    for match, n_guesses in date_matches
                    if match
                ),
                *_find_keyboard_walks(value, start),
                *_find_repeats(value, start, repeat_ends),
            ]

    def _words(self, value: str, start: int) -> Iterator[Segment]:
        for end in range(start + 2, min(start + self._longest, len(value)) + 1):
            substring = value[start:end]
            lower = substring.lower()
            word = (
                lower if lower in self._ranks else lower.translate(LEET_SUBSTITUTIONS)
            )
            if word in self._ranks:
                uppercase_bits = (
                    1 if substring.isupper() else sum(map(str.isupper, substring))
                )
                bits = (
                    log2(self._ranks[word])
                    + uppercase_bits
                    + sum(a != b for a, b in zip(lower, word))
                )
                yield Segment("word", start, end, bits)
                if value[end : end + 1] in ("-", "_", ".", " "):
                    yield Segment("word", start, end + 1, bits + 1)


def candidate_words(value: str, max_length: int) -> set[str]:
    """Return all words of up to ``max_length`` characters that may be looked up when scoring ``value``."""
    sizes = range(2, max_length + 1)
    substrings = {
        value[start : start + size].lower()
        for size in sizes
        for start in range(len(value) - size + 1)
    }
    return substrings | {word.translate(LEET_SUBSTITUTIONS) for word in substrings}


def brute_force_bits(value: str) -> float:
    """Return the bits per character of a brute-force search over the character classes used in ``value``."""
    chars = set(value)
    charset_size = sum(
        len(char_class)
        for char_class in _CHARACTER_CLASSES
        if not chars.isdisjoint(char_class)
    )
    return log2(
        max(
            charset_size
            + _OTHER_CHARSET_SIZE * bool(chars.difference(*_CHARACTER_CLASSES)),
            1,
        )
    )


def _find_keyboard_walks(value: str, start: int) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys or consecutive letters. Direction and shift changes cost extra."""
    bits, direction = log2(len(_KEY_POSITIONS)), None
    for end in range(start + 2, min(start + MAX_KEYBOARD_WALK, len(value)) + 1):
        prev_key, key = value[end - 2 : end]
        if prev_key not in _KEY_POSITIONS or key not in _KEY_POSITIONS:
            return
        row_delta, col_delta, shift_delta = (
            b - a for a, b in zip(_KEY_POSITIONS[prev_key], _KEY_POSITIONS[key])
        )
        is_next_letter = key.isalpha() and ord(key) - ord(prev_key) == 1
        if (row_delta, col_delta) != direction and not (
            is_next_letter and direction == "alphabet"
        ):
            if (row_delta, col_delta) not in _NEIGHBOUR_OFFSETS and not is_next_letter:
                return
            direction = (
                (row_delta, col_delta)
                if (row_delta, col_delta) in _NEIGHBOUR_OFFSETS
                else "alphabet"
            )
            bits += log2(len(_NEIGHBOUR_OFFSETS) + 1)
        bits += abs(shift_delta)
        if end - start >= 3:
            yield Segment("walk", start, end, bits)


def _find_repeats(
    value: str, start: int, repeat_ends: dict[int, int]
) -> Iterator[Segment]:
    """Yield the longest runs that repeat the preceding characters. ``repeat_ends`` caches each period's end offset."""
    for period in range(1, min(MAX_PERIOD, start) + 1):
        end = max(repeat_ends[period], start)
        while end < len(value) and value[end] == value[end - period]:
            end += 1
        repeat_ends[period] = end
        if end - start >= max(period, 2):
            yield Segment("repeat", start, end, log2(period * (end - start)))
