"""Plan the bin packing of chunks into sequences from a histogram of chunk lengths.

Each layout is repeated as often as its scarcest length allows, so it nearly exhausts that length. The
number of layouts and the running time are therefore bounded by the capacity, regardless of the chunk count.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from math import comb
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A packing pattern for ``repeats`` sequences, each containing ``pieces[length]`` chunks of each length."""

    pieces: Counter
    repeats: int


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts that pack exactly the chunks counted in ``histogram``.

    Each sequence starts with the longest remaining chunk and is completed with up to three chunks that
    exactly fill the free space. If the free space is too large for that, more long chunks are added first.
    Chunks with no exact fit are packed at the end using best-fit decreasing.
    """
    inventory = _PieceInventory(histogram, capacity)
    layouts, unmatched = [], {}
    while longest := inventory.longest(capacity, Counter()):
        chunks = _fill_exactly(inventory, longest, capacity)
        if chunks:
            layouts.append(Layout(chunks, inventory.take_all(chunks)))
        else:
            unmatched[longest] = inventory.take_all(Counter([longest]))
    return layouts + best_fit(unmatched, capacity)


def best_fit(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack chunks using best-fit decreasing: longest first, each into the fullest sequence that has room for it."""
    bins: list[tuple[int, Layout]] = [
        (capacity, Layout(Counter(), sum(histogram.values())))
    ]
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            free_space, layout = bins.pop(
                bisect_left(bins, length, key=lambda entry: entry[0])
            )
            n_per_sequence = min(free_space // length, n_remaining)
            filled = Layout(
                layout.pieces + Counter({length: n_per_sequence}),
                min(layout.repeats, n_remaining // n_per_sequence),
            )
            n_remaining -= n_per_sequence * filled.repeats
            insort(
                bins,
                (free_space - n_per_sequence * length, filled),
                key=lambda entry: entry[0],
            )
            if n_unchanged := layout.repeats - filled.repeats:
                insort(
                    bins,
                    (free_space, Layout(layout.pieces, n_unchanged)),
                    key=lambda entry: entry[0],
                )
    return [layout for _, layout in bins if layout.pieces]


def _fill_exactly(
    inventory: _PieceInventory, first_length: int, capacity: int
) -> Counter | None:
    chunks = Counter([first_length])
    free_space = capacity - first_length
    while free_space:
        for n_chunks in (1, 2, 3):
            if filled := inventory.complete(chunks, free_space, n_chunks):
                return filled
        next_length = inventory.longest(free_space - inventory.shortest(), chunks)
        if not next_length:
            return None
        chunks[next_length] += 1
        free_space -= next_length
    return chunks


class _PieceInventory:
    """Counts of unassigned chunks, indexed by the sums of one, two or three available lengths."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._counts = np.zeros(capacity + 1, np.int64)
        self._counts[list(histogram)] = list(histogram.values())
        # _ways[n][total] counts the ordered n-tuples of available lengths that sum to total.
        self._ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(3):
            self._ways.append(
                np.convolve(self._ways[-1], self._counts > 0)[: capacity + 1]
            )

    def shortest(self) -> int:
        """Return the shortest available length."""
        return int(np.argmax(self._counts > 0))

    def longest(self, limit: int, reserved: Counter) -> int:
        """Return the longest length up to ``limit`` that has an unreserved chunk, or 0 if there is none."""
        lengths = np.flatnonzero(self._counts[: max(limit + 1, 0)])[::-1]
        return next(
            (
                int(length)
                for length in lengths
                if self._counts[length] > reserved[length]
            ),
            0,
        )

    def complete(
        self, reserved: Counter, free_space: int, n_chunks: int
    ) -> Counter | None:
        """Return ``reserved`` plus ``n_chunks`` available chunks that exactly fill ``free_space``, or None.

        The most balanced splits are tried first, which saves short chunks for the gaps that only they can fill.
        """
        if not self._ways[n_chunks][free_space]:
            return None
        if n_chunks == 0:
            return reserved
        lengths = np.flatnonzero(self._counts[: free_space // n_chunks + 1])[::-1]
        for length in lengths[
            self._ways[n_chunks - 1][free_space - lengths] > 0
        ].tolist():
            if self._counts[length] > reserved[length]:
                if filled := self.complete(
                    reserved + Counter([length]), free_space - length, n_chunks - 1
                ):
                    return filled
        return None

    def take_all(self, chunks: Counter) -> int:
        """Remove this combination of chunks from the inventory as many times as possible and return that count."""
        repeats = int(
            min(
                self._counts[length] // n_per_sequence
                for length, n_per_sequence in chunks.items()
            )
        )
        for length, n_per_sequence in chunks.items():
            self._counts[length] -= n_per_sequence * repeats
            if not self._counts[length]:
                self._unindex(length)
        return repeats

    def _unindex(self, length: int) -> None:
        """Remove ``length`` from the sum index by subtracting the tuples that use it one, two or three times."""
        for n_chunks in (1, 2, 3):
            for n_uses in range(1, n_chunks + 1):
                affected = self._ways[n_chunks][n_uses * length :]
                affected -= (
                    comb(n_chunks, n_uses)
                    * self._ways[n_chunks - n_uses][: len(affected)]
                )
