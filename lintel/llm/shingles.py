"""Word shingles in text order, and their Order MinHash sketches (Marçais et al., 2019)."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from lintel.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts
from lintel.llm.words import CASE_FOLD_TABLE, RollingHash, Words, hash_combine, mix64

_POSITION_MASK = np.uint64(2**28 - 1)
_TAKEN = np.uint64(2**64 - 1)


class Shingles:
    """Hashes of every ``size`` consecutive words in each text, ignoring punctuation and ASCII case.

    A shorter text yields a single shingle. So does a text with no words, which matches only exact duplicates.
    """

    def __init__(self, texts: pa.Array, size: int):
        words = Words(texts, CASE_FOLD_TABLE)
        self.counts = np.maximum(words.counts - size + 1, 1)
        self.bounds = lengths_to_offsets(self.counts)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        starts = words.bounds[self.owners] + concat_ranges(self.counts)
        self.hashes = RollingHash(words.hashes()).at(
            starts, np.minimum(words.counts, size)[self.owners]
        )
        for row in np.flatnonzero(words.counts == 0):
            raw_text = words.original[words.offsets[row] : words.offsets[row + 1]]
            self.hashes[self.bounds[row]] = int.from_bytes(
                hashlib.blake2b(raw_text, digest_size=8).digest(), "little"
            )

    def of(self, row: int) -> np.ndarray:
        """Return the shingle hashes of the text at index ``row``."""
        return self.hashes[self.bounds[row] : self.bounds[row + 1]]

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each text's shingles."""
        return [
            hashlib.blake2b(self.of(row), digest_size=16).digest()
            for row in range(len(self.counts))
        ]

    def labelled(self) -> np.ndarray:
        """Hash each shingle together with the number of its previous occurrences in the same text."""
        order = np.argsort(self.hashes, kind="stable")
        run_starts = find_run_starts(self.hashes[order], self.owners[order])
        occurrence = np.empty(len(order), np.int64)
        occurrence[order] = concat_ranges(np.diff(run_starts, append=len(order)))
        return hash_combine(self.hashes, occurrence)

    def sketches(self, n_tables: int, n_minima: int) -> np.ndarray:
        """For each text and table, hash the ``n_minima`` lowest-ranked labelled shingles in text order.

        Each table ranks shingles with its own hash function. Two texts match in a table only if they
        have the same minima in the same order.
        """
        labelled = self.labelled()
        positions = np.arange(len(labelled), dtype=np.uint64)
        salts = mix64(np.arange(1, n_tables + 1, dtype=np.uint64)) | np.uint64(1)
        # Texts with too few shingles select the zero padding at the end of the array.
        padded = np.append(labelled, np.uint64(0))
        sketches = np.tile(salts, (len(self.counts), 1))
        for table, salt in enumerate(salts):
            ranks = labelled * salt
            ranks &= ~_POSITION_MASK
            ranks |= positions
            min_positions = []
            for _ in range(n_minima):
                min_ranks = np.minimum.reduceat(ranks, self.bounds[:-1])
                min_positions.append(
                    np.minimum(
                        (min_ranks & _POSITION_MASK).view(np.int64), len(labelled)
                    )
                )
                ranks[min_positions[-1][min_ranks != _TAKEN]] = _TAKEN
            for indices in np.sort(min_positions, axis=0):
                sketches[:, table] = mix64(sketches[:, table] ^ padded[indices])
        return sketches
