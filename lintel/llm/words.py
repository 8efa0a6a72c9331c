"""Vectorised word tokenisation and n-gram windows, using NumPy arrays over UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lintel.llm.batches import lengths_to_offsets, concat_ranges

_SPACE = 0x20

# Tokenisation is defined by a byte translation table that maps every separator to a space.
# Splits on ASCII whitespace and leaves the words unchanged.
WHITESPACE_TABLE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
# Words consist of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
# Matches the same words as CASE_FOLD_TABLE before lowercasing, for callers that need code point offsets.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """A tokenised text column, with words indexed consecutively across all texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``offsets[t]``, is followed by a
    space, and contains ``counts[t]`` words starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.original, self.offsets = to_utf8_buffers(delimited)
        # Pad the buffer so an 8-byte read from the start of any word stays in bounds.
        self.data = np.frombuffer(
            self.original.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self.data != _SPACE, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        lengths = self.ends - self.starts
        if prefix_bytes is not None:
            lengths = np.minimum(lengths, prefix_bytes)
        u64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = hash_combine(
            u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
        )

        long_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_extra_chunks)
        offsets = 8 * (concat_ranges(n_extra_chunks) + 1)
        chunks = (
            u64_view[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + np.add.reduceat(
                hash_combine(chunks, -offsets), lengths_to_offsets(n_extra_chunks)[:-1]
            )
        )
        return hashes

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return string_column(
            self.data[self.data != _SPACE], lengths_to_offsets(self.ends - self.starts)
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every window of ``size`` words within a single text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        return text_indices, self.bounds[text_indices] + concat_ranges(window_counts)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and byte offsets of a text column, which must not contain nulls."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and the ``offsets`` that delimit each string."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each output bit depends on all input bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(_MULTIPLIERS[0])
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(_MULTIPLIERS[1])
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_combine(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each hash with an integer to produce a new hash."""
    return mix64(
        hashes + np.atleast_1d(values).astype(np.uint64) * np.uint64(_HASH_BASE)
    )


class RollingHash:
    """Rabin-Karp hashes, modulo 2**64, over arbitrary spans of a sequence of word hashes.

    A span's hash is the polynomial with its word hashes as coefficients. It is computed from the difference
    of two prefix sums, so it takes constant time regardless of the span length.
    """

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(
            len(hashes) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def at(self, starts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the spans of ``size`` words beginning at ``starts``."""
        return (self._sums[starts + size] - self._sums[starts]) * self._shifts[starts]

    def everywhere(self, size: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``size`` words."""
        return (self._sums[size:] - self._sums[:-size]) * self._shifts[:-size]


def sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum or maximum of each sliding window of ``width`` values in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values


def lookup_sorted_hashes(
    sorted_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each match's index in ``hashes`` and its position in ``sorted_hashes``. Fast when matches are rare."""
    shift = np.uint64(44)
    prefix_filter = np.zeros(2**20, bool)
    prefix_filter[sorted_hashes >> shift] = True
    candidates = np.flatnonzero(prefix_filter[(hashes >> shift).view(np.int64)])
    positions = np.minimum(
        np.searchsorted(sorted_hashes, hashes[candidates]), len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == hashes[candidates]
    return candidates[is_match], positions[is_match]
