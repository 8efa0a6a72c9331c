"""Statistics that distinguish prose from spam, keyword lists and repetition in any whitespace-delimited script."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from lintel.llm.batches import find_run_starts
from lintel.llm.words import WHITESPACE_TABLE, RollingHash, Words, mix64

# Each class is measured as a fraction of a text's bytes. Remaining bytes are non-ASCII or control characters.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:'\"()-",
    "exclamation": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "spaces": " \t",
    "line_breaks": "\n\r",
}
STATISTICS = (
    *BYTE_CLASSES,
    "other_bytes",
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "symbol_words",
    "doubled_words",
    "vocabulary_growth",
    "commonest_word",
    "repeated_triples",
)

_BYTE_TO_CLASS = bytes(
    next(
        (
            index
            for index, chars in enumerate(BYTE_CLASSES.values())
            if chr(byte) in chars
        ),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)
_IS_SYMBOL = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])
_ROW_MASK = np.uint64(2**20 - 1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text in a slice. Empty texts yield all zeros."""
    words = Words(texts, WHITESPACE_TABLE)
    n_texts = len(texts)
    n_classes = len(BYTE_CLASSES) + 1
    sizes = np.diff(words.offsets)
    classes = np.frombuffer(
        words.original.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    bin_indices = np.repeat(np.arange(n_texts) * n_classes, sizes) + classes
    byte_counts = np.bincount(
        np.delete(bin_indices, words.offsets[1:] - 1), minlength=n_texts * n_classes
    )

    row_indices = words.owners()
    lengths = words.ends - words.starts
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, n_texts) / n_words

    repeats_previous = np.ones(len(hashes), bool)
    repeats_previous[find_run_starts(hashes, row_indices)] = False
    n_distinct, max_counts = _distinct_and_max_counts(hashes, row_indices, n_texts)
    trigram_rows, starts = words.windows(3)
    n_trigrams = np.maximum(words.counts - 2, 0)
    n_distinct_trigrams, _ = _distinct_and_max_counts(
        mix64(RollingHash(hashes).at(starts, 3)), trigram_rows, n_texts
    )
    return np.column_stack(
        [
            byte_counts.reshape(n_texts, n_classes) / np.maximum(sizes - 1, 1)[:, None],
            np.log1p(words.counts),
            average_over_words(lengths),
            average_over_words(lengths <= 3),
            average_over_words(lengths > 15),
            average_over_words(_IS_SYMBOL[words.data[words.starts]]),
            average_over_words(repeats_previous),
            np.log1p(n_distinct) / np.log1p(n_words),
            np.maximum(max_counts - 1, 0) / n_words,
            (n_trigrams - n_distinct_trigrams) / np.maximum(n_trigrams, 1),
        ]
    )


def _distinct_and_max_counts(
    hashes: np.ndarray, row_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash for each text."""
    keys, counts = np.unique(
        hashes & ~_ROW_MASK | row_indices.view(np.uint64), return_counts=True
    )
    rows = (keys & _ROW_MASK).view(np.int64)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, rows, counts)
    return np.bincount(rows, minlength=n_texts), max_counts
