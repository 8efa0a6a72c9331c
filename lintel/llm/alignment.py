"""Banded longest common subsequence (LCS) alignment of two hash sequences."""

from __future__ import annotations

import numpy as np

_BLOCK_SIZE = 1024
_INITIAL_BAND_WIDTH = 256


def has_common_subsequence(a: np.ndarray, b: np.ndarray, min_length: int) -> bool:
    """Return whether ``a`` and ``b`` have a common subsequence of at least ``min_length`` elements.

    Such an alignment skips at most ``len(shorter) - min_length`` elements of the shorter sequence, which
    confines it to a band around the diagonal. Narrower bands are tried first, as they suffice for near-duplicates.
    """
    shorter, longer = sorted((a.tolist(), b.tolist()), key=len)
    max_band_width = len(shorter) - min_length
    if max_band_width < 0:
        return False
    band_width = _INITIAL_BAND_WIDTH
    while (
        banded_lcs_length(shorter, longer, min(band_width, max_band_width)) < min_length
    ):
        if band_width >= max_band_width:
            return False
        band_width *= 8
    return True


def banded_lcs_length(shorter: list[int], longer: list[int], band_width: int) -> int:
    """Return a lower bound on the LCS length, exact if the LCS skips at most ``band_width`` elements of ``shorter``.

    Uses the bit-parallel algorithm of Crochemore et al. (2001). Each row of the DP table is stored as a bit
    vector, one block of columns at a time, and a zero bit marks a column where the LCS length increases.
    """
    length_diff = len(longer) - len(shorter)
    carries = [0] * len(shorter)
    lcs_length = 0
    for start in range(0, len(longer), _BLOCK_SIZE):
        block = longer[start : start + _BLOCK_SIZE]
        match_masks: dict[int, int] = {}
        for column, element in enumerate(block):
            match_masks[element] = match_masks.get(element, 0) | 1 << column

        width = len(block)
        row_bits = block_mask = (1 << width) - 1
        for row in range(
            max(start - length_diff - band_width, 0),
            min(start + width + band_width, len(shorter)),
        ):
            matched_bits = row_bits & match_masks.get(shorter[row], 0)
            total = row_bits + matched_bits + carries[row]
            carries[row] = total >> width
            row_bits = (total | (row_bits ^ matched_bits)) & block_mask
        lcs_length += width - row_bits.bit_count()
    return lcs_length
