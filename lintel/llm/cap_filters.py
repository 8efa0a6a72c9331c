"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it when their inner product exceeds a threshold. Similar
vectors often pass the same filter and dissimilar ones rarely do. The directions are the Cartesian product of
the codewords for three coordinate blocks, so millions of them take little memory, and the few that a vector
passes can be enumerated without testing the rest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from lintel.llm.batches import concat_ranges

N_BLOCKS = 3
# Shorter vectors are zero-padded, because a low-dimensional sphere cannot fit narrow, overlapping caps.
MIN_DIMENSION = 48
# Expected number of filters that a vector passes per code.
PASSES_PER_CODE = 8
# Expected number of unrelated vectors that pass each filter.
FALSE_POSITIVES_PER_FILTER = 0.05
_TRIAL_PAIRS = 2000
_SCORES_PER_BATCH = 2**20


@dataclass(frozen=True)
class CapFilters:
    """Filters from ``n_codes`` independent product codes of ``n_codewords ** 3`` directions each.

    ``level`` is the inner-product threshold that a vector must exceed to pass a filter.
    """

    dimension: int
    n_codewords: int
    level: float
    n_codes: int
    seed: int = 42

    @classmethod
    def design(
        cls,
        dimension: int,
        n_vectors: int,
        cosine: float,
        miss_rate: float,
        seed: int = 42,
    ) -> CapFilters:
        """Tune filters for ``n_vectors`` comparable vectors to a target ``miss_rate`` for pairs at exactly ``cosine``.

        The caps narrow as the vector count grows, which keeps buckets small. A pair's collision probability under
        one code depends only on its angle, so it is estimated on random pairs and determines the number of codes.
        """
        dimension = N_BLOCKS * math.ceil(max(dimension, MIN_DIMENSION) / N_BLOCKS)
        angles = np.linspace(0, math.pi, 20_001)
        angle_cdf = np.cumsum(np.sin(angles) ** (dimension - 2))
        angle_cdf /= angle_cdf[-1]
        # A cap whose angular radius is less than twice a pair's angle would rarely contain both vectors.
        min_cap_fraction = np.interp(2 * math.acos(cosine), angles, angle_cdf)
        cap_fraction = min(
            max(FALSE_POSITIVES_PER_FILTER / max(n_vectors, 1), min_cap_fraction), 1e-4
        )
        n_codewords = math.ceil((PASSES_PER_CODE / cap_fraction) ** (1 / N_BLOCKS))
        single_code = cls(
            dimension,
            n_codewords,
            math.cos(np.interp(cap_fraction, angle_cdf, angles)),
            1,
            seed,
        )

        left, noise = np.random.default_rng(seed).standard_normal(
            (2, _TRIAL_PAIRS, dimension)
        )
        left = _l2_normalize(left)
        orthogonal = _l2_normalize(
            noise - left * (left * noise).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        hits = [
            set(zip(*(column.tolist() for column in single_code.decode(side))))
            for side in (left, right)
        ]
        collision_prob = (len({pair for pair, _ in hits[0] & hits[1]}) + 1) / (
            _TRIAL_PAIRS + 2
        )
        return replace(
            single_code,
            n_codes=math.ceil(math.log(miss_rate) / math.log(1 - collision_prob)),
        )

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids for every filter that the unit ``vectors`` pass."""
        rows, filter_ids = [], []
        batch_size = max(_SCORES_PER_BATCH // (N_BLOCKS * self.n_codewords), 1)
        for code in range(self.n_codes):
            codewords = self.codewords(code)[:, : vectors.shape[1]]
            for start in range(0, len(vectors), batch_size):
                row, direction = _list_decode(
                    vectors[start : start + batch_size] @ codewords, self.level
                )
                rows.append(start + row)
                filter_ids.append(code * self.n_codewords**N_BLOCKS + direction)
        return np.concatenate(rows), np.concatenate(filter_ids)

    def codewords(self, code: int) -> np.ndarray:
        """Return a codebook of shape (block, coordinate, codeword). A direction sums one codeword per block."""
        rng = np.random.default_rng([self.seed, 2, code])
        axes = rng.permutation(self._axes).reshape(N_BLOCKS, -1, self.dimension)
        block_codewords = _l2_normalize(
            rng.standard_normal((N_BLOCKS, self.n_codewords, axes.shape[1]))
        )
        return (block_codewords @ axes).transpose(0, 2, 1) / math.sqrt(N_BLOCKS)

    @cached_property
    def _axes(self) -> np.ndarray:
        """Random orthonormal basis, which spreads any vector evenly across the blocks."""
        return np.linalg.qr(
            np.random.default_rng([self.seed, 1]).standard_normal(
                (self.dimension, self.dimension)
            )
        )[0]


def _list_decode(scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Find all combinations of one codeword per block whose total score exceeds ``threshold``.

    ``scores`` has shape (block, row, codeword). A partial combination is pruned if it cannot exceed the
    threshold even with the best scores of the remaining blocks, so the work is proportional to the output size.
    """
    _, n_rows, n_codewords = scores.shape
    max_scores = scores.max(axis=2)
    row = np.arange(n_rows)
    total = np.zeros(n_rows)
    direction = np.zeros(n_rows, np.int64)
    for block, block_scores in enumerate(scores):
        required_score = threshold - total - max_scores[block + 1 :].sum(axis=0)[row]
        order = np.argsort(-block_scores, axis=1)
        sorted_scores = np.take_along_axis(block_scores, order, axis=1)
        # Scores lie between -1 and 1, so an offset of 8 per row allows a single binary search across all rows.
        search_keys = (8.0 * np.arange(n_rows)[:, None] - sorted_scores).ravel()
        n_candidates = (
            np.searchsorted(search_keys, 8.0 * row - required_score) - row * n_codewords
        )
        row = np.repeat(row, n_candidates)
        rank = concat_ranges(n_candidates)
        total = np.repeat(total, n_candidates) + sorted_scores[row, rank]
        direction = np.repeat(direction, n_candidates) * n_codewords + order[row, rank]
    return row, direction


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
