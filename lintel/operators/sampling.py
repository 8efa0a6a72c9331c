"""Exact-size random splits, folds and shuffles that do not depend on partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.draws import SEED, RandomSource
from lintel.functions.sql import literal, quote
from lintel.operators.columns import nan_to_null
from lintel.operators.ordering import (
    with_duplicate_index,
    exact_fraction_of,
    with_row_position,
)
from lintel.operators.quantiles import OrderStatistics
from lintel.sources.scratch import materialize

TEST_FRACTION = 0.2
N_FOLDS = 5


class ExactSampler:
    """Exact-size random sampler for a table with a unique ``key``, with one ordering per named random stream.

    A sample of size ``k`` consists of the rows with the ``k`` smallest hashes. Finding the k-th hash takes a few
    scans of the key column. Membership is then a simple predicate, so no sort or join is needed.
    """

    def __init__(
        self, df: DataFrame, key: str, rng_streams: Sequence[str], seed: int = SEED
    ):
        self._draws = {
            stream: RandomSource(key, stream, seed).bits() for stream in rng_streams
        }
        self._order = OrderStatistics(
            df.select(*(bits.alias(stream) for stream, bits in self._draws.items()))
        )
        self.n_rows = self._order.n_rows

    def winners(self, samples: Sequence[tuple[str, int]]) -> list[Column]:
        """Return a membership predicate for each ``(stream, size)``. Samples from the same random stream are nested."""
        cutoff_positions = [
            (stream, min(size, self.n_rows) - 1) for stream, size in samples
        ]
        positions_by_stream = {
            stream: [pos for s, pos in cutoff_positions if s == stream and pos >= 0]
            for stream in self._draws
        }
        cutoffs = self._order.values_at(positions_by_stream)
        return [
            self._draws[s] <= cutoffs[s][pos] if pos >= 0 else F.lit(False)
            for s, pos in cutoff_positions
        ]


def random_split(
    df: DataFrame, key: str, test_size: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return an expression that is 'test' for exactly ``ceil(test_size * n)`` random rows, else 'train'."""
    sampler = ExactSampler(df, key, ["split"], seed)
    (is_test,) = sampler.winners(
        [("split", math.ceil(exact_fraction_of(sampler.n_rows, test_size)))]
    )
    return F.when(is_test, "test").otherwise("train")


def train_test_split(
    df: DataFrame, key: str, test_size: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column computed by :func:`random_split`."""
    return df.withColumn("split", random_split(df, key, test_size, seed))


def stratified_folds(
    df: DataFrame, key: str, label: str, k: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold``, from 0 to ``k - 1``. Fold sizes differ by at most one, per class and in total."""
    shuffled_df = with_row_position(
        df, [label, RandomSource(key, "fold", seed).bits(), key], "fold", materialize
    )
    return shuffled_df.withColumn("fold", F.expr(f"int(fold % {k})"))


def shuffle_rows(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``row_pos``, each row's position in a random permutation. Duplicates are positioned independently."""
    columns = [quote(name) for name in df.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    hash_expr = f"xxhash64(xxhash64({literal(f'{seed}:shuffle')}, {hash_inputs}, _copy)) AS _draw"
    hashed_df = with_duplicate_index(nan_to_null(df), "_copy").selectExpr(
        "*", hash_expr
    )
    return with_row_position(hashed_df, ["_draw", *df.columns, "_copy"]).select(
        "row_pos", *columns
    )
