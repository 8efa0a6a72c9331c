"""Synthetic test data of any size with a known signal and injected data quality issues."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.frames import with_column_evaluated_once
from lintel.functions.draws import SEED, Distribution, RandomSource, clip_to_integer
from lintel.functions.missing import finite
from lintel.functions.sql import col, literal
from lintel.operators.ordering import head_rows, exact_fraction_of
from lintel.operators.sampling import ExactSampler

ROWS_PER_TASK = 2_000_000


def synthesize_table(
    spark: SparkSession,
    n_rows: int,
    columns: Mapping[str, Distribution],
    key: str = "row_id",
    seed: int = SEED,
) -> DataFrame:
    """Generate rows with keys 1 to ``n_rows``, sampling each column independently from its distribution."""
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK)
    )
    df = spark.range(1, n_rows + 1, numPartitions=n_partitions).toDF(key)
    for name, distribution in columns.items():
        df = with_column_evaluated_once(
            df, name, distribution(RandomSource(key, name, seed))
        )
    return df


def linear_target(
    df: DataFrame,
    key: str,
    intercept: float,
    weights: Mapping[str, float],
    noise_sd: float,
    bounds: tuple[float, float] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add ``signal_value``, a weighted sum treating missing values as 0, and a noisy integer ``target``."""
    terms = (
        f"{literal(float(weight))} * coalesce({finite(name)}, 0D)"
        for name, weight in weights.items()
    )
    signal = F.expr(" + ".join([literal(float(intercept)), *terms]))
    noise = RandomSource(key, "noise", seed).gaussian() * noise_sd
    return df.withColumns(
        {"signal_value": signal, "target": clip_to_integer(signal + noise, bounds)}
    )


def inject_nulls(
    df: DataFrame, key: str, fractions: Mapping[str, float], seed: int = SEED
) -> DataFrame:
    """Set exactly ``floor(fraction * n)`` random values to null in each column, sampling columns independently."""
    stream_fractions = {
        f"blank/{name}": fraction for name, fraction in fractions.items()
    }
    sampler = ExactSampler(df, key, list(stream_fractions), seed)
    null_masks = sampler.winners(
        [
            (stream, math.floor(exact_fraction_of(sampler.n_rows, fraction)))
            for stream, fraction in stream_fractions.items()
        ]
    )
    return df.withColumns(
        {
            name: F.when(~mask, col(name))
            for name, mask in zip(fractions, null_masks, strict=True)
        }
    )


def inject_duplicates(
    df: DataFrame, key: str, k: int = 30, seed: int = SEED
) -> DataFrame:
    """Append exact duplicates, including the key, of ``k`` rows sampled without replacement."""
    sampled_df = head_rows(
        df, [RandomSource(key, "copy", seed).bits(), key], k, "_place"
    )
    return df.unionByName(sampled_df.drop("_place"))
