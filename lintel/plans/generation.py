"""Synthetic housing data with known ground truth and injected defects, for testing cleaning jobs and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.functions.draws import (
    choice,
    integers,
    log_normal,
    normal,
    weighted_choice,
    zero_inflated,
)
from lintel.operators import sampling, synthesis
from lintel.plans.housing import KEY, unique_homes
from lintel.sources.scratch import checkpoint
from lintel.sources.tables import read_table

# Distribution of each column in the synthetic table. Weights are percentages.
DISTRIBUTIONS = {
    "lot_area": log_normal(9.0, 0.5),
    "gr_liv_area": normal(1500, 400, bounds=(500, 4000)),
    "year_built": integers(1900, 2022),
    "garage_cars": weighted_choice({0: 5, 1: 15, 2: 55, 3: 20, 4: 5}),
    "overall_cond": choice([str(rating) for rating in range(1, 11)]),
    "pool_area": zero_inflated(0.03, integers(100, 799)),
}

# Ground-truth price: a base price plus dollars per unit of each feature, minus $300 per year of age as of 2023.
PRICE_RULE = {
    "intercept": 50_000 - 300 * 2023,
    "weights": {
        "overall_qual": 18_000,
        "gr_liv_area": 75,
        "total_bsmt_sf": 30,
        "garage_cars": 8_000,
        "year_built": 300,
    },
    "noise_sd": 15_000,
    "bounds": (50_000, 800_000),
}

# Fraction of values to set to null in each column, and the number of duplicate rows to inject.
NULL_FRACTIONS = {
    "overall_qual": 0.05,
    "gr_liv_area": 0.08,
    "year_built": 0.03,
    "full_bath": 0.06,
    "bedroom_abv_gr": 0.04,
}
N_DUPLICATES = 30


def synthesize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic table with one row per home and one column per distribution type."""
    n_homes = read_table(spark, data_dir, "homes").select(KEY).distinct().count()
    return synthesis.synthesize_table(spark, n_homes, DISTRIBUTIONS)


def linear_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each home's target from a known linear signal plus noise, to evaluate models against ground truth."""
    homes = unique_homes(spark, data_dir, *PRICE_RULE["weights"])
    return synthesis.linear_target(homes, KEY, **PRICE_RULE).select(
        KEY, "signal_value", "target"
    )


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate missing data by nulling an exact fraction of randomly chosen values in five fully populated columns."""
    return synthesis.inject_nulls(
        checkpoint(unique_homes(spark, data_dir, *NULL_FRACTIONS)), KEY, NULL_FRACTIONS
    )


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append exact duplicates of 30 random homes to test deduplication against a known count."""
    return synthesis.inject_duplicates(unique_homes(spark, data_dir), KEY, N_DUPLICATES)


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly reorder the raw rows with a fixed seed and assign new row positions."""
    return sampling.shuffle_rows(read_table(spark, data_dir, "homes"))
