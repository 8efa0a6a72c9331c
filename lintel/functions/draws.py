"""Deterministic random values derived from a row's key.

``rand`` and ``sample`` depend on partitioning, so a task retry or a rerun may produce different
values. Hashing the key makes each row's value reproducible on any cluster, and different
``purpose`` strings give independent random streams.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.sql import col, literal

SEED = 42


@dataclass(frozen=True)
class RandomSource:
    """Deterministic random number generator for rows identified by the ``key`` column."""

    key: str
    purpose: str
    seed: int = SEED

    def fork(self, purpose: str) -> RandomSource:
        """Derive an independent random source for the same rows."""
        return RandomSource(self.key, f"{self.purpose}/{purpose}", self.seed)

    def bits(self) -> Column:
        """Return 64 random bits. The hash is a bijection on 64-bit integers, so integer keys never collide."""
        return F.xxhash64(
            F.xxhash64(F.lit(f"{self.seed}:{self.purpose}"), col(self.key))
        )

    def uniform(self) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (F.shiftrightunsigned(self.bits(), 12) + 0.5) / float(2**52)

    def gaussian(self) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = F.sqrt(F.log(self.fork("radius").uniform()) * -2.0)
        return radius * F.cos(self.fork("angle").uniform() * math.tau)


Distribution = Callable[[RandomSource], Column]


def clip_to_integer(value: Column, bounds: tuple[float, float] | None = None) -> Column:
    """Clip ``value`` to ``bounds``, if given, and truncate it toward zero."""
    if bounds is not None:
        value = F.least(F.greatest(value, F.lit(bounds[0])), F.lit(bounds[1]))
    return value.cast("bigint")


def normal(
    mean: float, stddev: float, bounds: tuple[float, float] | None = None
) -> Distribution:
    """Return a normal distribution whose samples are optionally clipped, then cast to integers."""
    return lambda rng: clip_to_integer(rng.gaussian() * stddev + mean, bounds)


def log_normal(log_mean: float, log_stddev: float) -> Distribution:
    """Return a log-normal distribution whose samples are cast to integers."""
    return lambda rng: clip_to_integer(F.exp(rng.gaussian() * log_stddev + log_mean))


def integers(low: int, high: int) -> Distribution:
    """Return a uniform distribution over the integers from ``low`` to ``high``, inclusive."""
    return lambda rng: F.floor(rng.uniform() * (high - low + 1)) + low


def choice(values: Sequence[Any]) -> Distribution:
    """Return a uniform distribution over ``values``."""
    return lambda rng: F.expr(literal(values))[integers(0, len(values) - 1)(rng)]


def weighted_choice(weights: Mapping[Any, int]) -> Distribution:
    """Return a weighted distribution over the keys of ``weights``. Use small integer weights, such as percentages."""
    return choice([value for value, weight in weights.items() for _ in range(weight)])


def zero_inflated(nonzero_rate: float, distribution: Distribution) -> Distribution:
    """Return a distribution that samples ``distribution`` with probability ``nonzero_rate`` and is 0 otherwise."""
    return lambda rng: F.when(
        rng.fork("present").uniform() < nonzero_rate, distribution(rng)
    ).otherwise(0)
