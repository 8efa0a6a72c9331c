"""Exact, linearly interpolated quantiles for data of any size.

Spark's ``percentile`` holds all distinct values of a group in one buffer, and its approximate
variants never interpolate: they return 2 instead of 2.5 as the median of 1, 2, 3, 10.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.frames import coalesce_to_parallelism, create_small_dataframe, with_columns
from lintel.functions.missing import finite
from lintel.functions.sql import col, literal, named, literal_at, quote
from lintel.operators.ordering import running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BINS_PER_PASS = 2048
# Once at most this many candidate values remain, collect them to the driver instead of binning again.
FETCH_LIMIT = 16_384

# First-pass bins: 1024 equal-width bins for 64-bit integers, and log-scale bins that grow by 1% for doubles.
# The offset keeps the log term positive even for the smallest double, so opposite signs never share a bin.
_LEADING_BITS = "shiftright(value, 54)"
_SIGN_AND_MAGNITUDE = (
    "IF(value = 0, 0L, IF(value < 0, -1L, 1L) * floor(100 * ln(abs(value)) + 80000))"
)
_MISSING_BIN = -(2**40)
_INFINITE_BIN = _MISSING_BIN + 1


class _RankRange(NamedTuple):
    """A span of ``size`` sorted column values, starting at position ``first`` and ranging from ``low`` to ``high``."""

    column: str
    first: int
    size: int
    low: float
    high: float
    mean: float
    variance: float

    def holds(self, position: int) -> bool:
        return self.first <= position < self.first + self.size

    def known_value(self, position: int) -> float | None:
        if position == self.first or self.low == self.high:
            return self.low
        return self.high if position == self.first + self.size - 1 else None


class OrderStatistics:
    """Exact order statistics computed by histogram refinement, without sorting or shuffling rows.

    The first scan builds a histogram of each column using bins that do not depend on its range. Each later
    scan subdivides only the bins containing a requested position, narrowing the search by a factor of
    about 2,000. All columns share the scans, and only bin counts and the final candidates are collected.
    The first scan also computes missing counts, moments and value counts, so callers need no extra scans.
    """

    def __init__(self, values: DataFrame, code_cols: Sequence[str] = ()):
        """Build the initial histograms. ``values`` must be all double or all bigint; non-finite values are skipped.

        ``code_cols`` names low-cardinality, integer-valued columns, which get one bin per distinct value.
        """
        self._values = values
        self.columns = values.columns
        all_bigint = all(data_type == "bigint" for _, data_type in values.dtypes)
        bin_expr = _LEADING_BITS if all_bigint else _SIGN_AND_MAGNITUDE
        if code_cols:
            bin_expr = f"IF({literal_at([name in code_cols for name in self.columns], 'cell')}, bigint(value), {bin_expr})"
        scan_specs = [(name, 0, quote(name)) for name in self.columns]
        self._spans, self._gaps, self.n_rows = (
            self._count_bins(scan_specs, bin_expr) if scan_specs else ([], {}, None)
        )
        self._counts = Counter()
        for span in self._spans:
            self._counts[span.column] += span.size

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        code_exprs: Mapping[str, str] | None = None,
    ) -> OrderStatistics:
        """Build order statistics for any numeric columns, plus value counts for the named SQL in ``code_exprs``."""
        exprs = {**{name: quote(name) for name in columns}, **(code_exprs or {})}
        return cls(
            df.select(
                *named(**{name: f"double({expr})" for name, expr in exprs.items()})
            ),
            list(code_exprs or ()),
        )

    def count(self, column: str) -> int:
        """Return the number of finite values in the column."""
        return self._counts[column]

    def gaps(self, column: str) -> int:
        """Return the number of null or NaN values in the column."""
        return self._gaps.get(column, 0)

    def tallies(self, code_col: str) -> dict[int, int]:
        """Return the value counts of an integer-coded column."""
        return {
            int(span.low): span.size for span in self._spans if span.column == code_col
        }

    def moments(self, column: str, fill: float) -> tuple[float, float]:
        """Return the column's mean and population variance, imputing null and non-finite values with ``fill``."""
        bin_stats = [
            (span.size, span.mean - fill, span.variance)
            for span in self._spans
            if span.column == column
        ]
        bin_stats.append((self.n_rows - self.count(column), 0.0, 0.0))
        n_rows = max(self.n_rows, 1)
        shift = math.fsum(size * mean for size, mean, _ in bin_stats) / n_rows
        return (
            fill + shift,
            math.fsum(
                size * (var + (mean - shift) ** 2) for size, mean, var in bin_stats
            )
            / n_rows,
        )

    def values_at(
        self, positions: Mapping[str, Collection[int]]
    ) -> dict[str, dict[int, float]]:
        """Return each column's values at the given zero-based positions in sorted order."""
        resolved: dict[str, dict[int, float]] = {column: {} for column in positions}
        spans = [span for span in self._spans if span.column in positions]
        while spans:
            unresolved = []
            for span in spans:
                values = {
                    pos: span.known_value(pos)
                    for pos in positions[span.column]
                    if span.holds(pos)
                }
                if None in values.values():
                    unresolved.append(span)
                else:
                    resolved[span.column].update(values)
            spans = self._subdivide(unresolved) if unresolved else []
        return resolved

    def quantiles(
        self, probs: Sequence[float], columns: Sequence[str] | None = None
    ) -> dict[str, list[float | None]]:
        """Return quantiles interpolated at ``p * (n - 1)`` per column (all by default), or None for empty columns."""
        if not all(0 <= p <= 1 for p in probs):
            raise ValueError(f"Probabilities must lie between 0 and 1: {probs}")
        columns = self.columns if columns is None else columns
        positions = {
            name: [p * (self.count(name) - 1) for p in probs]
            for name in columns
            if self.count(name)
        }
        values = self.values_at(
            {
                name: {*map(math.floor, ranks), *map(math.ceil, ranks)}
                for name, ranks in positions.items()
            }
        )

        def interpolate(name: str, position: float) -> float:
            lower = values[name][math.floor(position)]
            upper = values[name][math.ceil(position)]
            return min(lower + (upper - lower) * (position % 1), upper)

        return {
            name: (
                [interpolate(name, pos) for pos in positions[name]]
                if name in positions
                else [None] * len(probs)
            )
            for name in columns
        }

    def medians(self, columns: Sequence[str] | None = None) -> dict[str, float | None]:
        """Return the median per column (all by default), or None for empty columns."""
        return {
            name: median for name, (median,) in self.quantiles([0.5], columns).items()
        }

    def _subdivide(self, spans: Sequence[_RankRange]) -> list[_RankRange]:
        """Split spans into single values or equal-width bins. A span's minimum and maximum never share a bin."""
        scan_specs = []
        for span in spans:
            value = quote(span.column)
            in_range = (
                f"{value} >= {literal(span.low)} AND {value} <= {literal(span.high)}"
            )
            scan_specs.append(
                (span.column, span.first, f"IF({in_range}, {value}, NULL)")
            )
        if sum(span.size for span in spans) <= FETCH_LIMIT:
            candidates = sorted(
                self._stack(scan_specs).filter("raw IS NOT NULL").collect()
            )
            return [
                _RankRange(
                    spans[span_idx].column, position, 1, value, value, value, 0.0
                )
                for span_idx, rows in groupby(candidates, itemgetter(0))
                for position, (_, value) in enumerate(rows, spans[span_idx].first)
            ]
        low = literal_at([s.low for s in spans], "cell")
        width = literal_at([s.high - s.low for s in spans], "cell")
        subspans, *_ = self._count_bins(
            scan_specs, f"floor((value - {low}) / {width} * {BINS_PER_PASS})"
        )
        return subspans

    def _stack(self, scan_specs: Sequence[tuple[str, int, str]]) -> DataFrame:
        return self._values.selectExpr(
            f"posexplode(array({', '.join(expr for *_, expr in scan_specs)})) AS (cell, raw)"
        )

    def _count_bins(
        self, scan_specs: Sequence[tuple[str, int, str]], bin_expr: str
    ) -> tuple[list[_RankRange], dict[str, int], int]:
        """Bin each ``(column, start position, value SQL)`` in one scan. Return bins, missing counts and row count."""
        sentinel_bin = (
            f"IF(abs(double(raw)) = double('inf'), {_INFINITE_BIN}, {_MISSING_BIN})"
        )
        agg_exprs = {
            "low": "min(value)",
            "high": "max(value)",
            "mean": "avg(value)",
            "variance": "var_pop(value)",
        }
        bins = (
            self._stack(scan_specs)
            .selectExpr("*", "IF(abs(double(raw)) < double('inf'), raw, NULL) AS value")
            .groupBy("cell", F.expr(f"coalesce({bin_expr}, {sentinel_bin}) AS bin"))
            .agg(*named(size="count(*)", **agg_exprs))
            .collect()
        )
        next_position = [start for _, start, _ in scan_specs]
        spans = []
        for spec_idx, _, size, low, high, mean, variance in sorted(
            row for row in bins if row.low is not None
        ):
            # Clamp the mean so that floating-point error cannot shift it when all values are equal.
            mean = min(max(mean, low), high)
            spans.append(
                _RankRange(
                    scan_specs[spec_idx][0],
                    next_position[spec_idx],
                    size,
                    low,
                    high,
                    mean,
                    variance,
                )
            )
            next_position[spec_idx] += size
        missing_counts = {
            scan_specs[row.cell][0]: row.size for row in bins if row.bin == _MISSING_BIN
        }
        return spans, missing_counts, sum(row.size for row in bins if row.cell == 0)


def quantiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[float]
) -> DataFrame:
    """Return one ``(column_name, pct, n_values, quantile_value)`` row per column and percentile."""
    statistics = OrderStatistics.of(df, columns)
    quantiles_by_column = statistics.quantiles([pct / 100 for pct in percents])
    rows = [
        (name, pct, statistics.count(name), value)
        for name in columns
        for pct, value in zip(percents, quantiles_by_column[name], strict=True)
    ]
    return create_small_dataframe(
        df.sparkSession,
        rows,
        "column_name string, pct double, n_values bigint, quantile_value double",
    )


def group_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    probs: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return ``n_values`` and one exact quantile column per entry of ``probs`` for each group with finite values.

    Scales to any number of groups and to groups of any size.
    """
    keys = [col(name) for name in by]
    values = df.select(*keys, *named(_value=finite(column))).filter(
        "_value IS NOT NULL"
    )
    counts = values.groupBy(*keys, "_value").agg(*named(_n="count(*)"))

    def build_quantile_expr(p: float) -> str:
        position = f"{literal(p)} * (_n_total - 1)"
        lower, upper = (
            f"max(IF(_n_before <= {round_fn}({position}), _value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"least({lower} + ({upper} - {lower}) * max({position} - floor({position})), {upper})"

    agg_exprs = named(
        n_values="sum(_n)",
        **{name: build_quantile_expr(p) for name, p in probs.items()},
    )
    return running_totals(counts, by, ["_value"], ["_n"]).groupBy(*keys).agg(*agg_exprs)


def approx_group_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probs: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles per group and column with finite values, with rank error at most ``rank_error * n``.

    One scan builds mergeable sketches, so only sketches are shuffled. Their accuracy is set higher
    than requested, because merging them adds error.
    """
    accuracy = math.ceil(4 / rank_error)
    keys = [col(name) for name in by]
    summary_structs = ", ".join(
        f"struct({literal(name)} AS column_name, count({finite(name)}) AS n_values, "
        f"percentile_approx({finite(name)}, {literal(list(probs.values()))}, {accuracy}) AS _found)"
        for name in columns
    )
    return (
        coalesce_to_parallelism(df)
        .groupBy(*keys)
        .agg(*named(_summaries=f"array({summary_structs})"))
        .select(*keys, F.inline("_summaries"))
        .filter("n_values > 0")
        .select(
            *keys,
            "column_name",
            "n_values",
            *named(**{name: f"_found[{i}]" for i, name in enumerate(probs)}),
        )
    )


def with_quantile_bins(
    df: DataFrame,
    bin_cols: Mapping[str, str],
    n_bins: int,
    reference_df: DataFrame | None = None,
) -> DataFrame:
    """Add an ordinal bin index for each double column in ``bin_cols``, which maps input to output names.

    Cut points are approximate quantiles of ``reference_df`` (``df`` by default). Each odd bin contains a
    single cut point. Each even bin contains the values between two cut points, which make up less than
    ``2 / n_bins`` of the values in ``reference_df``. A frequent value therefore always gets its own bin.
    """
    probs = [step / n_bins for step in range(n_bins + 1)]
    approx_quantiles = coalesce_to_parallelism(
        df if reference_df is None else reference_df
    ).approxQuantile(list(bin_cols), probs, 1 / (4 * n_bins))
    all_splits = []
    for cuts in approx_quantiles:
        splits = [-math.inf]
        for cut in sorted(cuts or [0.0]):
            if cut > splits[-1]:
                splits += [cut + 0.0, math.nextafter(cut, math.inf)]
        all_splits.append([*splits, math.inf])
    zero_normalized_df = with_columns(
        df, {name: f"{quote(name)} + 0D" for name in bin_cols}
    )
    bucketizer = Bucketizer(
        splitsArray=all_splits,
        inputCols=list(bin_cols),
        outputCols=list(bin_cols.values()),
    )
    return bucketizer.transform(zero_normalized_df)
