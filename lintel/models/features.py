"""Encode table columns as standardised feature vectors."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import astuple, dataclass, replace

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.frames import create_small_dataframe
from lintel.functions.missing import finite
from lintel.functions.sql import col, literal, literal_at, literal_position, quote
from lintel.operators.columns import columns_of_kind
from lintel.operators.encoding import fit_indicators
from lintel.operators.quantiles import OrderStatistics

_TABLE_SCHEMA = "position int, feature string, column_name string, level string, fill double, mean double, deviation double"


@dataclass(frozen=True)
class Feature:
    """A numeric column, or a one-hot indicator if ``level`` is set, with its imputation and scaling parameters."""

    name: str
    column: str
    level: str | None = None
    fill: float = 0.0
    mean: float = 0.0
    deviation: float = 1.0

    def scale(self, value: float) -> float:
        """Standardise a raw value."""
        return (value - self.mean) / self.deviation

    @property
    def filled_sql(self) -> str:
        """SQL expression for a numeric feature with missing values imputed."""
        return f"coalesce({finite(self.column)}, {literal(self.fill)})"

    @property
    def scaled_sql(self) -> str:
        """SQL expression for a numeric feature, imputed and standardised."""
        return (
            f"(({self.filled_sql} - {literal(self.mean)}) / {literal(self.deviation)})"
        )


@dataclass(frozen=True)
class Encoder:
    """Median imputation, one-hot encoding and scaling as a single projection using fitted constants.

    Applying it requires no joins or statistics over the new rows, so it works on streaming DataFrames and
    each row is encoded independently. Nulls and unseen levels activate no indicator. Numeric features come
    first, followed by the indicators grouped by column.
    """

    features: tuple[Feature, ...]

    @classmethod
    def discover(cls, df: DataFrame, exclude: Collection[str] = ()) -> Encoder:
        """Infer unscaled features from ``df``: its numeric columns, then indicators for its categorical columns."""
        numeric = [
            Feature(name, name) for name in columns_of_kind(df, "numeric", exclude)
        ]
        indicators = fit_indicators(df, columns_of_kind(df, "categorical", exclude))
        return cls(
            (
                *numeric,
                *(
                    Feature(indicator.name, indicator.column, indicator.level)
                    for indicator in indicators
                ),
            )
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Encoder:
        """Load an encoder from the output of :meth:`to_table`."""
        return cls(tuple(Feature(*row[1:]) for row in sorted(table.collect())))

    @property
    def names(self) -> list[str]:
        """The feature names in vector order."""
        return [feature.name for feature in self.features]

    @property
    def columns(self) -> set[str]:
        """The source columns of the features."""
        return {feature.column for feature in self.features}

    @property
    def numbers(self) -> list[Feature]:
        """The numeric features."""
        return [feature for feature in self.features if feature.level is None]

    @property
    def indicators(self) -> dict[str, list[Feature]]:
        """The indicator features, grouped by categorical column."""
        by_column: dict[str, list[Feature]] = {}
        for feature in self.features:
            if feature.level is not None:
                by_column.setdefault(feature.column, []).append(feature)
        return by_column

    def active_indicator(self, column: str) -> str:
        """Return SQL for the 1-based index of a column's active indicator, or 0 if none is active."""
        return literal_position(
            [feature.level for feature in self.indicators[column]], quote(column)
        )

    def without(self, names: Collection[str]) -> Encoder:
        """Return a copy of the encoder without the named features."""
        return Encoder(
            tuple(feature for feature in self.features if feature.name not in names)
        )

    def fit(self, train: DataFrame) -> Encoder:
        """Return an encoder fitted with the exact medians, means and population standard deviations of ``train``."""
        return self.fit_to(self.summarise(train))

    def summarise(self, train: DataFrame) -> OrderStatistics:
        """Compute the statistics needed for fitting in a single scan. Exact medians may require a second scan."""
        codes = {column: self.active_indicator(column) for column in self.indicators}
        return OrderStatistics.of(
            train, [feature.column for feature in self.numbers], codes
        )

    def fit_to(self, statistics: OrderStatistics) -> Encoder:
        """Return an encoder fitted with the statistics from :meth:`summarise`."""
        medians = statistics.medians([feature.column for feature in self.numbers])
        fitted = []
        for feature in self.numbers:
            fill_value = medians[feature.column] or 0.0
            mean, variance = statistics.moments(feature.column, fill_value)
            fitted.append(
                replace(
                    feature,
                    fill=fill_value,
                    mean=mean,
                    deviation=math.sqrt(variance) or 1.0,
                )
            )
        for column, features in self.indicators.items():
            level_counts = statistics.tallies(column)
            for code, feature in enumerate(features, start=1):
                frequency = level_counts.get(code, 0) / max(statistics.n_rows, 1)
                fitted.append(
                    replace(
                        feature,
                        mean=frequency,
                        deviation=math.sqrt(frequency * (1 - frequency)) or 1.0,
                    )
                )
        return Encoder(tuple(fitted))

    def vectorize(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a sparse vector column of imputed numeric features and 0/1 indicators for the learners.

        Centring would make the vectors dense, so scaling is left to the learners that need it.
        """
        numeric_cols = {
            f"_number{i}": F.expr(feature.filled_sql)
            for i, feature in enumerate(self.numbers)
        }
        code_cols = {}
        for i, (column, features) in enumerate(self.indicators.items()):
            # The last code means no active indicator. Setting the cardinality in metadata saves OneHotEncoder a scan.
            code = F.expr(
                f"pmod({self.active_indicator(column)} - 1, {len(features) + 1})"
            )
            metadata = {"ml_attr": {"type": "nominal", "num_vals": len(features) + 1}}
            code_cols[f"_code{i}"] = code.alias(f"_code{i}", metadata=metadata)
        one_hot_cols = [f"{code}_flags" for code in code_cols]
        prepared = df.withColumns(numeric_cols).select("*", *code_cols.values())
        if code_cols:
            prepared = (
                OneHotEncoder(inputCols=list(code_cols), outputCols=one_hot_cols)
                .fit(prepared)
                .transform(prepared)
            )
        assembled = VectorAssembler(
            inputCols=[*numeric_cols, *one_hot_cols], outputCol=output_col
        ).transform(prepared)
        return assembled.select(
            *map(col, df.columns),
            col(output_col).alias(output_col, metadata={"ml_attr": {}}),
        )

    def encode(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the standardised features as a dense ``array<double>`` column."""
        arrays = [f"array({', '.join(feature.scaled_sql for feature in self.numbers)})"]
        index_exprs = []
        for i, (column, features) in enumerate(self.indicators.items()):
            off, on = (
                [feature.scale(value) for feature in features] for value in (0, 1)
            )
            index_exprs.append(f"{self.active_indicator(column)} AS _active{i}")
            arrays.append(
                f"transform({literal(off)}, (off, at) -> IF(at + 1 = _active{i}, {literal_at(on, 'at')}, off))"
            )
        # Compute the active indices in a generator (inline) so they are not re-evaluated for every indicator.
        indexed = (
            df.selectExpr("*", f"inline(array(struct({', '.join(index_exprs)})))")
            if index_exprs
            else df
        )
        return indexed.selectExpr(
            *map(quote, df.columns),
            f"concat({', '.join(arrays)}) AS {quote(output_col)}",
        )

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace the numeric columns with their imputed and standardised values."""
        scaled = {feature.column: feature.scaled_sql for feature in self.numbers}
        return df.selectExpr(
            *(
                f"{scaled.get(name, quote(name))} AS {quote(name)}"
                for name in df.columns
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its position, name, source, fill value, mean and standard deviation."""
        return create_small_dataframe(
            spark,
            [(i, *astuple(feature)) for i, feature in enumerate(self.features)],
            _TABLE_SCHEMA,
        )
