"""Dictionary encoding, one-hot encoding and label binarisation.

Category levels are compared exactly and sorted by Unicode code point, so case, accents and whitespace are significant.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.frames import append_null_row
from lintel.functions.missing import finite
from lintel.functions.sql import col, literal, named, quote
from lintel.operators.columns import unpivot_categorical_columns
from lintel.operators.joins import lookup_join
from lintel.operators.ordering import running_totals
from lintel.operators.quantiles import OrderStatistics
from lintel.sources.scratch import checkpoint


@dataclass(frozen=True)
class Indicator:
    """A 0/1 indicator feature for one level of a categorical column."""

    column: str
    level: str
    code: int

    @property
    def name(self) -> str:
        """The name used in reports."""
        return f"{self.column}_{self.level}"

    @property
    def storage_name(self) -> str:
        """A portable column name. The code prevents collisions between levels differing only in case or punctuation."""
        slug = re.sub(r"[^a-z0-9]+", "_", self.level.lower()).strip("_")
        return f"{self.column}_{self.code}_{slug}"

    @property
    def sql(self) -> str:
        """A SQL expression that is 1 for rows with this level and 0 otherwise, including nulls and unseen levels."""
        return f"int({quote(self.column)} <=> {literal(self.level)})"


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``(column_name, level, n_rows)`` row per column and distinct non-null value."""
    unpivoted_df = unpivot_categorical_columns(df, columns).filter("level IS NOT NULL")
    return unpivoted_df.groupBy("column_name", "level").agg(*named(n_rows="count(*)"))


def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build each column's dictionary of sorted levels and zero-based codes. Supports high-cardinality columns."""
    levels_df = level_counts(df, columns).selectExpr("*", "1L AS levels")
    indexed_df = running_totals(levels_df, ["column_name"], ["level"], ["levels"])
    return indexed_df.selectExpr(
        "column_name", "level", "int(levels_before) AS code", "n_rows"
    )


def encode_categories(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Dictionary-encode the categorical columns and return the encoded DataFrame and its dictionary."""
    dictionary_df = checkpoint(category_levels(df, columns))
    encoded_df = df
    for name in columns:
        lookup_df = dictionary_df.filter(F.col("column_name") == name).select(
            *named(**{name: "level"}, _code="code")
        )
        encoded_df = (
            lookup_join(encoded_df, lookup_df, name, "left")
            .withColumn(name, F.col("_code"))
            .drop("_code")
        )
    return encoded_df.select(*map(col, df.columns)), dictionary_df


def column_footprint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each string column's UTF-8 size in bytes with its encoded size (a dictionary plus one code per row)."""
    unpivoted_df = unpivot_categorical_columns(
        append_null_row(df.selectExpr("*", "1 AS _row")), columns, "_row"
    )
    levels_df = unpivoted_df.groupBy("column_name", "level").agg(
        *named(n_rows="count(_row)")
    )
    code_bytes = "CASE WHEN count(level) < 127 THEN 1 WHEN count(level) < 32767 THEN 2 ELSE 4 END"
    level_bytes = "bigint(coalesce(octet_length(level), 0))"
    sizes_df = levels_df.groupBy("column_name").agg(
        *named(
            n_levels="count(level)",
            plain_bytes=f"sum({level_bytes} * n_rows)",
            encoded_bytes=f"sum({level_bytes}) + sum(n_rows) * {code_bytes}",
        )
    )
    return sizes_df.selectExpr(
        "*", "100 * (1 - try_divide(encoded_bytes, plain_bytes)) AS saved_pct"
    )


def fit_indicators(
    df: DataFrame, columns: Sequence[str], drop_first: bool = True
) -> list[Indicator]:
    """Return one indicator per level, ordered by column and level. ``drop_first`` omits each redundant first level."""
    if not columns:
        return []
    observed_levels = level_counts(df, columns).select("column_name", "level").collect()
    return [
        Indicator(column, level, code)
        for column in columns
        for code, level in enumerate(
            sorted(level for name, level in observed_levels if name == column)
        )
        if code > 0 or not drop_first
    ]


def one_hot(
    df: DataFrame, columns: Sequence[str], indicators: Sequence[Indicator] | None = None
) -> DataFrame:
    """Replace categorical columns with one-hot columns appended at the end, fitting ``indicators`` if not provided."""
    indicators = fit_indicators(df, columns) if indicators is None else indicators
    passthrough_cols = (quote(name) for name in df.columns if name not in columns)
    return df.selectExpr(
        *passthrough_cols,
        *(
            f"{indicator.sql} AS {quote(indicator.storage_name)}"
            for indicator in indicators
        ),
    )


def above_median(df: DataFrame, target: str) -> tuple[Column, float | None]:
    """Return a 0/1 expression for whether ``target`` is strictly above its exact median, along with the median."""
    median = OrderStatistics.of(df, [target]).medians()[target]
    return F.expr(f"int({finite(target)} > {literal(median)})"), median


def label_above_median(df: DataFrame, target: str) -> DataFrame:
    """Add a ``label`` column computed by :func:`above_median`; rows with a missing target get a null label."""
    label, _ = above_median(df, target)
    return df.withColumn("label", label)
