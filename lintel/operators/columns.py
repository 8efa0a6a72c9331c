"""Helpers for selecting columns by type and unpivoting them to long format."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType, StructField

from lintel.frames import with_columns
from lintel.functions.missing import finite, is_floating, without_nan
from lintel.functions.sql import col, literal, quote


def column_kind(field: StructField) -> str:
    """Return 'numeric' for numeric types, 'categorical' for strings, and 'other' for any other type."""
    if isinstance(field.dataType, NumericType):
        return "numeric"
    return "categorical" if isinstance(field.dataType, StringType) else "other"


def columns_of_kind(
    df: DataFrame, kind: str, exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the columns of the given kind, in schema order."""
    return [
        field.name
        for field in df.schema
        if column_kind(field) == kind and field.name not in exclude
    ]


def select_by_type(
    df: DataFrame, kind: str, exclude: Collection[str] = ()
) -> DataFrame:
    """Select the columns of the given kind, such as 'numeric' or 'categorical'."""
    return df.select(*map(col, columns_of_kind(df, kind, exclude)))


def drop_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop columns by exact name, ignoring unknown names."""
    return df.select(*(col(name) for name in df.columns if name not in names))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return with_columns(
        df,
        {field.name: without_nan(field) for field in df.schema if is_floating(field)},
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], *id_exprs: str
) -> DataFrame:
    """Unpivot the numeric ``columns`` into ``(ordinal, value)`` rows, retaining ``id_exprs``.

    ``ordinal`` is the index in ``columns``; non-finite values become null. Grouping by ``ordinal``
    aggregates any number of columns in one scan while keeping the generated code small.
    """
    return df.selectExpr(
        *id_exprs,
        f"posexplode(array({', '.join(map(finite, columns))})) AS (ordinal, value)",
    )


def unpivot_categorical_columns(
    df: DataFrame, columns: Sequence[str], *id_exprs: str
) -> DataFrame:
    """Unpivot the string ``columns`` into ``(column_name, level)`` rows, retaining ``id_exprs``."""
    stack_args = ", ".join(f"{literal(name)}, {quote(name)}" for name in columns)
    return df.selectExpr(
        *id_exprs, f"stack({len(columns)}, {stack_args}) AS (column_name, level)"
    )
