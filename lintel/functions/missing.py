"""Missing-value expressions. A value is missing if it is null, or NaN in a floating-point column."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, FloatType, StructField

from lintel.functions.sql import literal, quote

MISSING_PCT_THRESHOLD = 20.0


def is_floating(field: StructField) -> bool:
    """Return whether the column has a floating-point type and can therefore hold NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def without_nan(field: StructField) -> str:
    """Return SQL that replaces NaN with null in the column."""
    name = quote(field.name)
    return f"IF(isnan({name}), NULL, {name})" if is_floating(field) else name


def is_missing(field: StructField) -> str:
    """Return a SQL predicate that is true when the column is null or NaN."""
    return f"{without_nan(field)} IS NULL"


def finite(name: str) -> str:
    """Return SQL that casts a numeric column to double, replacing NaN and infinities with null."""
    value = f"double({quote(name)})"
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def classify_missing_pct(
    missing_pct: str, threshold: float = MISSING_PCT_THRESHOLD
) -> str:
    """Return SQL that classifies a missing percentage as 'complete' (0), 'low' (up to ``threshold``) or 'high'."""
    return (
        f"CASE WHEN {missing_pct} > {literal(threshold)} THEN 'high' "
        f"WHEN {missing_pct} > 0 THEN 'low' ELSE 'complete' END"
    )
