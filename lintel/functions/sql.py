"""Helpers for building SQL expression strings.

Operators that emit one expression per column or per fitted value build them as SQL strings, so a
wide projection costs one JVM call instead of several per column.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"[\w .,-]*", re.ASCII)
_STRINGS_PER_BUCKET = 8


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> str:
    """Convert a Python scalar or sequence of scalars to a SQL literal with exactly the same value."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, int):
        return f"({value}L)"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    return f"array({', '.join(map(literal, value))})"


def literal_at(values: Sequence[Any], index: str) -> str:
    """Return SQL for the element of the literal array ``values`` at the zero-based ``index`` expression."""
    return f"{literal(values)}[{index}]"


def literal_position(strings: Sequence[str], value: str) -> str:
    """Return SQL for the one-based position of the ``value`` expression in ``strings``, or 0 if not found.

    Spark scans both arrays and maps linearly, so the strings are bucketed into small maps by CRC32.
    """
    buckets: list[list[str]] = [
        [] for _ in range(math.ceil(len(strings) / _STRINGS_PER_BUCKET))
    ]
    for position, string in enumerate(strings, start=1):
        buckets[zlib.crc32(string.encode()) % len(buckets)].append(
            f"{literal(string)}, {position}"
        )
    maps = ", ".join(f"map({', '.join(entries)})" for entries in buckets)
    return f"coalesce(array({maps})[int(coalesce(crc32({value}), 0) % {len(buckets)})][{value}], 0)"


def col(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as nested field access."""
    return F.expr(quote(name))


def named(**expressions: str) -> list[Column]:
    """Build aliased columns from ``name="SQL expression"`` arguments."""
    return [F.expr(f"{expr} AS {quote(name)}") for name, expr in expressions.items()]


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percent(part: str, total: str) -> str:
    """Return SQL for ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return f"try_divide(100D * ({part}), {total})"


def settled(statistic: str) -> str:
    """Return SQL that rounds off floating-point summation error, so that equal statistics tie when ranked."""
    return f"round({statistic}, 10)"
