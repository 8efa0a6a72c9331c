"""Strict parsing of numeric strings.

A plain cast is too lenient: it parses '5d' and '7200f' as numbers and 'nan' as NaN. These
expressions cast only strings that match a numeric pattern, and return null for everything else.
"""

from __future__ import annotations

import math

from lintel.functions.sql import literal

INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_integer(expr: str, data_type: str = "bigint") -> str:
    """Return SQL that parses optionally signed ASCII digits as ``data_type``, or null if invalid or on overflow."""
    return (
        f"IF({expr} RLIKE r'{INTEGER_PATTERN}', try_cast({expr} AS {data_type}), NULL)"
    )


def parse_decimal(expr: str, abs_limit: float = math.inf) -> str:
    """Return SQL that parses decimal or scientific notation as a double, or null unless ``abs(value) < abs_limit``."""
    value = f"try_cast({expr} AS double)"
    return f"IF({expr} RLIKE r'{DECIMAL_PATTERN}' AND abs({value}) < {literal(abs_limit)}, {value}, NULL)"
