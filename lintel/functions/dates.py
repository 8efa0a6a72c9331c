"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.sql import quote

_SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp_col: str) -> Column:
    """Convert a timestamp column to its UTC date."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({quote(timestamp_col)}) / {_SECONDS_PER_DAY})))"
    )
