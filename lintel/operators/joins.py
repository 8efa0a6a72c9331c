"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from lintel.functions.sql import col, named, quote

BROADCAST_BYTES = 64 * 2**20
BYTES_PER_FIELD = 16
ROWS_PER_SALT = 100_000
# Minimum salt bucket capacity as a fraction of all rows, so fewer than 1 / SHARE_PER_SALT keys need salting.
SHARE_PER_SALT = 1e-5


def fits_broadcast(n_rows: int, n_columns: int, text_bytes: int = 0) -> bool:
    """Return whether a flat table of the given size is within the broadcast threshold."""
    return n_rows * n_columns * BYTES_PER_FIELD + text_bytes <= BROADCAST_BYTES


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a flat table is small enough to broadcast, based on a scan rather than planner estimates."""
    text_cols = [
        quote(field.name)
        for field in table.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    n_rows, *sizes = table.selectExpr(
        "count(*)", *(f"coalesce(sum(octet_length({c})), 0)" for c in text_cols)
    ).first()
    return fits_broadcast(n_rows, len(table.columns), sum(sizes))


def lookup_join(
    df: DataFrame, table: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a flat lookup table with unique keys, using a broadcast join if it fits, else a salted join."""
    if is_broadcastable(table):
        return df.join(F.broadcast(table), on, how)
    return salted_join(df, table, on, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left shuffle join, salting hot keys to distribute their rows across tasks.

    Only the ``table`` rows for hot keys are replicated. Pass precomputed ``(on, count)`` rows for
    ``df`` as ``key_counts`` if they are cheaper to obtain than a second scan of ``df``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not '{how}'.")
    counts = df.groupBy(col(on)).count() if key_counts is None else key_counts
    n_rows, max_key_count = counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    rows_per_salt = max(ROWS_PER_SALT, math.ceil(n_rows * SHARE_PER_SALT))
    if max_key_count <= rows_per_salt:
        return df.join(table, on, how)
    hot_keys = counts.filter(f"count > {rows_per_salt}")
    salt_counts = F.broadcast(
        hot_keys.select(*named(_key=quote(on), _salts=f"ceil(count / {rows_per_salt})"))
    )

    def with_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = side_df.join(salt_counts, F.expr(f"{quote(on)} <=> _key"), "left")
        return joined_df.selectExpr(
            *map(quote, side_df.columns), f"{salt_expr} AS _salt"
        )

    # Hashing the partition ID also distributes duplicate rows and, unlike a random salt, is stable across retries.
    row_hash = f"xxhash64(spark_partition_id(), {', '.join(map(quote, df.columns))})"
    salted_df = with_salt(df, f"coalesce(pmod({row_hash}, _salts), 0L)")
    replicated_df = with_salt(table, "explode(sequence(0L, coalesce(_salts, 1L) - 1))")
    return salted_df.join(replicated_df, [on, "_salt"], how).drop("_salt")
