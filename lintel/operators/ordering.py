"""Global row positions, ranks and running totals.

An unpartitioned window moves all rows to a single task, and a window partitioned by group has the same
problem with large groups. These operators range-partition on the full sort key instead, which splits
large groups across tasks. Only one subtotal per range is combined centrally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lintel.frames import coalesce_to_parallelism
from lintel.functions.missing import without_nan
from lintel.functions.sql import col, named, literal_at, quote
from lintel.operators.joins import lookup_join
from lintel.operators.sorted_runs import (
    BLOCK,
    GROUP,
    PLACE,
    RUN,
    total_column_names,
    totals_within_runs,
)
from lintel.sources.scratch import checkpoint

Order = Sequence[str | Column]

TOP_K_LIMIT = 10_000
COPIES_PER_CHUNK = 10_000

_BLOCK_BITS = 20
# monotonically_increasing_id stores the per-partition row number in the lower 33 bits and the partition ID above them.
_ROW_BITS = 33


def with_block_id(df: DataFrame, order_by: Order) -> DataFrame:
    """Add an ascending ``_block`` ID that splits the sorted table into blocks of at most 2**20 rows."""
    return _with_monotonic_id(df, order_by, PLACE).withColumn(
        BLOCK, F.shiftright(PLACE, _BLOCK_BITS)
    )


def with_row_position(
    df: DataFrame,
    order_by: Order,
    name: str = "row_pos",
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add consecutive zero-based positions ordered by ``order_by``, which must uniquely identify each row.

    ``keep`` is the function used to materialize the sorted rows.
    """
    indexed_df = keep(_with_monotonic_id(df, order_by, name))
    partition_id = f"int(shiftright({quote(name)}, {_ROW_BITS}))"
    sizes = dict(indexed_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0)
    )
    return indexed_df.withColumn(
        name,
        F.expr(
            f"{literal_at(offsets, partition_id)} + ({quote(name)} & {2**_ROW_BITS - 1})"
        ),
    )


def with_rank(df: DataFrame, order_by: Order, name: str) -> DataFrame:
    """Add one-based row numbers to a table of any size."""
    return with_row_position(df, order_by, name).withColumn(
        name, F.expr(f"int({quote(name)} + 1)")
    )


def rank_report(report: DataFrame, order_by: Order, name: str) -> DataFrame:
    """Add one-based row numbers to a small report whose size is bounded by the schema or a limit."""
    return report.withColumn(
        name, F.row_number().over(Window.orderBy(*_sort_keys(order_by)))
    )


def group_key(by: Sequence[str]) -> str:
    """Return SQL for a non-null string key that uniquely identifies each ``by`` group."""
    json_options = "map('timestampFormat', 'G y-M-d H:m:s.SSSSSSXXXXX', 'timestampNTZFormat', 'G y-M-d H:m:s.SSSSSS')"
    return (
        f"to_json(struct({', '.join(map(quote, by))}), {json_options})" if by else "''"
    )


def running_totals(
    counts: DataFrame, by: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add each count column's exclusive running sum, total and next value within each group.

    The new columns are ``<column>_before``, ``<column>_total`` and ``<column>_next``. ``by`` and
    ``order_by`` together must form a unique key, as they do in a table of value counts.

    Sums are computed locally within each sorted block. Only groups that cross a block boundary need
    adjusting, so at most two subtotals per block are joined back.
    """
    sorted_df = checkpoint(with_block_id(counts, [*by, *order_by])).withColumn(
        GROUP, F.expr(group_key(by))
    )
    schema = StructType(
        [
            *sorted_df.schema,
            *(StructField(name, LongType()) for name in total_column_names(columns)),
        ]
    )
    local_totals = sorted_df.mapInArrow(
        partial(totals_within_runs, columns=columns), schema
    )

    total_exprs = []
    for name in columns:
        total_exprs += [
            f"{name}_before + coalesce({name}_carried, 0) AS {name}_before",
            f"coalesce({name}_whole, {name}_total) AS {name}_total",
            f"coalesce({name}_next, {name}_beyond) AS {name}_next",
        ]
    offsets = checkpoint(_cross_block_offsets(sorted_df, by, columns))
    return lookup_join(local_totals, offsets, RUN, "left").selectExpr(
        *map(quote, counts.columns), *total_exprs
    )


def head_rows(
    df: DataFrame, order_by: Order, n: int = 5, name: str = "row_pos"
) -> DataFrame:
    """Return the first ``n`` rows with their positions, avoiding a full sort when ``n`` is small."""
    if n <= TOP_K_LIMIT:
        head_df = rank_report(
            coalesce_to_parallelism(df).orderBy(*_sort_keys(order_by)).limit(n),
            order_by,
            name,
        )
        return head_df.withColumn(name, F.expr(f"bigint({quote(name)} - 1)"))
    return _with_tiebroken_position(df, order_by, name).filter(col(name) < n)


def take_rows(
    df: DataFrame,
    order_by: Order,
    positions: Sequence[int] | None = None,
    fraction: float | None = None,
) -> DataFrame:
    """Return the rows at ``positions``, or the first ``fraction`` of all rows, with their ``row_pos``."""
    if (positions is None) == (fraction is None):
        raise ValueError("Give either positions or a fraction.")
    if positions is None:
        return head_rows(
            df, order_by, math.floor(exact_fraction_of(df.count(), fraction))
        )
    return head_rows(df, order_by, max(positions, default=-1) + 1).filter(
        F.col("row_pos").isin(list(positions))
    )


def top_k(
    df: DataFrame,
    by: str,
    k: int | None = None,
    ascending: bool = False,
    absolute: bool = False,
    tie_break: Order = (),
    name: str = "place",
) -> DataFrame:
    """Return the ``k`` rows (all by default) with the largest or smallest values, ranking nulls and NaNs last."""
    value = F.expr(without_nan(df.schema[by]))
    value = F.abs(value) if absolute else value
    order_by = [
        value.asc_nulls_last() if ascending else value.desc_nulls_last(),
        *tie_break,
    ]
    ranked_df = (
        _with_tiebroken_position(df, order_by, name)
        if k is None
        else head_rows(df, order_by, k, name)
    )
    return ranked_df.withColumn(name, col(name) + 1)


def with_duplicate_index(df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based index within each set of duplicate rows.

    Duplicates are counted, then exploded in chunks distributed across the cluster, so a heavily
    duplicated row is never processed by a single task.
    """
    columns = [quote(column) for column in df.columns]
    counts = df.groupBy(*columns).agg(*named(_copies="count(*)"))
    single_chunk_df = counts.filter(f"_copies <= {COPIES_PER_CHUNK}").selectExpr(
        "*", "0L AS _first"
    )
    multi_chunk_df = counts.filter(f"_copies > {COPIES_PER_CHUNK}").selectExpr(
        "*", f"explode(sequence(0L, _copies - 1, {COPIES_PER_CHUNK}L)) AS _first"
    )
    indices = f"sequence(_first, least(_first + {COPIES_PER_CHUNK}, _copies) - 1)"
    chunks = single_chunk_df.unionByName(multi_chunk_df.repartition("_first", *columns))
    return chunks.selectExpr(*columns, f"explode({indices}) AS {quote(name)}")


def exact_fraction_of(n_rows: int, fraction: float) -> Fraction:
    """Return ``n_rows * fraction`` without floating-point error, so that 0.29 of 100 is exactly 29."""
    return n_rows * Fraction(str(fraction))


def _cross_block_offsets(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the running-sum offset, group total and next value for each run of a group that spans blocks."""
    run_totals = df.groupBy(*map(col, by), BLOCK).agg(
        F.min(PLACE).alias(RUN),
        *named(**{name: f"sum({name})" for name in columns}),
        *named(**{f"{name}_first": f"min_by({name}, {PLACE})" for name in columns}),
    )
    partition_clause = f"PARTITION BY {', '.join(map(quote, by))}" if by else ""
    over_clause = f"OVER ({partition_clause} ORDER BY {BLOCK})"
    window_exprs = [f"count(*) OVER ({partition_clause}) AS _runs"]
    for name in columns:
        window_exprs += [
            f"sum({name}) {over_clause} - {name} AS {name}_carried",
            f"sum({name}) OVER ({partition_clause}) AS {name}_whole",
            f"lead({name}_first) {over_clause} AS {name}_beyond",
        ]
    return run_totals.selectExpr(RUN, *window_exprs).filter("_runs > 1")


def _with_tiebroken_position(df: DataFrame, order_by: Order, name: str) -> DataFrame:
    """Add row positions for a non-unique sort key, breaking ties on all columns and a duplicate index."""
    return with_row_position(
        with_duplicate_index(df, "_copy"), [*order_by, *df.columns, "_copy"], name
    ).drop("_copy")


def _with_monotonic_id(df: DataFrame, order_by: Order, name: str) -> DataFrame:
    """Range-partition and sort the rows, then add a monotonically increasing ID with gaps between partitions."""
    keys = _sort_keys(order_by)
    return (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(name, F.monotonically_increasing_id())
    )


def _sort_keys(order_by: Order) -> list[Column]:
    return [col(key) if isinstance(key, str) else key for key in order_by]
