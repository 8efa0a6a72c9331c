"""Missing-value profiling and imputation, deduplication, and string-to-number coercion."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.concurrency import run_jobs
from lintel.frames import create_small_dataframe, with_columns
from lintel.functions.missing import (
    MISSING_PCT_THRESHOLD,
    classify_missing_pct,
    is_missing,
    without_nan,
)
from lintel.functions.numbers import parse_decimal
from lintel.functions.sql import col, literal, named, percent, literal_at, quote
from lintel.operators.columns import columns_of_kind, nan_to_null
from lintel.operators.ordering import rank_report, with_row_position
from lintel.operators.quantiles import OrderStatistics
from lintel.sources.scratch import materialize

# Maps each column to its fill value; None leaves its missing values unfilled.
FillValues = dict[str, float | None]

# Strings are parsed as numbers only below this magnitude, so the truncated value always fits in a bigint.
MAX_COERCED_MAGNITUDE = 1e18


def count_missing(
    df: DataFrame, by: Sequence[str] = (), threshold: float = MISSING_PCT_THRESHOLD
) -> DataFrame:
    """Return ``n_rows``, ``n_missing``, ``missing_pct`` and ``policy`` for each group and non-grouping column.

    Uses a single aggregation for all columns and also supports streaming DataFrames.
    """
    fields = [field for field in df.schema if field.name not in by]
    group_cols = [col(name) for name in by]
    missing_counts_sql = ", ".join(f"count_if({is_missing(field)})" for field in fields)
    missing_pct = percent("n_missing", "n_rows")
    return (
        df.groupBy(*group_cols)
        .agg(*named(n_rows="count(*)", _gaps=f"array({missing_counts_sql})"))
        .select(
            *group_cols, "n_rows", F.expr("posexplode(_gaps) AS (ordinal, n_missing)")
        )
        .select(
            *group_cols,
            "ordinal",
            *named(column_name=literal_at([field.name for field in fields], "ordinal")),
            "n_rows",
            "n_missing",
            *named(
                missing_pct=missing_pct,
                policy=classify_missing_pct(missing_pct, threshold),
            ),
        )
    )


def null_report(df: DataFrame, threshold: float = MISSING_PCT_THRESHOLD) -> DataFrame:
    """Return each column's missing count, percentage and policy, ranked by descending missing count."""
    ranked_df = rank_report(
        count_missing(df, threshold=threshold),
        [F.desc("n_missing"), "ordinal"],
        "missing_rank",
    )
    return ranked_df.drop("ordinal", "n_rows")


def null_policy(
    df: DataFrame, threshold: float = MISSING_PCT_THRESHOLD
) -> dict[str, str]:
    """Classify each column by its missing values: 'complete' (none), 'low' (few) or 'high' (too many to impute)."""
    return dict(
        count_missing(df, threshold=threshold).select("column_name", "policy").collect()
    )


def null_drift(
    before_df: DataFrame, after_df: DataFrame, decimals: int = 4
) -> DataFrame:
    """Return the columns whose rounded missing percentage differs between two versions of a table."""

    def get_missing_pct(df: DataFrame, alias: str) -> DataFrame:
        return count_missing(df).select(
            "column_name", F.bround("missing_pct", decimals).alias(alias)
        )

    joined_df = get_missing_pct(before_df, "pct_before").join(
        get_missing_pct(after_df, "pct_after"), "column_name"
    )
    return joined_df.select(
        "*", *named(pct_change=f"bround(pct_after - pct_before, {decimals})")
    ).filter("pct_change != 0")


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Fill missing values in numeric columns, casting each filled column to double."""
    fields = {field.name: field for field in df.schema}
    fill_exprs = {
        name: f"coalesce(double({without_nan(fields[name])}), {literal(value)})"
        for name, value in fill_values.items()
    }
    return with_columns(df, fill_exprs)


def impute_median(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    threshold: float = MISSING_PCT_THRESHOLD,
) -> DataFrame:
    """Impute numeric columns with their exact medians, skipping those more than ``threshold`` percent missing."""
    fill_values, _ = _compute_median_fills(
        df, columns_of_kind(df, "numeric") if columns is None else columns, threshold
    )
    return fill_missing(nan_to_null(df), fill_values)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Remove duplicate rows, treating null and NaN as equal. Duplicates are combined map-side before the shuffle."""
    return nan_to_null(df).distinct()


def deduplicate_keep_first(
    df: DataFrame, order_by: Sequence[str], keep: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate rows that differ only in ``order_by``, keeping the first with ``n_copies`` and a new ``row_pos``.

    All other columns are compared, but if ``keep`` is given only those are carried through the sort and returned.
    """
    dedup_cols = [col(name) for name in df.columns if name not in order_by]
    min_sort_key = f"min(struct({', '.join(map(quote, order_by))}))"
    deduped_df = (
        nan_to_null(df)
        .groupBy(*dedup_cols)
        .agg(*named(_first=min_sort_key, n_copies="count(*)"))
    )
    output_cols = dedup_cols if keep is None else map(col, keep)
    return with_row_position(
        deduped_df.select("_first.*", *output_cols, "n_copies"), order_by
    )


def duplicate_report(df: DataFrame) -> DataFrame:
    """Return a one-row deduplication summary with ``rows_before``, ``n_duplicates`` and ``rows_after``."""
    counts_df = (
        nan_to_null(df).groupBy(*map(col, df.columns)).agg(*named(_copies="count(*)"))
    )
    return counts_df.agg(
        *named(
            rows_before="coalesce(sum(_copies), 0)",
            n_duplicates="coalesce(sum(_copies - 1), 0)",
            rows_after="count(*)",
        )
    )


def parse_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles; values that are not decimal numbers become null."""
    return with_columns(
        df,
        {
            name: parse_decimal(f"string({quote(name)})", MAX_COERCED_MAGNITUDE)
            for name in columns
        },
    )


def truncate_to_integers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric columns to bigint, truncating toward zero."""
    return with_columns(df, {name: f"bigint({quote(name)})" for name in columns})


def coerce_numeric(
    df: DataFrame,
    columns: Sequence[str],
    fill: FillValues | str | None = None,
    as_int: bool = False,
) -> DataFrame:
    """Coerce string columns to numeric.

    Unparseable values are left null, or filled with the column median (``fill="median"``) or the
    column's value in the ``fill`` mapping. With ``as_int`` the result is then truncated to bigint.
    """
    parsed_df = parse_numbers(df, columns)
    if fill == "median":
        fill = OrderStatistics.of(parsed_df, columns).medians()
    filled_df = fill_missing(parsed_df, fill or {})
    return truncate_to_integers(filled_df, columns) if as_int else filled_df


@dataclass(frozen=True)
class CleanedTable:
    """The result of :func:`clean_table`."""

    rows: DataFrame
    fill_values: FillValues
    rows_before: int

    def report(self) -> DataFrame:
        """Return each column's fill value (null if not imputed) and the row counts before and after cleaning."""
        rows_after = self.rows.count()
        rows = [
            (name, self.fill_values.get(name), self.rows_before, rows_after)
            for name in self.rows.columns
        ]
        schema = "column_name string, fill_value double, rows_before bigint, rows_after bigint"
        return create_small_dataframe(self.rows.sparkSession, rows, schema)


def clean_table(
    df: DataFrame,
    coerce: Sequence[str] = (),
    threshold: float = MISSING_PCT_THRESHOLD,
    keyed: bool = False,
    never_fill: Sequence[str] = (),
) -> CleanedTable:
    """Impute missing values with medians, deduplicate, then convert the ``coerce`` columns to integers.

    Order matters: medians of numeric columns include duplicate rows, while those of ``coerce`` columns do not.
    Empty strings become null. Rows are materialized after the single shuffle, so repeated reads are cheap.

    In a ``keyed`` table, distinct rows always have distinct IDs. Imputation then cannot create new
    duplicates, so deduplication runs concurrently with the median computation.
    """
    empty_to_null = {
        name: f"nullif({quote(name)}, '')"
        for name in columns_of_kind(df, "categorical", exclude=coerce)
    }

    def compute_fills() -> tuple[FillValues, int]:
        return _compute_median_fills(
            df, columns_of_kind(df, "numeric", exclude=never_fill), threshold
        )

    def deduplicate_and_parse(input_df: DataFrame) -> tuple[DataFrame, FillValues]:
        deduped_df = materialize(
            parse_numbers(
                with_columns(drop_duplicates(input_df), empty_to_null), coerce
            )
        )
        return deduped_df, OrderStatistics.of(deduped_df, coerce).medians()

    if keyed:
        (fills, rows_before), (deduped_df, coerced_fills) = run_jobs(
            df.sparkSession, compute_fills, lambda: deduplicate_and_parse(df)
        )
    else:
        fills, rows_before = compute_fills()
        deduped_df, coerced_fills = deduplicate_and_parse(fill_missing(df, fills))
    return CleanedTable(
        truncate_to_integers(fill_missing(deduped_df, fills | coerced_fills), coerce),
        fills | coerced_fills,
        rows_before,
    )


def _compute_median_fills(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> tuple[FillValues, int]:
    """Return the medians of columns with missing values (at most ``threshold`` percent) and the table's row count.

    Counting missing values is much cheaper than binning a column, so only the columns to be imputed are binned.
    """
    n_rows, *missing_counts = df.selectExpr(
        "count(*)", *(f"count_if({is_missing(df.schema[name])})" for name in columns)
    ).first()
    impute_cols = [
        name
        for name, n in zip(columns, missing_counts, strict=True)
        if 0 < 100 * n <= threshold * n_rows
    ]
    return OrderStatistics.of(df, impute_cols).medians(), n_rows
