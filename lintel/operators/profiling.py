"""Summary statistics for columns and groups. Reports are in long format, with one row per column or group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lintel.frames import append_null_row
from lintel.functions.missing import finite
from lintel.functions.sql import (
    col,
    literal,
    named,
    percent,
    literal_at,
    quote,
    settled,
)
from lintel.operators.columns import (
    column_kind,
    unpivot_categorical_columns,
    unpivot_numeric_columns,
)
from lintel.operators.ordering import rank_report, with_rank
from lintel.operators.quantiles import QUARTILES, OrderStatistics

FENCE_IQRS = 1.5
RARE_CLASS_PCT = 35.0
DESCRIBE_STATISTICS = (
    "n_values",
    "mean",
    "std",
    "minimum",
    "q1",
    "median",
    "q3",
    "maximum",
)

_MOMENTS = {
    "n_values": "count(value)",
    # Exclude the null row that is appended to keep every column in the report.
    "n_missing": "count(*) - count(value) - 1",
    "mean": "avg(value)",
    "std": "IF(min(value) = max(value) AND count(value) > 1, 0D, stddev_samp(value))",
    "minimum": "min(value)",
    "maximum": "max(value)",
    # Spark computes population skewness; the factor corrects its small-sample bias.
    "skewness": "CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0D "
    "ELSE skewness(value) * sqrt(count(value) * (count(value) - 1D)) / (count(value) - 2) END",
}


def table_overview(df: DataFrame, roles: Mapping[str, str] | None = None) -> DataFrame:
    """Report the table's shape and each column's type, kind and role ('feature' unless set in ``roles``)."""
    column_structs = ", ".join(
        f"struct({literal(field.name)} AS column_name, {ordinal} AS ordinal, "
        f"{literal(field.dataType.simpleString())} AS data_type, '{column_kind(field)}' AS kind, "
        f"{literal((roles or {}).get(field.name, 'feature'))} AS role)"
        for ordinal, field in enumerate(df.schema, start=1)
    )
    row_count_df = df.selectExpr("count(*) AS n_rows")
    return row_count_df.selectExpr(
        f"inline(array({column_structs}))", "n_rows", f"{len(df.columns)} AS n_columns"
    )


def moments(df: DataFrame, columns: Sequence[str], **extra_aggs: str) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, range and bias-corrected skewness in one scan.

    ``extra_aggs`` adds SQL aggregates over the ``value`` and ``ordinal`` of the unpivoted columns.
    """
    return (
        unpivot_numeric_columns(append_null_row(df), columns)
        .groupBy("ordinal")
        .agg(
            *named(column_name=literal_at(columns, "ordinal"), **_MOMENTS, **extra_aggs)
        )
    )


def profile_numeric(
    df: DataFrame, columns: Sequence[str], k: float = FENCE_IQRS
) -> DataFrame:
    """Compute moments, exact quartiles, IQR fences and outlier counts for each numeric column.

    Outliers lie strictly more than ``k`` interquartile ranges outside the quartiles. Aggregates that
    the caller does not select are pruned from the query plan.
    """
    quartiles = OrderStatistics.of(df, columns).quantiles(list(QUARTILES.values()))
    q1, median, q3 = (
        f"double({literal_at(values, 'ordinal')})"
        for values in zip(*quartiles.values(), strict=True)
    )
    lower, upper = iqr_fence_exprs(q1, q3, k)
    return moments(
        df, columns, n_outliers=f"count_if(value < {lower} OR value > {upper})"
    ).select(
        "*",
        *named(
            q1=q1,
            median=median,
            q3=q3,
            iqr=f"{q3} - {q1}",
            lower_fence=lower,
            upper_fence=upper,
            outlier_pct=percent("n_outliers", "n_values + n_missing"),
        ),
    )


def iqr_fence_exprs(q1: str, q3: str, k: float = FENCE_IQRS) -> tuple[str, str]:
    """Return SQL for the lower and upper outlier fences, given SQL for the quartiles."""
    margin = f"{literal(k)} * ({q3} - {q1})"
    return f"{q1} - {margin}", f"{q3} + {margin}"


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, range and exact quartiles of each column's finite values."""
    return profile_numeric(df, columns).select("column_name", *DESCRIBE_STATISTICS)


def iqr_outliers(
    df: DataFrame, columns: Sequence[str], k: float = FENCE_IQRS
) -> DataFrame:
    """Report each column's IQR fences and its outliers, as a count and as a percentage of all rows."""
    stat_cols = (
        "q1",
        "q3",
        "iqr",
        "lower_fence",
        "upper_fence",
        "n_outliers",
        "outlier_pct",
    )
    return profile_numeric(df, columns, k).select("column_name", *stat_cols)


def rank_by_skew(summary: DataFrame) -> DataFrame:
    """Add ``skew_rank`` to a table of moments by descending absolute skewness, breaking ties by column order."""
    return rank_report(
        summary,
        [F.expr(settled("abs(skewness)")).desc_nulls_last(), "ordinal"],
        "skew_rank",
    )


def skewness_ranking(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank columns by absolute skewness."""
    return rank_by_skew(moments(df, columns)).select(
        "column_name", "n_values", "skewness", "skew_rank"
    )


def most_skewed(summary: DataFrame) -> Row | None:
    """Return the row for the most skewed non-constant column in a table of moments, or None."""
    return (
        rank_by_skew(summary.filter("skewness IS NOT NULL AND minimum < maximum"))
        .filter("skew_rank = 1")
        .first()
    )


def imputation_comparison(profile: DataFrame, top_n: int = 2) -> DataFrame:
    """Compare the mean and median of the ``top_n`` most skewed columns in a :func:`profile_numeric` table.

    The imputation strategy is always the median, because skew pulls the mean toward the tail.
    """
    most_skewed_df = rank_by_skew(profile.filter("skewness IS NOT NULL")).filter(
        F.col("skew_rank") <= top_n
    )
    stat_cols = ("skew_rank", "skewness", "mean", "median", "n_missing")
    return most_skewed_df.selectExpr("column_name", *stat_cols, "'median' AS strategy")


def group_stats(df: DataFrame, by: str, value: str, **extra_aggs: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation and ``mean_rank`` of ``value`` per non-null group.

    ``extra_aggs`` adds further SQL aggregates.
    """
    stats_df = (
        df.filter(col(by).isNotNull())
        .groupBy(col(by))
        .agg(*named(**_summary_stat_exprs(value), **extra_aggs))
    )
    return with_rank(stats_df, [F.desc_nulls_last("mean"), by], "mean_rank")


def group_extremes(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Find the categories with the highest mean, lowest mean and largest standard deviation per ``by`` column."""
    unpivoted_df = unpivot_categorical_columns(df, by, quote(value)).filter(
        "level IS NOT NULL"
    )
    return (
        unpivoted_df.groupBy("column_name", "level")
        .agg(*named(**_summary_stat_exprs(value)))
        .filter("n_values > 0")
        .groupBy("column_name")
        .agg(
            *named(
                highest_group="min(struct(-mean, level)).level",
                highest_mean="max(mean)",
                lowest_group="min(struct(mean, level)).level",
                lowest_mean="min(mean)",
                widest_group=f"(min(struct(-{settled('std')}, level)) FILTER (WHERE std IS NOT NULL)).level",
                widest_std="max(std)",
                mean_ratio="try_divide(max(mean), min(mean))",
            )
        )
    )


def class_balance(
    df: DataFrame,
    label: str,
    classes: Sequence[int] = (0, 1),
    rare_pct: float = RARE_CLASS_PCT,
) -> DataFrame:
    """Report each class's row count and percentage of labelled rows, flagging classes below ``rare_pct``."""
    count_structs = ", ".join(
        f"struct({c} AS label, count_if({quote(label)} = {c}) AS n_rows)"
        for c in classes
    )
    pct_expr = percent("n_rows", "n_labelled")
    return (
        df.agg(
            *named(
                tallies=f"array({count_structs})", n_labelled=f"count({quote(label)})"
            )
        )
        .selectExpr("inline(tallies)", "n_labelled")
        .select(
            "label",
            "n_rows",
            *named(class_pct=pct_expr, too_rare=f"{pct_expr} < {literal(rare_pct)}"),
        )
    )


def _summary_stat_exprs(value: str) -> dict[str, str]:
    finite_expr = finite(value)
    return {
        "n_values": f"count({finite_expr})",
        "mean": f"avg({finite_expr})",
        "std": f"stddev_samp({finite_expr})",
    }
