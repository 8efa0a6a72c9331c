"""Exploratory analysis of the housing data: distributions, outliers, group statistics and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.concurrency import map_jobs, run_jobs
from lintel.frames import union_all
from lintel.operators import (
    charts,
    cleaning,
    correlation,
    ordering,
    profiling,
    quantiles,
)
from lintel.operators.columns import columns_of_kind, nan_to_null
from lintel.plans.housing import (
    CATEGORIES,
    KEY,
    TARGET,
    clean,
    get_measure_columns,
    unique_homes,
    read_deduplicated_measures,
)
from lintel.sources.scratch import checkpoint, materialize
from lintel.sources.store import Store
from lintel.sources.tables import read_table

DESCRIBED_TABLES = ("homes", "customer", "orders", "lineitem", "events")
REPORTED_PERCENTILES = (2.5, 25.0, 50.0, 75.0, 97.5)
INSPECTED_POSITIONS = (0, 1, 2, 3, 4, 10, 100, 500)


def explore_homes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis, write all reports and chart tables, and return the numeric column profile."""
    store = Store(spark, output_dir)

    def clean_and_explore() -> DataFrame:
        homes = clean(spark, data_dir).rows
        return run_jobs(
            spark,
            lambda: explore_cleaned(homes, store),
            lambda: store.write("cleaned_homes", homes),
        )[0]

    return run_jobs(
        spark,
        clean_and_explore,
        lambda: explore_raw(read_table(spark, data_dir, "homes"), store),
    )[0]


def explore_raw(raw_df: DataFrame, store: Store) -> None:
    """Write the null and duplicate reports for a raw table."""
    store.write_all(
        {
            "null_report": lambda: cleaning.null_report(raw_df),
            "duplicate_report": lambda: cleaning.duplicate_report(raw_df),
            "null_drift": lambda: cleaning.null_drift(
                raw_df, cleaning.drop_duplicates(raw_df)
            ),
        }
    )


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for ``DESCRIBED_TABLES``, selecting numeric columns from each table's schema."""

    def describe_table(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        columns = columns_of_kind(df, "numeric", exclude=df.columns[:1])
        return profiling.describe_numeric(df, columns).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    return union_all(map_jobs(spark, describe_table, DESCRIBED_TABLES))


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, interpolated percentiles of the logged prices and probabilities."""
    columns = ["actual_price", "price_a", "price_b", "prob_a", "prob_b"]
    return quantiles.quantiles(
        read_table(spark, data_dir, "score_log"), columns, REPORTED_PERCENTILES
    )


def approx_group_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price and area quartiles per neighborhood in a single scan, with at most 0.1% rank error."""
    homes = read_table(spark, data_dir, "homes").filter("neighborhood IS NOT NULL")
    return quantiles.approx_group_quantiles(
        homes, ["neighborhood"], [TARGET, "gr_liv_area", "lot_area"]
    )


def skewness_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by skewness."""
    homes = read_deduplicated_measures(spark, data_dir)
    return profiling.skewness_ranking(homes, homes.columns)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR outlier bounds for price and lot area, and count the homes outside them."""
    columns = [TARGET, "lot_area"]
    return profiling.iqr_outliers(
        checkpoint(unique_homes(spark, data_dir, *columns).drop(KEY)), columns
    )


def imputation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean and median imputation for the two most skewed columns of the cleaned homes."""
    homes = clean(spark, data_dir).rows
    return profiling.imputation_comparison(
        profiling.profile_numeric(homes, get_measure_columns(homes))
    )


def neighborhood_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean and standard deviation of price per neighborhood after imputation and deduplication."""
    homes = read_table(spark, data_dir, "homes").select(
        KEY, "neighborhood", "total_bsmt_sf", TARGET
    )
    return _price_report(
        cleaning.drop_duplicates(cleaning.impute_median(homes, ["total_bsmt_sf"]))
    )


def group_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups with the highest, lowest and most variable prices for each categorical column."""
    return profiling.group_extremes(
        unique_homes(spark, data_dir, *CATEGORIES, TARGET), CATEGORIES, TARGET
    )


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric columns using pairwise-complete observations."""
    homes = read_deduplicated_measures(spark, data_dir)
    return correlation.full_matrix(correlation.pearson(homes, homes.columns)).drop(
        "a", "b"
    )


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Spearman correlation matrix of the numeric columns, which is robust to outliers."""
    homes = materialize(read_deduplicated_measures(spark, data_dir))
    matrix = correlation.full_matrix(correlation.spearman(homes, homes.columns))
    return matrix.selectExpr("col_a", "col_b", "n_pairs", "r AS rho")


def approx_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate pairwise Spearman correlations on the raw homes to within 0.01, without sorting rows."""
    homes = read_table(spark, data_dir, "homes")
    pairs = correlation.approx_spearman(homes, get_measure_columns(homes)).filter(
        "a < b"
    )
    return pairs.selectExpr("col_a", "col_b", "n_pairs", "r AS rho")


def strongest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pair of numeric columns with the strongest Pearson correlation."""
    homes = read_deduplicated_measures(spark, data_dir)
    return correlation.strongest_pair(correlation.pearson(homes, homes.columns))


def correlation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three pairs of cleaned columns whose Spearman and Pearson correlations differ most."""
    homes = clean(spark, data_dir).rows
    return correlation.largest_gaps(
        correlation.compare_methods(homes, get_measure_columns(homes))
    )


def rows_at_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw homes in ID order: the first five rows and three at later positions."""
    homes = nan_to_null(read_table(spark, data_dir, "homes"))
    return ordering.take_rows(homes, [KEY], INSPECTED_POSITIONS).select(
        "row_pos", *homes.columns
    )


def _price_report(homes: DataFrame) -> DataFrame:
    stats = profiling.group_stats(
        homes, "neighborhood", TARGET, mean_basement="avg(total_bsmt_sf)"
    )
    return stats.selectExpr(
        "neighborhood",
        "n_values AS n_homes",
        "mean AS mean_price",
        "std AS std_price",
        "mean_basement",
        "mean_rank AS price_rank",
    )


def explore_cleaned(homes: DataFrame, store: Store) -> DataFrame:
    """Write the reports for the cleaned homes and return their column profile."""
    columns = get_measure_columns(homes)

    def write_distributions() -> DataFrame:
        profile = checkpoint(profiling.profile_numeric(homes, columns))
        most_skewed = profiling.most_skewed(profile)
        store.write_all(
            {
                "imputation_comparison": lambda: profiling.imputation_comparison(
                    profile
                ),
                "chart_histogram": lambda: charts.histogram(homes, most_skewed),
                "chart_histogram_curve": lambda: charts.histogram_curve(
                    homes, most_skewed
                ),
            }
        )
        return profile

    def write_correlations() -> DataFrame:
        comparison = checkpoint(correlation.compare_methods(homes, columns))
        matrix = correlation.full_matrix(comparison)
        store.write_all(
            {
                "pearson_matrix": lambda: matrix.selectExpr(
                    "col_a", "col_b", "n_pairs", "pearson AS r"
                ),
                "spearman_matrix": lambda: matrix.selectExpr(
                    "col_a", "col_b", "n_pairs", "spearman AS rho"
                ),
                "strongest_pair": lambda: correlation.strongest_pair(
                    comparison.withColumnRenamed("pearson", "r")
                ),
                "correlation_gaps": lambda: correlation.largest_gaps(comparison),
                "chart_heatmaps": lambda: charts.heatmap_cells(comparison),
            }
        )
        price_corr = matrix.filter(F.col("col_b") == TARGET)
        return price_corr.selectExpr(
            "col_a AS column_name",
            "pearson AS pearson_price",
            "spearman AS spearman_price",
        )

    def write_group_stats() -> None:
        report = store.write("neighborhood_prices", _price_report(homes))
        store.write(
            "chart_bar", report.select("neighborhood", "mean_price", "price_rank")
        )

    def write_box_plot() -> None:
        chart = charts.BoxChart(
            homes.select(KEY, "bldg_type", TARGET), "bldg_type", TARGET
        )
        store.write_all({"chart_box": chart.stats, "chart_box_fliers": chart.fliers})

    chart_jobs = {
        "chart_line": lambda: charts.line_series(homes, KEY, TARGET),
        "chart_scatter": lambda: charts.scatter_points(
            homes, "gr_liv_area", TARGET, "overall_qual"
        ),
    }
    profile, price_corr, *_ = run_jobs(
        store.spark,
        write_distributions,
        write_correlations,
        write_group_stats,
        write_box_plot,
        lambda: store.write_all(chart_jobs),
    )
    stats = profile.select(
        "column_name", *profiling.DESCRIBE_STATISTICS, "skewness", "n_outliers"
    )
    return store.write("column_profile", stats.join(price_corr, "column_name"))
