"""Jobs that build the data table behind each exploratory chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from lintel.frames import union_all
from lintel.operators import charts, correlation, profiling
from lintel.plans.housing import (
    KEY,
    TARGET,
    clean,
    get_measure_columns,
    unique_homes,
    read_deduplicated_measures,
)
from lintel.sources.scratch import checkpoint


def price_line_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data: each home's price with a consecutive row index, ordered by ID."""
    return charts.line_series(unique_homes(spark, data_dir, TARGET), KEY, TARGET)


def price_bar_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data: the mean price per neighborhood, ranked in descending order."""
    bars = charts.bar_means(
        unique_homes(spark, data_dir, "neighborhood", TARGET), "neighborhood", TARGET
    )
    return bars.toDF("neighborhood", "mean_price", "bar_no")


def skewed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the most skewed column using 20 equal-width bins."""
    return charts.histogram(*_most_skewed(spark, data_dir)).withColumnRenamed(
        "n_rows", "n_homes"
    )


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact density curve to overlay on the histogram of the most skewed column."""
    return charts.histogram_curve(*_most_skewed(spark, data_dir))


def approx_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density curves of the high-cardinality price and lot area columns to within 1%."""
    columns = [TARGET, "lot_area"]
    homes = checkpoint(unique_homes(spark, data_dir, *columns).drop(KEY))
    summaries = profiling.moments(homes, columns).collect()
    return union_all(
        charts.density_curve(homes, summary, exact=False) for summary in summaries
    )


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data: living area against price, colored by overall quality."""
    axes = ("gr_liv_area", TARGET, "overall_qual")
    return charts.scatter_points(
        unique_homes(spark, data_dir, *axes), *axes
    ).withColumnRenamed("n_rows", "n_homes")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot data: price quartiles, whiskers and outlier counts per building type."""
    stats = (
        _build_price_box_chart(spark, data_dir)
        .stats()
        .withColumnRenamed("n_values", "n_homes")
    )
    return stats.selectExpr("bldg_type", "box_rank", "* EXCEPT (bldg_type, box_rank)")


def box_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot fliers: homes whose price is an outlier for their building type."""
    return _build_price_box_chart(spark, data_dir).fliers()


def heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlation heatmap cells for the cleaned homes: Pearson, Spearman and their difference."""
    homes = clean(spark, data_dir).rows
    return charts.heatmap_cells(
        correlation.compare_methods(homes, get_measure_columns(homes))
    )


def _most_skewed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Row | None]:
    homes = checkpoint(read_deduplicated_measures(spark, data_dir))
    return homes, profiling.most_skewed(profiling.moments(homes, homes.columns))


def _build_price_box_chart(spark: SparkSession, data_dir: str) -> charts.BoxChart:
    return charts.BoxChart(
        checkpoint(unique_homes(spark, data_dir, "bldg_type", TARGET)),
        "bldg_type",
        TARGET,
    )
