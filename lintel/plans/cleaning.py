"""Data quality reports and cleaning jobs for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.concurrency import run_jobs
from lintel.frames import union_all
from lintel.operators import cleaning, encoding, profiling
from lintel.plans.housing import (
    CATEGORIES,
    DELIVERY_COLUMNS,
    KEY,
    ROLES,
    clean,
    get_measure_columns,
    unique_homes,
)
from lintel.sources.csv import read_written_csv, write_csv
from lintel.sources.scratch import checkpoint, materialize
from lintel.sources.store import Store
from lintel.sources.tables import read_table


def clean_homes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute nulls in the raw homes, deduplicate, cast ``overall_cond`` to an integer, and publish as CSV.

    Writes ``cleaned_csv`` and ``cleaning_report``, and returns the data read back from the CSV.
    """
    store = Store(spark, output_dir)
    cleaned = clean(spark, data_dir)
    csv_dir, _ = run_jobs(
        spark,
        lambda: store.publish(
            "cleaned_csv", lambda path: write_csv(cleaned.rows, path)
        ),
        lambda: store.write("cleaning_report", cleaned.report()),
    )
    return read_written_csv(spark, csv_dir, cleaned.rows.schema)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape of the homes table and each column's data type, kind and modeling role."""
    return profiling.table_overview(read_table(spark, data_dir, "homes"), ROLES)


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column of the homes table and classify each column against the 20% imputation threshold."""
    return cleaning.null_report(read_table(spark, data_dir, "homes"))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the listing feed with exact medians, skipping sparse columns."""
    listings = read_table(spark, data_dir, "listing_feed")
    columns = get_measure_columns(listings.drop("delivery_id"))
    numeric_df = listings.selectExpr(
        "delivery_id", *(f"double({name}) AS {name}" for name in columns)
    )
    return cleaning.impute_median(numeric_df, columns)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each raw table. A redelivered listing counts as a duplicate of its first delivery."""
    reports = (
        cleaning.duplicate_report(
            read_table(spark, data_dir, name).drop(*DELIVERY_COLUMNS)
        ).select(F.lit(name).alias("table_name"), "*")
        for name in ("homes", "listing_feed", "reply_archive")
    )
    return union_all(reports)


def drop_duplicates_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listing records, keeping the first delivery of each, and reindex them in arrival order."""
    deduplicated = cleaning.deduplicate_keep_first(
        read_table(spark, data_dir, "listing_feed"),
        DELIVERY_COLUMNS,
        keep=[KEY, "recorded_at"],
    )
    return deduplicated.select("delivery_id", "row_pos", KEY, "recorded_at", "n_copies")


def null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's null rate before and after deduplicating the homes table."""
    homes = read_table(spark, data_dir, "homes")
    return cleaning.null_drift(homes, cleaning.drop_duplicates(homes))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``overall_cond`` as an integer rating, imputing unparseable values with the median."""
    homes = checkpoint(unique_homes(spark, data_dir, "overall_cond"))
    raw_df = homes.selectExpr(
        KEY, *(f"overall_cond AS {name}" for name in ("raw_text", "parsed", "rating"))
    )
    return cleaning.coerce_numeric(
        cleaning.parse_numbers(raw_df, ["parsed"]),
        ["rating"],
        fill="median",
        as_int=True,
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encoding dictionary for each categorical column: sorted levels, codes and home counts."""
    levels = encoding.category_levels(
        unique_homes(spark, data_dir, *CATEGORIES), CATEGORIES
    )
    return levels.withColumnRenamed("n_rows", "n_homes")


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode the categorical columns of the homes table for compact storage."""
    encoded, _ = encoding.encode_categories(
        materialize(unique_homes(spark, data_dir, *CATEGORIES)), CATEGORIES
    )
    return encoded


def column_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the storage saved by dictionary-encoding each categorical column."""
    return encoding.column_footprint(
        unique_homes(spark, data_dir, *CATEGORIES), CATEGORIES
    )
