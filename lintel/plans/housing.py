"""Schemas, column roles and shared helpers for the housing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.concurrency import run_jobs
from lintel.models.features import Encoder
from lintel.models.selection import ClassificationTask
from lintel.operators.cleaning import (
    CleanedTable,
    clean_table,
    coerce_numeric,
    drop_duplicates,
)
from lintel.operators.columns import columns_of_kind
from lintel.operators.encoding import above_median
from lintel.operators.sampling import random_split
from lintel.sources.tables import read_table

KEY = "home_id"
# Surrogate key for CSV records, whose home_id may be missing or duplicated.
RECORD_KEY = "record_id"
TARGET = "sale_price"
ROLES = {KEY: "id", TARGET: "target", "alley": "dropped"}
CATEGORIES = ("neighborhood", "bldg_type", "house_style", "sale_condition")
NUMBERS_AS_TEXT = ("overall_cond",)

HOME_SCHEMA = (
    "home_id bigint, neighborhood string, bldg_type string, house_style string, overall_qual bigint, "
    "overall_cond string, year_built bigint, total_bsmt_sf double, gr_liv_area bigint, full_bath bigint, "
    "bedroom_abv_gr bigint, garage_cars double, pool_area double, misc_val double, lot_area double, "
    "sale_condition string, alley string, sale_price bigint"
)
FEED_SCHEMAS = {
    "listing_feed": f"delivery_id bigint, arrived_at timestamp, recorded_at timestamp, {HOME_SCHEMA}",
    "score_log": (
        "score_id bigint, home_id bigint, scored_at timestamp, actual_price bigint, outcome int, "
        "price_a double, price_b double, prob_a double, prob_b double"
    ),
    "explain_requests": (
        "request_id bigint, home_id bigint, requested_at timestamp, system_prompt string, user_prompt string"
    ),
    "reply_archive": "reply_id bigint, replied_at timestamp, reply_text string",
}

# Metadata columns that identify a listing feed delivery and are not part of its payload.
DELIVERY_COLUMNS = ("arrived_at", "delivery_id")
# Probability and price columns in the score log, keyed by model name.
LOGGED_PROBABILITIES = {"a": "prob_a", "b": "prob_b"}
LOGGED_PRICES = {"a": "price_a", "b": "price_b"}


def unique_homes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated homes with NaN as null, selecting the ID and ``columns`` (all columns by default).

    Rows with the same ID are exact duplicates, so only the requested columns need to be shuffled.
    """
    homes = read_table(spark, data_dir, "homes")
    return drop_duplicates(homes.select(KEY, *columns) if columns else homes)


def get_key_column(homes: DataFrame) -> str:
    """Return the name of a cleaned table's unique key column."""
    return RECORD_KEY if RECORD_KEY in homes.columns else KEY


def get_measure_columns(homes: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding key columns."""
    return columns_of_kind(homes, "numeric", exclude=[KEY, RECORD_KEY])


def read_deduplicated_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numeric columns of the deduplicated homes, excluding the ID."""
    homes = read_table(spark, data_dir, "homes")
    return drop_duplicates(homes.select(KEY, *get_measure_columns(homes))).drop(KEY)


def clean(spark: SparkSession, data_dir: str) -> CleanedTable:
    """Read the homes table, impute nulls, deduplicate, and cast ``overall_cond`` to an integer."""
    return clean_table(
        read_table(spark, data_dir, "homes"),
        coerce=NUMBERS_AS_TEXT,
        keyed=True,
        never_fill=[KEY],
    )


def get_input_columns(homes: DataFrame) -> list[str]:
    """Return the feature columns used by models and prompts, excluding key, target and dropped columns."""
    return [name for name in homes.columns if name not in (*ROLES, RECORD_KEY)]


def build_feature_encoder(cleaned: DataFrame) -> Encoder:
    """Build a feature encoder without scaling, using the category levels found across all homes."""
    return Encoder.discover(cleaned, exclude=(*ROLES, RECORD_KEY))


def build_high_value_task(
    cleaned: DataFrame, hold_out: bool = True
) -> ClassificationTask:
    """Build the binary classification task of predicting whether a home is priced above the median.

    All models share the same train/test split. If ``hold_out`` is false, all rows are used for training.
    """
    (label, _), split, encoder = run_jobs(
        cleaned.sparkSession,
        lambda: above_median(cleaned, TARGET),
        lambda: (
            random_split(cleaned, get_key_column(cleaned))
            if hold_out
            else F.lit("train")
        ),
        lambda: build_feature_encoder(cleaned),
    )
    return ClassificationTask(
        cleaned.withColumns({"split": split, "label": label}),
        encoder,
        get_key_column(cleaned),
    )


def coerce_listing_types(listings: DataFrame) -> DataFrame:
    """Cast listings to the cleaned homes' column types. Unparseable numbers become null for the model to impute."""
    return coerce_numeric(listings, NUMBERS_AS_TEXT, as_int=True)
