"""Sale price regression jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.concurrency import run_jobs
from lintel.frames import union_all, with_columns
from lintel.functions.sql import literal
from lintel.models import diagnostics
from lintel.models.linear import NormalEquations
from lintel.models.selection import score_models
from lintel.operators.cleaning import fill_missing
from lintel.operators.metrics import regression_metrics, unpivot_model_scores
from lintel.operators.quantiles import OrderStatistics
from lintel.operators.sampling import train_test_split
from lintel.plans.housing import (
    KEY,
    TARGET,
    clean,
    build_feature_encoder,
    get_measure_columns,
    coerce_listing_types,
)
from lintel.sources.store import Store
from lintel.sources.tables import read_table

RIDGE_ALPHA = 1.0
TOP_FEATURES = 3


def train_price_regressors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train OLS and ridge price models and compare them on the test set.

    Writes the ``price_predictions`` (test set only) and ``price_coefficients`` tables.
    """
    homes = clean(spark, data_dir).rows
    split_df, encoder = run_jobs(
        spark,
        lambda: train_test_split(homes, KEY),
        lambda: build_feature_encoder(homes),
    )
    train = split_df.filter("split = 'train'")
    test = split_df.filter("split = 'test'")
    equations = NormalEquations.of(encoder, train, TARGET)
    models = {"ols": equations.solve(), "ridge": equations.solve(RIDGE_ALPHA)}
    tables = Store(spark, output_dir).write_all(
        {
            "price_predictions": lambda: score_models(models, test).select(
                KEY, TARGET, *models
            ),
            "price_coefficients": lambda: union_all(
                model.coefficient_ranking(spark).select(F.lit(name).alias("model"), "*")
                for name, model in models.items()
            ),
        }
    )
    predictions = unpivot_model_scores(
        tables["price_predictions"], {name: name for name in models}, TARGET
    )
    top_features_sql = ", ".join(
        f"max(IF(magnitude_rank = {rank + 1}, feature, NULL))"
        for rank in range(TOP_FEATURES)
    )
    top_features = (
        tables["price_coefficients"]
        .groupBy("model")
        .agg(F.expr(f"array_compact(array({top_features_sql})) AS top_features"))
    )
    return (
        regression_metrics(predictions, TARGET, "score", ["model"])
        .join(top_features, "model")
        .selectExpr(
            "model",
            f"{literal(equations.n_rows)} AS n_train",
            "n_rows AS n_test",
            "mse AS test_mse",
            "r2 AS test_r2",
            "top_features",
        )
    )


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on all homes and rank the features by standardised coefficient magnitude."""
    return _build_price_equations(spark, data_dir).solve().coefficient_ranking(spark)


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge price model on all homes and return its standardised coefficients."""
    return (
        _build_price_equations(spark, data_dir)
        .solve(RIDGE_ALPHA)
        .coefficient_ranking(spark)
        .drop("magnitude_rank")
    )


def price_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for all listings with the ridge model, including those with nulls or unseen categories."""
    model = _build_price_equations(spark, data_dir).solve(RIDGE_ALPHA)
    listings = coerce_listing_types(read_table(spark, data_dir, "listing_feed"))
    return model.score(listings, "predicted_price").select(
        "delivery_id", KEY, "predicted_price"
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each encoded feature to detect multicollinearity."""
    homes = clean(spark, data_dir).rows
    return diagnostics.variance_inflation(build_feature_encoder(homes), homes)


def diagnose_log_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-price model and return each home's residual, leverage and influence.

    To handle skewed features, ``lot_area`` is log-transformed and a ``has_pool`` indicator is added.
    """
    homes = clean(spark, data_dir).rows
    medians = OrderStatistics.of(
        homes, get_measure_columns(homes.drop(TARGET))
    ).medians()
    imputed = fill_missing(
        homes, {name: median or 0.0 for name, median in medians.items()}
    ).filter(F.col(TARGET) > 0)
    transformed = with_columns(
        imputed,
        {"lot_area": "ln(greatest(lot_area, 1))", "has_pool": "int(pool_area > 0)"},
    )
    influence = diagnostics.compute_influence(
        build_feature_encoder(transformed),
        transformed.withColumn("log_price", F.ln(TARGET)),
        KEY,
        "log_price",
    )
    return influence.withColumnRenamed("fitted", "fitted_log_price")


def _build_price_equations(spark: SparkSession, data_dir: str) -> NormalEquations:
    homes = clean(spark, data_dir).rows
    return NormalEquations.of(build_feature_encoder(homes), homes, TARGET)
