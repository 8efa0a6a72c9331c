"""Evaluation metrics for the two logged models. Repeated scores for the same home are not deduplicated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lintel.frames import union_all, append_null_row
from lintel.operators import bootstrap, metrics, roc
from lintel.operators.joins import salted_join
from lintel.operators.ordering import top_k
from lintel.plans.housing import KEY, LOGGED_PRICES, LOGGED_PROBABILITIES, unique_homes
from lintel.sources.tables import read_table

N_TOP_ERRORS = 5


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared error and explained variance of each model's price predictions."""
    predictions = _read_scores_by_model(spark, data_dir, LOGGED_PRICES, "actual_price")
    return metrics.regression_metrics(predictions, "actual_price", "score", ["model"])


def top_price_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest, five lowest and five largest absolute price errors for model ``a``."""
    score_log = read_table(spark, data_dir, "score_log")
    errors = score_log.selectExpr(
        "score_id", KEY, "price_a - actual_price AS price_error"
    ).dropna(subset="price_error")
    rankings = {
        "highest": {},
        "lowest": {"ascending": True},
        "magnitude": {"absolute": True},
    }
    return union_all(
        top_k(
            errors, "price_error", N_TOP_ERRORS, tie_break=["score_id"], **sort_options
        ).selectExpr(f"'{ranking}' AS ranking", "int(place) AS place", *errors.columns)
        for ranking, sort_options in rankings.items()
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return metrics.confusion_matrix(
        _read_scores_by_model(spark, data_dir), "outcome", "score", ["model"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall and F1, their macro and weighted averages, and accuracy."""
    return metrics.classification_report(
        _read_scores_by_model(spark, data_dir), "outcome", "score", ["model"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 across decision thresholds and flag each model's best threshold."""
    return metrics.threshold_sweep(
        _read_scores_by_model(spark, data_dir), "outcome", "score", ["model"]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve over all distinct scores, dropping redundant points."""
    return roc.roc_curve(
        _read_scores_by_model(spark, data_dir), "outcome", "score", ["model"]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return roc.roc_auc(
        _read_scores_by_model(spark, data_dir), "outcome", "score", ["model"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC without sorting the score log, with guaranteed bounds at most 0.002 apart."""
    return roc.approx_roc_auc(
        append_null_row(read_table(spark, data_dir, "score_log")),
        "outcome",
        LOGGED_PROBABILITIES,
    )


def metrics_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and ROC AUC per model and neighborhood."""
    score_log = read_table(spark, data_dir, "score_log").filter("outcome IN (0, 1)")
    homes = unique_homes(spark, data_dir, "neighborhood").filter(
        "neighborhood IS NOT NULL"
    )
    joined = salted_join(
        score_log.select("score_id", KEY, "outcome", *LOGGED_PROBABILITIES.values()),
        homes,
        KEY,
    )
    scores = metrics.unpivot_model_scores(
        joined, LOGGED_PROBABILITIES, "neighborhood", "outcome"
    ).filter("score IS NOT NULL")
    group_columns = ["model", "neighborhood"]
    metrics_df = roc.classifier_metrics(scores, "outcome", "score", group_columns)
    return metrics_df.select(
        *group_columns, "n_rows", "accuracy", "precision", "recall", "f1", "auc"
    )


def bootstrap_auc_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a paired bootstrap confidence interval for the ROC AUC difference between models ``a`` and ``b``."""
    score_log = read_table(spark, data_dir, "score_log")
    return bootstrap.bootstrap_auc_difference(
        score_log, "score_id", "outcome", *LOGGED_PROBABILITIES.values()
    )


def _read_scores_by_model(
    spark: SparkSession,
    data_dir: str,
    score_columns: Mapping[str, str] = LOGGED_PROBABILITIES,
    label_column: str = "outcome",
) -> DataFrame:
    """Unpivot the score log to ``(label_column, model, score)`` rows. Every model appears even if the log is empty."""
    return metrics.unpivot_model_scores(
        append_null_row(read_table(spark, data_dir, "score_log")),
        score_columns,
        label_column,
    )
