"""Model evaluation metrics, grouped by the ``by`` columns.

A row is valid when its label is 0 or 1 and its score is neither null nor NaN. Groups with no valid
rows are still reported. Ratios of 0 / 0 evaluate to 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lintel.functions.missing import finite
from lintel.functions.sql import col, literal, named, quote, safe_divide

DECISION_THRESHOLD = 0.5
SWEEP_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)


def predicted_class(score: str) -> str:
    """Return SQL that converts a probability column to a class: 1 if strictly above 0.5."""
    return f"int({finite(score)} > {literal(DECISION_THRESHOLD)})"


def unpivot_model_scores(
    df: DataFrame, scores: Mapping[str, str], *id_cols: str
) -> DataFrame:
    """Unpivot per-model score columns into ``(model, score)`` rows to evaluate all models in one scan."""
    stack_args = ", ".join(
        f"{literal(model)}, {finite(score)}" for model, score in scores.items()
    )
    return df.selectExpr(
        *map(quote, id_cols), f"stack({len(scores)}, {stack_args}) AS (model, score)"
    )


def regression_metrics(
    df: DataFrame, target: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``mse`` and ``r2`` (1 - MSE / target variance).

    ``r2`` is null for fewer than two rows. For a constant target it is 1 if the fit is perfect, else 0.
    """
    keys = [col(name) for name in by]
    error = f"({finite(prediction)} - {finite(target)})"
    loss_df = df.select(
        *keys,
        *named(
            loss=f"{error} * {error}",
            actual=f"IF({error} IS NULL, NULL, {finite(target)})",
        ),
    )
    r2 = (
        "CASE WHEN count(loss) < 2 THEN NULL WHEN min(actual) = max(actual) THEN double(max(loss) = 0) "
        "ELSE 1 - try_divide(avg(loss), var_pop(actual)) END"
    )
    return loss_df.groupBy(*keys).agg(
        *named(n_rows="count(loss)", mse="avg(loss)", r2=r2)
    )


def confusion_counts(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn``. Uses a single aggregation, so it also supports streaming input."""
    return df.groupBy(*map(col, by)).agg(
        *named(**_confusion_count_exprs(label, predicted_class(score)))
    )


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy and positive-class precision, recall and F1 to confusion counts."""
    return counts.select(
        "*",
        *named(
            accuracy=safe_divide("tp + tn", "tp + fp + fn + tn"),
            **_precision_recall_f1_exprs("tp", "fp", "fn"),
        ),
    )


def binary_metrics(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy, and positive-class precision, recall and F1."""
    return with_classification_metrics(confusion_counts(df, label, score, by))


def confusion_matrix(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return four rows per group: ``n_rows`` by label and ``predicted_class``, including zero counts."""
    stack_expr = f"stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS ({quote(label)}, predicted_class, n_rows)"
    return confusion_counts(df, label, score, by).selectExpr(
        *map(quote, by), stack_expr
    )


def classification_report(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Report precision, recall, F1 and support for entries '0', '1', 'macro' and 'weighted', plus accuracy."""
    neg_metrics = _precision_recall_f1_exprs("tn", "fn", "fp")
    pos_metrics = _precision_recall_f1_exprs("tp", "fp", "fn")
    neg_support = "(tn + fp)"
    pos_support = "(tp + fn)"
    total = "(tn + fp + tp + fn)"
    # Each entry is a weighted average of the two classes, listed as its class weights followed by its support.
    stack_expr = (
        f"stack(4, '0', 1L, 0L, {neg_support}, '1', 0L, 1L, {pos_support}, 'macro', 1L, 1L, {total}, "
        f"'weighted', {neg_support}, {pos_support}, {total}) AS (entry, w0, w1, support)"
    )
    averages = {
        metric: safe_divide(
            f"w0 * {neg_metrics[metric]} + w1 * {pos_metrics[metric]}", "w0 + w1"
        )
        for metric in pos_metrics
    }
    metric_cols = named(
        **averages, support="support", accuracy=safe_divide("tp + tn", total)
    )
    return (
        confusion_counts(df, label, score, by)
        .selectExpr("*", stack_expr)
        .select(*map(col, by), "entry", *metric_cols)
    )


def threshold_sweep(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute precision, recall and F1 for each threshold in one scan, predicting 1 when ``score >= threshold``.

    ``is_best`` marks the highest F1 in each group, with ties broken by the lowest threshold.
    """

    def build_counts_struct(threshold: float) -> str:
        count_exprs = _confusion_count_exprs(
            label, f"int({finite(score)} >= {literal(threshold)})"
        )
        fields = ", ".join(
            f"{count_exprs[name]} AS {name}" for name in ("tp", "fp", "fn")
        )
        return f"struct({literal(threshold)} AS threshold, {fields})"

    keys = [col(name) for name in by]
    f1_window = Window.partitionBy(*keys).orderBy(F.desc("f1"), "threshold")
    return (
        df.groupBy(*keys)
        .agg(
            *named(
                outcomes=f"array({', '.join(build_counts_struct(float(t)) for t in thresholds)})"
            )
        )
        .select(*keys, F.inline("outcomes"))
        .select("*", *named(**_precision_recall_f1_exprs("tp", "fp", "fn")))
        .withColumn("is_best", F.row_number().over(f1_window) == 1)
    )


def _confusion_count_exprs(label: str, predicted: str) -> dict[str, str]:
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return {
        name: f"count_if({quote(label)} = {a} AND {predicted} = {p})"
        for name, (a, p) in outcomes.items()
    }


def _precision_recall_f1_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": safe_divide(tp, f"{tp} + {fp}"),
        "recall": safe_divide(tp, f"{tp} + {fn}"),
        "f1": safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }
