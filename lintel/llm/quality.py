"""Document quality ranking with a pairwise preference model (Bradley and Terry, 1952).

A document's strength is a weighted sum of piecewise-linear functions of its text statistics. The probability
that one document is preferred to another is the sigmoid of their strength difference, so the weights are fitted
by logistic regression on the feature differences of preference pairs. Strengths are only relative: a corpus
is filtered by strength quantile, and labels, when available, calibrate strengths to probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.llm.batches import Columns, select_id_and_text, list_column, map_slices
from lintel.llm.text_statistics import STATISTICS, text_statistics
from lintel.llm.training import (
    bounded_sample,
    sample_labels,
    sigmoid,
    join_sample_texts,
)
from lintel.operators.quantiles import OrderStatistics
from lintel.sources.scratch import materialize

# Quantiles used as knots for each statistic. They are denser in the tails, where low-quality documents fall.
KNOTS = (0, 0.02, 0.05, 0.15, 0.5, 0.85, 0.95, 0.98, 1)
MIN_PAIRS_PLACEHOLDER = 2
MIN_PAIRS = 10_000
_REWEIGHTINGS = 2
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityModel:
    """Knots and weights of the strength function, with a linear calibration to the log odds of high quality.

    ``poor_share`` is the fraction of low-quality documents in the training labels, if any were used.
    """

    knots: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0
    poor_share: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, the ``strength`` of its full text, and a ``score`` from 0 to 1.

        Null and empty texts are scored with all-zero statistics. Duplicate rows are preserved.
        """
        score_batch = partial(
            _score,
            knots=self.knots,
            weights=self.weights,
            slope=self.slope,
            intercept=self.intercept,
        )
        return map_slices(
            select_id_and_text(docs),
            score_batch,
            "doc_id long, strength double, score double",
        )


def fit_preferences(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = 40_000, ridge: float = 1e-4
) -> QualityModel:
    """Fit a model on at most ``max_pairs`` ``(winner, loser)`` pairs of ids from ``docs``.

    Pairs with a null or unknown id are skipped. The score is the probability of being preferred to a document
    of mean strength.
    """
    valid_pairs = pairs.selectExpr(
        "bigint(winner) AS winner", "bigint(loser) AS loser"
    ).dropna()
    sample = materialize(bounded_sample(valid_pairs, max_pairs, "winner", "loser"))
    sampled_ids = sample.selectExpr(
        "explode(array(winner, loser)) AS doc_id", "0 AS label"
    ).distinct()
    ids, _, statistics = _collect_statistics(join_sample_texts(docs, sampled_ids))

    id_pairs = np.column_stack(
        [column.to_numpy() for column in sample.toArrow().columns]
    )
    winners, losers = np.searchsorted(
        ids, id_pairs[np.isin(id_pairs, ids).all(axis=1)]
    ).T
    model, strengths = _fit_strengths(statistics, winners, losers, ridge)
    return replace(model, intercept=-float(strengths.sum()) / max(len(strengths), 1))


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, ridge: float = 1e-4
) -> QualityModel:
    """Fit a model on at most ``max_rows`` rows of ``labels``, treating ``label`` 1 as preferred to 0.

    The score is the probability of label 1. Null labels are skipped. If either class is missing, no pairs can
    be formed and all documents get the same score.
    """
    _, label, statistics = _collect_statistics(
        join_sample_texts(docs, sample_labels(labels, max_rows))
    )
    positives = np.flatnonzero(label == 1)
    negatives = np.flatnonzero(label == 0)
    n_pairs = (
        max(MIN_PAIRS_PLACEHOLDER * len(label), MIN_PAIRS)
        if len(positives) and len(negatives)
        else 0
    )
    losers = np.random.default_rng(0).permutation(np.resize(negatives, n_pairs))
    model, strengths = _fit_strengths(
        statistics, np.resize(positives, n_pairs), losers, ridge
    )

    # Platt scaling smooths the targets away from 0 and 1, keeping the coefficients finite for separable labels.
    targets = np.where(
        label == 1,
        (len(positives) + 1) / (len(positives) + 2),
        1 / (len(negatives) + 2),
    )
    slope, intercept = _fit_logistic(
        np.column_stack([strengths, np.ones(len(label))]), targets, 1e-8
    )
    return replace(
        model,
        slope=slope,
        intercept=intercept,
        poor_share=len(negatives) / max(len(label), 1),
    )


def flag_by_quantile(scores: DataFrame, drop_fraction: float) -> DataFrame:
    """Add a ``kept`` flag for rows whose ``strength`` is at or above the exact ``drop_fraction`` quantile."""
    scores = materialize(scores)
    (threshold,) = OrderStatistics.of(scores, ["strength"]).quantiles([drop_fraction])[
        "strength"
    ]
    return scores.withColumn(
        "kept", F.col("strength") >= F.lit(threshold).cast("double")
    )


def _collect_statistics(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the ids, labels and text statistics of a bounded sample to the driver, sorted by id."""

    def compute_statistics(part: pa.RecordBatch) -> Columns:
        rows = list_column(
            text_statistics(part["text"]).ravel(),
            np.arange(len(part) + 1) * len(STATISTICS),
        )
        return {"doc_id": part["doc_id"], "label": part["label"], "statistics": rows}

    table = (
        map_slices(
            sample,
            compute_statistics,
            "doc_id long, label int, statistics array<double>",
        )
        .toArrow()
        .sort_by("doc_id")
    )
    statistics = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return table["doc_id"].to_numpy(), table["label"].to_numpy(), statistics


def _features(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each statistic as piecewise-linear features, one 0-to-1 ramp per pair of adjacent knots."""
    widths = np.diff(knots, axis=0)
    ramps = (statistics[:, None, :] - knots[:-1]) / np.where(widths > 0, widths, np.inf)
    return np.clip(ramps, 0, 1).reshape(len(statistics), widths.size)


def _fit_strengths(
    statistics: np.ndarray, winners: np.ndarray, losers: np.ndarray, ridge: float
) -> tuple[QualityModel, np.ndarray]:
    """Fit a Bradley-Terry model to the winner/loser pairs and return it with the strength of each row."""
    knots = (
        np.quantile(statistics, KNOTS, axis=0)
        if len(statistics)
        else np.zeros((len(KNOTS), len(STATISTICS)))
    )
    features = _features(statistics, knots)
    differences = features[winners] - features[losers]
    targets = np.ones(len(winners))
    weights = _fit_logistic(differences, targets, ridge)
    # Plain ridge spreads weight over noise features. Reweighting prunes them by penalising small weights more.
    for _ in range(_REWEIGHTINGS):
        scales = np.sqrt(np.abs(weights) / (np.abs(weights).max() or 1))
        weights = scales * _fit_logistic(differences * scales, targets, ridge)
    return QualityModel(knots, weights), features @ weights


def _fit_logistic(inputs: np.ndarray, targets: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights by Newton's method, minimising mean logistic loss plus ``ridge / 2`` times their squared L2 norm."""
    weights = np.zeros(inputs.shape[1])
    n_rows = max(len(inputs), 1)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(inputs @ weights)
        gradient = inputs.T @ (probs - targets) / n_rows + ridge * weights
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs / n_rows + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _score(
    part: pa.RecordBatch,
    knots: np.ndarray,
    weights: np.ndarray,
    slope: float,
    intercept: float,
) -> Columns:
    # Unlike a matrix product, a row-wise sum gives duplicate texts bit-identical strengths.
    strengths = (_features(text_statistics(part["text"]), knots) * weights).sum(axis=1)
    return {
        "doc_id": part["doc_id"],
        "strength": strengths,
        "score": sigmoid(slope * strengths + intercept),
    }
