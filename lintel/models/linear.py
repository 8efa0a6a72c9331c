"""Least squares, ridge and logistic regression. Penalties are relative to the summed loss, not the mean loss."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.frames import create_small_dataframe
from lintel.functions.sql import literal, literal_at
from lintel.models.base import FEATURES_COL, LABEL_COL, TrainingSet, with_label
from lintel.models.features import Encoder
from lintel.models.products import cross_products

INTERCEPT = "(intercept)"

# Eigenvalues below this fraction of the largest eigenvalue are treated as exact collinearity.
_SINGULARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with coefficients on the standardised features, scored by a single SQL expression."""

    encoder: Encoder
    coefficients: tuple[float, ...]
    intercept: float
    logistic: bool = False

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the predicted value or, for a logistic model, the probability of class 1."""
        weights = dict(zip(self.encoder.features, self.coefficients, strict=True))
        terms = [
            literal(self.intercept),
            *(f"{literal(weights[f])} * {f.scaled_sql}" for f in self.encoder.numbers),
        ]
        # At most one indicator per column is active, so look up their combined effect instead of summing it.
        for column, features in self.encoder.indicators.items():
            baseline = sum(weights[f] * f.scale(0) for f in features)
            effects = [
                baseline,
                *(baseline + weights[f] / f.deviation for f in features),
            ]
            terms.append(literal_at(effects, self.encoder.active_indicator(column)))
        margin = " + ".join(terms)
        return df.withColumn(
            output_col,
            F.expr(f"1 / (1 + exp(-({margin})))" if self.logistic else margin),
        )

    def coefficient_ranking(self, spark: SparkSession) -> DataFrame:
        """Return the signed coefficients ranked by magnitude, plus the intercept with a null rank."""
        pairs = zip(self.encoder.names, self.coefficients, strict=True)
        ranked = sorted(
            pairs, key=lambda pair: (-float(f"{abs(pair[1]):.10g}"), pair[0])
        )
        rows = [
            (INTERCEPT, self.intercept, None),
            *((*pair, rank) for rank, pair in enumerate(ranked, start=1)),
        ]
        return create_small_dataframe(
            spark, rows, "feature string, coefficient double, magnitude_rank int"
        )


class NormalEquations:
    """The Gram matrix of the features and target, computed in one scan and reusable for any ridge penalty.

    MLlib's solver would scan once per penalty, and returns an arbitrary optimal solution
    when features are collinear.
    """

    def __init__(self, encoder: Encoder, labelled_df: DataFrame):
        """Build the equations from ``labelled_df``, which holds the unencoded columns and the label."""
        gram = cross_products(encoder, labelled_df, LABEL_COL)
        self.encoder = encoder
        self.n_rows = int(gram[0, 0])
        if not self.n_rows:
            raise ValueError("There are no rows to train on.")
        means = gram[0, 1:] / self.n_rows
        # The Gram matrix is computed on raw 0/1 indicators, so standardise them here.
        scaling = [
            (0.0, 1.0) if f.level is None else (f.mean, f.deviation)
            for f in encoder.features
        ]
        shifts, scales = np.array([*scaling, (0.0, 1.0)]).T
        self._sparse_means = means[:-1]
        self._scales = scales[:-1]
        self._means = (means - shifts) / scales
        self._centred = (gram[1:, 1:] - np.outer(gram[0, 1:], means)) / np.outer(
            scales, scales
        )
        self._varying = np.flatnonzero(np.diag(self._centred)[:-1] > 0)
        self._variances, self._directions = np.linalg.eigh(
            self._centred[np.ix_(self._varying, self._varying)]
        )

    @classmethod
    def of(cls, encoder: Encoder, train_df: DataFrame, target: str) -> NormalEquations:
        """Fit the encoder's imputation and scaling on ``train_df``, then aggregate its rows without shuffling them."""
        return cls(encoder.fit(train_df), with_label(train_df, target))

    def solve(self, alpha: float = 0.0) -> LinearModel:
        """Return the minimum-norm solution that minimises squared error plus ``alpha`` times the squared L2 norm."""
        eigenvalues, eigenvectors = self._principal(alpha)
        coefficients = np.zeros(len(self.encoder.features))
        coefficients[self._varying] = eigenvectors @ (
            self._centred[self._varying, -1] @ eigenvectors / eigenvalues
        )
        intercept = self._means[-1] - self._means[:-1] @ coefficients
        return LinearModel(self.encoder, tuple(coefficients.tolist()), float(intercept))

    def unexplained_shares(self) -> list[float | None]:
        """Return the fraction of each feature's variance not explained by the others (1 / VIF), or None if constant."""
        # Under exact collinearity, floating-point error leaves a tiny eigenvalue of either sign.
        eigenvalues = np.maximum(
            self._variances, np.finfo(float).eps * self._variances.max(initial=0)
        )
        vif = (self._directions**2 / eigenvalues).sum(axis=1) * np.diag(
            self._centred
        )[self._varying]
        tolerances = dict(
            zip(self._varying.tolist(), np.minimum(1 / vif, 1).tolist(), strict=True)
        )
        return [tolerances.get(index) for index in range(len(self.encoder.features))]

    def projection(self) -> tuple[np.ndarray, int]:
        """Return the matrix M such that ``x @ M @ x`` is the leverage of a sparse row x, and the design matrix rank."""
        eigenvalues, eigenvectors = self._principal()
        whitening = np.zeros((len(self.encoder.features) + 1, len(eigenvalues) + 1))
        whitening[self._varying + 1, 1:] = (
            eigenvectors / np.sqrt(eigenvalues) / self._scales[self._varying, None]
        )
        whitening[0] = [self.n_rows**-0.5, *(-self._sparse_means @ whitening[1:, 1:])]
        return whitening @ whitening.T, whitening.shape[1]

    def _principal(self, alpha: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Return the eigenvalues plus ``alpha`` and their eigenvectors, excluding numerically singular components."""
        eigenvalues = self._variances + alpha
        above_tolerance = eigenvalues > _SINGULARITY_TOLERANCE * eigenvalues.max(
            initial=0
        )
        return eigenvalues[above_tolerance], self._directions[:, above_tolerance]


@dataclass(frozen=True)
class LeastSquares:
    """Linear regression with an unpenalised intercept; a positive ``alpha`` makes it ridge regression."""

    alpha: float = 0.0

    def fit(self, training_set: TrainingSet) -> LinearModel:
        """Solve the normal equations."""
        return NormalEquations(training_set.encoder, training_set.labelled).solve(
            self.alpha
        )


@dataclass(frozen=True)
class Logistic:
    """Logistic regression minimising ``c`` times the summed log loss plus half the coefficients' squared L2 norm."""

    c: float = 1.0
    max_iterations: int = 1000

    def fit(self, training_set: TrainingSet) -> LinearModel:
        """Run L-BFGS to convergence.

        MLlib standardises the sparse vectors internally using the sample standard deviation, and applies the
        penalty to the mean loss. ``regParam`` is adjusted for both differences.
        """
        n_rows = training_set.n_rows
        mllib_model = LogisticRegression(
            featuresCol=FEATURES_COL,
            labelCol=LABEL_COL,
            family="binomial",
            regParam=(n_rows - 1) / n_rows / (self.c * n_rows),
            maxIter=self.max_iterations,
            tol=1e-11,
        ).fit(training_set.vectors())
        weights = list(
            zip(
                mllib_model.coefficients.toArray().tolist(),
                training_set.encoder.features,
                strict=True,
            )
        )
        coefficients = tuple(weight * feature.deviation for weight, feature in weights)
        intercept = mllib_model.intercept + sum(
            weight * feature.mean for weight, feature in weights
        )
        return LinearModel(training_set.encoder, coefficients, intercept, logistic=True)
