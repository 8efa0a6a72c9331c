"""Training set container and common interfaces for learners and fitted models."""

from __future__ import annotations

import math
import threading
from typing import Protocol

from pyspark import RDD
from pyspark.sql import DataFrame

from lintel.functions.draws import SEED
from lintel.functions.missing import finite
from lintel.functions.sql import col, named
from lintel.models.bins import Bins, Block, cache_blocks, fit_bins
from lintel.models.features import Encoder
from lintel.operators.metrics import predicted_class
from lintel.operators.sampling import ExactSampler

FEATURES_COL = "_features"
LABEL_COL = "_label"
ROWS_PER_TASK = 40_000

_KEY_COL = "_key"
_MAX_BINNED_PER_TASK = 8_000_000


class TrainingSet:
    """Labelled training rows and the encoder fitted to them, reusable across fits."""

    def __init__(self, encoder: Encoder, labelled: DataFrame, n_rows: int):
        self.encoder = encoder
        self.labelled = labelled
        self.n_rows = n_rows
        self._binned: dict[int, tuple[Bins, RDD[Block]]] = {}
        self._encoding = threading.Lock()

    @classmethod
    def build(
        cls, encoder: Encoder, train: DataFrame, key: str, target: str
    ) -> TrainingSet:
        """Build a training set from the labelled rows of ``train``, fitting imputation and scaling on them."""
        labelled = with_label(train, target).withColumn(_KEY_COL, col(key))
        statistics = encoder.summarise(labelled)
        if not statistics.n_rows:
            raise ValueError(f"There are no rows with a '{target}' to train on.")
        return cls(encoder.fit_to(statistics), labelled, statistics.n_rows)

    def at_most(self, n_rows: int, seed: int) -> TrainingSet:
        """Randomly downsample to exactly ``n_rows`` examples, or return this set if it is within the limit."""
        if self.n_rows <= n_rows:
            return self
        (is_sampled,) = ExactSampler(self.labelled, _KEY_COL, ["fit"], seed).winners(
            [("fit", n_rows)]
        )
        return TrainingSet(self.encoder, self.labelled.filter(is_sampled), n_rows)

    def binned(self, seed: int = SEED) -> tuple[Bins, RDD[Block]]:
        """Return the bins and binned rows for tree training, computing and caching them on first use.

        Tree training makes many short passes, so partitions are as large as possible, up to a cap, while
        still using every core.
        """
        with self._encoding:
            if seed not in self._binned:
                n_cores = self.labelled.sparkSession.sparkContext.defaultParallelism
                n_waves = math.ceil(self.n_rows / (n_cores * _MAX_BINNED_PER_TASK))
                n_tasks = min(n_cores * n_waves, math.ceil(self.n_rows / ROWS_PER_TASK))
                keys = self._laid_out(self.labelled.select(_KEY_COL))
                bins = fit_bins(self.encoder, self.labelled, keys, self.n_rows, seed)
                self._binned[seed] = bins, cache_blocks(
                    bins, self.encoder, self.labelled, _KEY_COL, LABEL_COL, n_tasks
                )
            return self._binned[seed]

    def vectors(self) -> DataFrame:
        """Return the sparse feature vectors and labels. Not cached, since MLlib caches its own representation.

        Floating-point rounding in a learner's sums depends on partitioning and row order, so the rows are
        repartitioned and sorted by key, with a partition count derived only from the row count. A fit then
        depends on the data and the seed, not on input order, cluster size or executor loss.
        """
        return self.encoder.vectorize(
            self._laid_out(self.labelled), FEATURES_COL
        ).select(FEATURES_COL, LABEL_COL)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.repartition(
            math.ceil(self.n_rows / ROWS_PER_TASK), _KEY_COL
        ).sortWithinPartitions(_KEY_COL)


class Model(Protocol):
    """A fitted model together with its preprocessing."""

    encoder: Encoder

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted value, or a classifier's probability of class 1, to unencoded rows."""


class Learner(Protocol):
    """A training algorithm and its hyperparameters."""

    def fit(self, training_set: TrainingSet) -> Model:
        """Train a model."""


def fit_model(
    learner: Learner, encoder: Encoder, train: DataFrame, key: str, target: str
) -> Model:
    """Fit median imputation, scaling and the learner on ``train`` as a single pipeline."""
    return learner.fit(TrainingSet.build(encoder, train, key, target))


def classify(model: Model, df: DataFrame) -> DataFrame:
    """Add a classifier's ``probability`` and ``predicted_class`` columns."""
    return model.score(df, "probability").select(
        "*", *named(predicted_class=predicted_class("probability"))
    )


def with_label(train: DataFrame, target: str) -> DataFrame:
    """Filter to rows with a finite ``target`` and add it as the double-typed label column that learners read."""
    return train.selectExpr("*", f"{finite(target)} AS {LABEL_COL}").filter(
        f"{LABEL_COL} IS NOT NULL"
    )
