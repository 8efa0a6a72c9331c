"""Matrix products over encoded rows, at a cost independent of categorical cardinality.

A *sparse row* consists of a 1 for the intercept, the standardised numeric features, and the 0/1 indicators. It is
represented by its numeric values plus the index of the active indicator for each categorical column.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.models.features import Encoder
from lintel.workers import as_matrix, register_pickle_by_value

register_pickle_by_value(__name__)

_NO_ACTIVE_INDICATOR = -1


def cross_products(encoder: Encoder, df: DataFrame, target: str) -> np.ndarray:
    """Compute the Gram matrix X'X, where X is the sparse rows of ``df`` with the double column ``target`` appended."""
    width = len(encoder.features) + 2
    encoded_df = df.select(
        F.array_append(_numeric_features(encoder), F.col(target)),
        _active_indicator_indices(encoder),
    ).toDF("numbers", "active")
    totals_df = (
        encoded_df.mapInArrow(
            partial(_partial_cross_products, width=width), "cell bigint, total double"
        )
        .groupBy("cell")
        .sum("total")
    )
    flat_indices, sums = (column.to_numpy() for column in totals_df.toArrow().columns)
    return np.bincount(flat_indices, sums, width**2).reshape(width, width)


def quadratic_form(spark: SparkSession, encoder: Encoder, matrix: np.ndarray) -> Column:
    """Return a column computing ``x @ matrix @ x`` for each sparse row x. The matrix must be symmetric."""
    # Pad with a row and column of zeros so that _NO_ACTIVE_INDICATOR (-1) indexes into the padding.
    broadcast_matrix = spark.sparkContext.broadcast(np.pad(matrix, (0, 1)))

    @F.arrow_udf("double")
    def evaluate(numeric_values: pa.Array, active_indices: pa.Array) -> pa.Array:
        dense = as_matrix(numeric_values)
        indices = as_matrix(active_indices)
        padded = broadcast_matrix.value
        numeric_block = padded[:, : dense.shape[1]]
        numeric_weights = dense @ numeric_block[: dense.shape[1]] + 2 * numeric_block[
            indices
        ].sum(axis=1)
        indicator_terms = padded[indices[:, :, None], indices[:, None, :]].sum(
            axis=(1, 2)
        )
        return pa.array((numeric_weights * dense).sum(axis=1) + indicator_terms)

    return evaluate(_numeric_features(encoder), _active_indicator_indices(encoder))


def _numeric_features(encoder: Encoder) -> Column:
    return F.array(
        F.lit(1.0), *(F.expr(feature.scaled_sql) for feature in encoder.numbers)
    )


def _active_indicator_indices(encoder: Encoder) -> Column:
    index_exprs, offset = [], len(encoder.numbers)
    for column, features in encoder.indicators.items():
        index_exprs.append(
            f"coalesce({offset} + nullif({encoder.active_indicator(column)}, 0), {_NO_ACTIVE_INDICATOR})"
        )
        offset += len(features)
    return F.expr(f"CAST(array({', '.join(index_exprs)}) AS array<bigint>)")


def _partial_cross_products(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial sums for the entries of X'X it contributes to, keyed by row-major index."""

    def to_record_batch(flat_indices: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"cell": flat_indices.ravel(), "total": totals.ravel().astype(float)}
        )

    for batch in filter(len, batches):
        dense, active = as_matrix(batch["numbers"]), as_matrix(batch["active"])
        dense_indices = np.append(np.arange(dense.shape[1] - 1), width - 1)
        yield to_record_batch(
            dense_indices[:, None] * width + dense_indices, dense.T @ dense
        )

        is_active = active != _NO_ACTIVE_INDICATOR
        levels, inverse = np.unique(active[is_active], return_inverse=True)
        level_sums = np.column_stack(
            [
                np.bincount(inverse, column)
                for column in dense[np.nonzero(is_active)[0]].T
            ]
        )
        yield to_record_batch(levels[:, None] * width + dense_indices, level_sums)
        yield to_record_batch(dense_indices * width + levels[:, None], level_sums)

        pair_indices = (active[:, :, None] * width + active[:, None, :])[
            is_active[:, :, None] & is_active[:, None, :]
        ]
        yield to_record_batch(*np.unique(pair_indices, return_counts=True))
