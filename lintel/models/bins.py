"""Feature binning for tree models: one small integer code per column, regardless of its number of indicators.

A numeric column's code is its bin index, and a categorical column's code is the index of its active indicator.
Codes are unsigned, so the single comparison ``high - code < width`` matches either the top ``width`` bins of a
numeric column or, with a width of 1, the categorical level ``high``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.draws import RandomSource
from lintel.models.features import Encoder
from lintel.workers import as_matrix, register_pickle_by_value

register_pickle_by_value(__name__)

N_BINS = 32
# As in MLlib, bin edges are computed from a random sample of about this many rows. Trees train on all rows.
EDGE_SAMPLE_ROWS = 10_000

_ROWS_PER_BLOCK = 2**18

# The code matrix (one row per input row), the 0/1 labels, and 64 random bits derived from each row's key.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


class Bins:
    """The bin ``edges`` of each numeric column and the number of ``levels`` of each categorical column.

    For each feature, ``column`` is its column in the code matrix, ``high`` is the code of its last bin and
    ``top`` is the index of that bin.
    """

    def __init__(self, edges: Sequence[Sequence[float]], levels: Sequence[int]):
        self.edges, self.levels = edges, levels
        self.n_codes = [1 + max_code for max_code in (*map(len, edges), *levels)]
        self.dtype = np.min_scalar_type(max(len(self.n_codes), *self.n_codes))
        numeric = [
            (column, len(column_edges), len(column_edges))
            for column, column_edges in enumerate(edges)
        ]
        indicators = [
            (column, level + 1, 1)
            for column, n in enumerate(levels, start=len(edges))
            for level in range(n)
        ]
        self.column, self.high, self.top = np.array(
            [*numeric, *indicators], self.dtype
        ).T.copy()

    def codes(self, values: pa.ListArray) -> np.ndarray:
        """Convert a column produced by :func:`raw_feature_array` to a code matrix."""
        columns = as_matrix(values).T
        codes = np.empty((len(values), len(self.n_codes)), self.dtype)
        for i, column in enumerate(columns):
            codes[:, i] = (
                np.searchsorted(self.edges[i], column)
                if i < len(self.edges)
                else column
            )
        return codes


def fit_bins(
    encoder: Encoder, df: DataFrame, keys: DataFrame, n_rows: int, seed: int
) -> Bins:
    """Fit approximate quantile bins to ``n_rows`` rows, matching MLlib on data partitioned and sorted like ``keys``."""
    fraction = min(EDGE_SAMPLE_ROWS / n_rows, 1.0)
    sample = (
        df.join(
            F.broadcast(_sample_like_mllib(keys, fraction, seed)), keys.columns, "semi"
        )
        if fraction < 1
        else df
    )
    numeric = as_matrix(
        sample.select(raw_feature_array(encoder)).toArrow()[0].combine_chunks()
    ).T[: len(encoder.numbers)]
    edges = [_compute_bin_edges(values, fraction * n_rows) for values in numeric]
    return Bins(edges, [len(features) for features in encoder.indicators.values()])


def cache_blocks(
    bins: Bins, encoder: Encoder, df: DataFrame, key: str, label: str, n_partitions: int
) -> RDD[Block]:
    """Bin all rows and cache them as blocks, distributed evenly across ``n_partitions`` partitions."""
    inputs = df.select(
        raw_feature_array(encoder), label, RandomSource(key, "resample").bits()
    ).toDF("values", "label", "bits")
    packed = inputs.mapInArrow(
        partial(_pack_batches, bins), "codes binary, labels binary, bits binary"
    )
    blocks = packed.repartition(n_partitions).rdd.mapPartitions(
        partial(_unpack_blocks, bins)
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
    return blocks


def raw_feature_array(encoder: Encoder) -> Column:
    """Build an array of the imputed numeric values followed by each categorical column's active indicator index."""
    exprs = [
        *(feature.filled_sql for feature in encoder.numbers),
        *map(encoder.active_indicator, encoder.indicators),
    ]
    return F.expr(f"CAST(array({', '.join(exprs)}) AS array<double>)")


def concat_blocks(blocks: Iterable[Block]) -> Block:
    """Concatenate blocks row-wise into a single block."""
    return tuple(np.concatenate(arrays) for arrays in zip(*blocks, strict=True))


def _sample_like_mllib(keys: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib's trees do for this seed. PySpark's own samplers would select different rows."""
    spark = keys.sparkSession
    rng = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(seed)
    sampled_rdd = keys._jdf.javaRDD().sample(False, fraction, rng.nextInt())
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, keys._jdf.schema()), spark
    )


def _compute_bin_edges(values: np.ndarray, n_expected: float) -> list[float]:
    """Return midpoints between adjacent distinct values: all if there are few, otherwise those nearest the quantiles.

    As in MLlib, the number of zeros is inferred as the expected sample size minus the number of non-zero values.
    """
    distinct, counts = np.unique(values[values != 0], return_counts=True)
    if (n_zeros := n_expected - counts.sum()) > 0.5:
        zero_idx = np.searchsorted(distinct, 0)
        distinct = np.insert(distinct, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, n_zeros)
    midpoints = (distinct[:-1] / 2 + distinct[1:] / 2).tolist()
    if len(distinct) <= N_BINS:
        return midpoints
    edges = []
    for midpoint, rank in zip(
        midpoints, (np.cumsum(counts) - counts / 2)[1:], strict=True
    ):
        if rank > (len(edges) + 1) * n_expected / N_BINS:
            edges.append(midpoint)
    return edges


def _pack_batches(
    bins: Bins, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        labels = batch["label"].to_numpy()
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("Trees need a label of 0 or 1.")
        arrays = (
            bins.codes(batch["values"]),
            labels.astype(np.uint8),
            batch["bits"].to_numpy(),
        )
        yield pa.record_batch(
            [[array.tobytes()] for array in arrays], ["codes", "labels", "bits"]
        )


def _unpack_blocks(
    bins: Bins, packed: Iterator[tuple[bytes, bytes, bytes]]
) -> Iterator[Block]:
    buffer, n_buffered_rows = [], 0
    for codes, labels, bits in packed:
        matrix = np.frombuffer(codes, bins.dtype).reshape(len(labels), -1)
        buffer.append(
            (matrix, np.frombuffer(labels, np.uint8), np.frombuffer(bits, np.uint64))
        )
        n_buffered_rows += len(labels)
        if n_buffered_rows >= _ROWS_PER_BLOCK:
            yield concat_blocks(buffer)
            buffer, n_buffered_rows = [], 0
    if buffer:
        yield concat_blocks(buffer)
