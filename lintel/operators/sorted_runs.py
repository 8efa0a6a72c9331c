"""Partition-local totals over runs of equal keys in sorted data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lintel.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Internal columns: a row's ID in sort order, its block ID, its group key and the first row ID of its run.
PLACE = "_place"
BLOCK = "_block"
GROUP = "_group"
RUN = "_run"

_ROWS_PER_BATCH = 2**15


def change_points(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the start index of each run of equal keys. ``keys`` must be non-empty and contain no nulls."""
    return np.append(0, np.flatnonzero(pc.not_equal(keys[1:], keys[:-1])) + 1)


def total_column_names(columns: Sequence[str]) -> list[str]:
    """Return the names of the columns that :func:`totals_within_runs` adds."""
    return [
        RUN,
        *(
            f"{name}_{suffix}"
            for name in columns
            for suffix in ("before", "total", "next")
        ),
    ]


def totals_within_runs(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Add each count column's exclusive running sum, total and next value within each group and block."""
    for block in _group_batches_by_block(batches):
        run_starts = change_points(block[GROUP])
        run_lengths = np.diff(run_starts, append=len(block))
        is_run_end = np.repeat(run_starts + run_lengths - 1, run_lengths) == np.arange(
            len(block)
        )
        total_arrays = [np.repeat(block[PLACE].to_numpy()[run_starts], run_lengths)]
        for name in columns:
            counts = block[name].to_numpy().astype(np.int64)
            prefix_sums = np.cumsum(counts) - counts
            total_arrays += [
                prefix_sums - np.repeat(prefix_sums[run_starts], run_lengths),
                np.repeat(np.add.reduceat(counts, run_starts), run_lengths),
                pa.array(np.roll(counts, -1), mask=is_run_end),
            ]
        totals = pa.table(
            [*block.columns, *total_arrays],
            [*block.column_names, *total_column_names(columns)],
        )
        yield from totals.to_batches(_ROWS_PER_BATCH)


def _group_batches_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    slices = (
        batch[start:end]
        for batch in filter(len, batches)
        for start, end in pairwise([*change_points(batch[BLOCK]), len(batch)])
    )
    for _, block_slices in groupby(
        slices, lambda batch_slice: batch_slice[BLOCK][0].as_py()
    ):
        yield pa.Table.from_batches(block_slices)
