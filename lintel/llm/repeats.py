"""Substring deduplication: remove passages that already occur in an earlier document.

Every window of consecutive words gets a Rabin-Karp hash, and Spark finds the first document for each
hash. One row per window would shuffle several times the corpus size, so windows are packed into runs. A
window's anchor (minimizer) is the smallest hash among its shorter n-grams. Equal windows have equal anchors
and land in the same partition, while adjacent windows usually share an anchor and therefore a row.

Two measures limit skew. Duplicates within an input slice are resolved map-side, so each slice shuffles a
window's hash only once. Anchors that are still hot are salted with the window hash. Typical causes are a
common line that appears in many different contexts, or a licence that appears in every slice.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lintel.llm.batches import (
    Columns,
    select_id_and_text,
    list_column,
    map_slices,
    find_run_starts,
)
from lintel.llm.words import (
    WHITESPACE_TABLE,
    RollingHash,
    Words,
    hash_combine,
    mix64,
    lookup_sorted_hashes,
    sliding_extreme,
)
from lintel.sources.scratch import materialize

SLICE_BYTES = 2**21
# An anchor is hot if it exceeds both this window count and this fraction of all windows.
# The fraction bounds the number of hot anchors.
BUSY_WINDOWS = 4096
HOT_ANCHOR_FRACTION = 2.0**-16
# Minimum load (window count) that a slice reports for an anchor.
LOAD_UNIT = 256


class _Windows(NamedTuple):
    """The windows of a slice. ``settled`` flags those that also occur in an earlier document of that slice.

    For any other window repeated within a text, only the first occurrence is listed, representing all of them.
    """

    row: np.ndarray
    start: np.ndarray
    hash: np.ndarray
    anchor: np.ndarray
    settled: np.ndarray


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched on the original input, before
    any removal. Each input row yields ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the maximal
    intervals of word indices, end exclusive) and the remaining ``text``, with its formatting otherwise preserved.

    Null and empty texts have no words. Duplicates within a document, or between rows with the same id, are
    kept. Rows with a null id are excluded from matching: they are left intact and do not affect other rows.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    # The version distinguishes different texts that share an id.
    versioned_docs = select_id_and_text(docs).withColumn("version", F.hash("text"))
    repeated = _find_repeated_windows(
        versioned_docs.filter("doc_id IS NOT NULL"), window
    )
    starts = repeated.groupBy("doc_id", "version").agg(
        F.collect_set("start").alias("starts")
    )
    return map_slices(
        versioned_docs.join(starts.hint("merge"), ["doc_id", "version"], "left"),
        partial(_remove_repeated_spans, window=window),
        "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string",
    )


def _find_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the document and ``start`` of each window that also occurs in an earlier document."""
    runs = map_slices(
        docs,
        partial(_runs, window=window, busy=_find_hot_anchors(docs, window)),
        "route long, doc_id long, version int, start int, settled boolean, hashes array<long>",
        SLICE_BYTES,
    )
    # Both window specs share one shuffle on route. Most routes have a single document and need not be exploded.
    by_route = Window.partitionBy("route")
    by_route_and_hash = Window.partitionBy("route", "hash")
    return (
        runs.withColumn(
            "shared", F.min("doc_id").over(by_route) < F.max("doc_id").over(by_route)
        )
        .filter("settled OR shared")
        .select(
            "route",
            "doc_id",
            "version",
            "start",
            "settled",
            F.posexplode("hashes").alias("step", "hash"),
        )
        .withColumn("first_doc", F.min("doc_id").over(by_route_and_hash))
        .filter("settled OR first_doc < doc_id")
        .selectExpr("doc_id", "version", "start + step AS start")
    )


def _find_hot_anchors(docs: DataFrame, window: int) -> np.ndarray:
    """Return the sorted anchors with too many windows for one task. They affect partitioning, never the result."""
    indexed_docs = docs.withColumn("place", F.monotonically_increasing_id())
    loads = materialize(
        map_slices(
            indexed_docs,
            partial(_estimate_anchor_loads, window=window),
            "anchor long, load long",
            SLICE_BYTES,
        )
    )
    total = loads.agg(F.sum("load")).first()[0] or 0
    by_anchor = loads.groupBy("anchor").agg(F.sum("load").alias("load"))
    hot_anchors = by_anchor.filter(
        F.col("load") > max(BUSY_WINDOWS, total * HOT_ANCHOR_FRACTION)
    ).collect()
    return np.sort(
        np.array([row.anchor for row in hot_anchors], np.int64).view(np.uint64)
    )


def _count_anchor_candidates(window: int) -> int:
    """Return the number of n-grams in a window from which its anchor is chosen."""
    return window - window // 4


def _extract_windows(part: pa.RecordBatch, window: int) -> _Windows:
    words = Words(part["text"], WHITESPACE_TABLE)
    rolling = RollingHash(words.hashes())
    row, starts = words.windows(window)
    hashes = rolling.at(starts, window)
    n_candidates = _count_anchor_candidates(window)
    anchors = mix64(
        sliding_extreme(
            np.minimum, rolling.everywhere(window - n_candidates + 1), n_candidates
        )[starts]
    )

    order = np.argsort(hashes)
    ids = part["doc_id"].to_numpy()[row[order]]
    group_starts = find_run_starts(hashes[order])
    group_sizes = np.diff(group_starts, append=len(order))
    is_duplicate = ids > np.repeat(np.minimum.reduceat(ids, group_starts), group_sizes)
    earliest = np.repeat(
        np.minimum.reduceat(np.where(is_duplicate, len(order), order), group_starts),
        group_sizes,
    )

    is_resolved, keep_mask = np.empty((2, len(order)), bool)
    is_resolved[order], keep_mask[order] = is_duplicate, (order == earliest) | (
        row[order] != row[earliest]
    )
    return _Windows(
        *(
            column[keep_mask]
            for column in (
                row,
                starts - words.bounds[row],
                hashes,
                anchors,
                is_resolved,
            )
        )
    )


def _estimate_anchor_loads(part: pa.RecordBatch, window: int) -> Columns:
    """Estimate the number of windows per anchor in a slice, excluding those resolved map-side.

    Small loads are stochastically rounded to ``LOAD_UNIT`` or zero, which keeps the estimate unbiased. This emits
    few rows, yet an anchor that is rare in each slice but present in all of them still sums to its expected total.
    """
    windows = _extract_windows(part, window)
    anchors, loads = np.unique(windows.anchor[~windows.settled], return_counts=True)
    is_sampled = (
        hash_combine(anchors, part["place"][0].as_py()) % np.uint64(LOAD_UNIT) < loads
    )
    return {
        "anchor": anchors[is_sampled].view(np.int64),
        "load": np.maximum(loads[is_sampled], LOAD_UNIT),
    }


def _runs(part: pa.RecordBatch, window: int, busy: np.ndarray) -> Columns:
    """Emit one row per run of consecutive windows with the same shuffle key (``route``)."""
    windows = _extract_windows(part, window)
    shuffle_keys = windows.anchor.copy()
    is_hot, _ = lookup_sorted_hashes(busy, windows.anchor)
    shuffle_keys[is_hot] ^= windows.hash[is_hot]
    # Windows resolved map-side need no further comparison, so salt them by document and zero their hashes.
    shuffle_keys[windows.settled] = hash_combine(
        windows.anchor[windows.settled],
        part["doc_id"].to_numpy()[windows.row[windows.settled]],
    )
    hashes = np.where(windows.settled, 0, windows.hash.view(np.int64))

    run_starts = find_run_starts(
        windows.row,
        windows.start - np.arange(len(shuffle_keys)),
        shuffle_keys,
        windows.settled,
    )
    return {
        "route": shuffle_keys[run_starts].view(np.int64),
        "doc_id": part["doc_id"].take(windows.row[run_starts]),
        "version": part["version"].take(windows.row[run_starts]),
        "start": windows.start[run_starts],
        "settled": windows.settled[run_starts],
        "hashes": list_column(hashes, np.append(run_starts, len(hashes))),
    }


def _remove_repeated_spans(part: pa.RecordBatch, window: int) -> Columns:
    """Merge each text's repeated windows into intervals and remove them along with their trailing whitespace."""
    words = Words(part["text"], WHITESPACE_TABLE)
    hashes = RollingHash(words.hashes()).everywhere(window)
    texts = part["text"].cast(pa.binary()).to_pylist()
    removed = [[] for _ in texts]
    for row in np.flatnonzero(part["starts"].is_valid()):
        doc_hashes = hashes[words.bounds[row] : words.bounds[row + 1] - window + 1]
        repeated = np.sort(doc_hashes[part["starts"][row].values.to_numpy()])
        starts = np.flatnonzero(
            repeated.take(np.searchsorted(repeated, doc_hashes), mode="clip")
            == doc_hashes
        )
        gaps = np.flatnonzero(np.diff(starts) > window)
        intervals = np.column_stack(
            [starts[np.append(0, gaps + 1)], starts[np.append(gaps, -1)] + window]
        )
        removed[row] = list(map(tuple, intervals.tolist()))

        text = texts[row]
        offsets = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]]
            - words.offsets[row],
            len(text),
        )
        keep_bounds = [0, *offsets[intervals.ravel()].tolist(), len(text)]
        texts[row] = b"".join(
            text[start:end] for start, end in zip(keep_bounds[0::2], keep_bounds[1::2])
        )
    return {
        "doc_id": part["doc_id"],
        "n_words": words.counts,
        "n_removed": [
            sum(end - start for start, end in intervals) for intervals in removed
        ],
        "removed": removed,
        "text": texts,
    }
