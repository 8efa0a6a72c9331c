"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, the k-gram with the smallest hash is selected as a fingerprint. Two texts that
share a full window therefore share a fingerprint within it. Each fingerprint stores a few context words
on either side, so after joining document and benchmark fingerprints, a match can be extended to its
window without rereading the texts. The corpus is scanned once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lintel.llm.batches import (
    Columns,
    lengths_to_offsets,
    concat_ranges,
    select_id_and_text,
    list_column,
    map_slices,
)
from lintel.llm.selection import select_with_resolved_id, anti_join_docs
from lintel.llm.words import CASE_FOLD_TABLE, RollingHash, Words, sliding_extreme
from lintel.operators.joins import salted_join
from lintel.sources.scratch import materialize

# A Bloom filter of 2**BLOOM_HASH_BITS bits (8 MB) prunes document fingerprints before the join (no false negatives).
BLOOM_HASH_BITS = 26

_KEY_SCHEMA = "key struct<doc_id: long, version: long>"
_FINGERPRINTS_SCHEMA = "prints array<struct<span: int, gram: long, place: int, before: array<long>, after: array<long>>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Find every match of ``window`` consecutive words between the documents and a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII characters,
    with A-Z lowercased. An item shorter than ``window`` is a single window. ``gram``, the fingerprint length,
    affects only performance. Each input row yields ``doc_id``, ``n_words``, ``n_hit`` (the matched word count),
    ``hits`` (the merged intervals of matched word positions, end exclusive) and the sorted ``item_ids``.

    Null and empty texts on either side have no words and never match. Duplicate documents produce duplicate
    results, and duplicate items count once. An item with a null id still matches but is omitted from ``item_ids``.
    """
    if not 1 <= gram <= window:
        raise ValueError(
            "A fingerprint has at least one word and at most as many as a window."
        )
    item_fingerprints = materialize(_fingerprint_benchmark(benchmark, window, gram))
    spans = sorted(
        {
            window,
            *(
                row.span
                for row in item_fingerprints.select("span").distinct().collect()
            ),
        }
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints)
    )

    # The text hash distinguishes rows that have a null id, or the same id and different texts.
    keyed_docs = select_id_and_text(docs).withColumn(
        "key", F.struct("doc_id", F.xxhash64("text").alias("version"))
    )
    fingerprint_batch = partial(
        _fingerprint_documents, spans=spans, gram=gram, sieve=bloom_filter
    )
    fingerprinted = materialize(
        map_slices(
            keyed_docs,
            fingerprint_batch,
            f"{_KEY_SCHEMA}, n_words long, {_FINGERPRINTS_SCHEMA}",
        )
    )

    matches = _join_and_extend_matches(
        fingerprinted.select("key", F.inline("prints")), item_fingerprints, window, gram
    )
    return salted_join(
        fingerprinted.select("key", "n_words"),
        _merge_match_intervals(matches),
        "key",
        "left",
    ).selectExpr(
        "key.doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(hits, array()) AS hits",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Drop documents that share a window of words with the benchmark, preserving all columns."""
    return anti_join_docs(
        docs,
        find_contamination(
            select_with_resolved_id(docs), benchmark, window, gram
        ).filter("n_hit > 0"),
    )


def _fingerprint_benchmark(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the distinct fingerprints of each benchmark item, with their context word hashes."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"))

    def fingerprint_batch(part: pa.RecordBatch) -> Columns:
        words = Words(part["text"], CASE_FOLD_TABLE)
        spans = np.union1d(np.clip(words.counts, 1, window), window).tolist()
        return {
            "item_id": part["item_id"],
            "n_words": words.counts,
            "prints": _winnow(words, spans, gram),
        }

    id_type = items.schema["item_id"].dataType.simpleString()
    fingerprinted = map_slices(
        items,
        fingerprint_batch,
        f"item_id {id_type}, n_words long, {_FINGERPRINTS_SCHEMA}",
    )
    fingerprints = fingerprinted.select(
        "item_id", "n_words", F.inline("prints")
    ).filter(f"span = least(n_words, {window})")
    return fingerprints.selectExpr(
        "span", "gram", "before AS item_before", "after AS item_after", "item_id"
    ).distinct()


def _fingerprint_documents(
    part: pa.RecordBatch, spans: Sequence[int], gram: int, sieve: Broadcast
) -> Columns:
    words = Words(part["text"], CASE_FOLD_TABLE)
    return {
        "key": part["key"],
        "n_words": words.counts,
        "prints": _winnow(words, spans, gram, sieve.value),
    }


def _build_bloom_filter(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the benchmark fingerprints, indexed by their leading bits."""
    bit = f"shiftrightunsigned(gram, {64 - BLOOM_HASH_BITS})"
    blocks = item_fingerprints.groupBy(F.expr(f"{bit} DIV 64")).agg(
        F.expr(f"bit_or(shiftleft(1L, int({bit} % 64)))")
    )
    indices, bitmasks = blocks.toArrow().columns
    bloom_filter = np.zeros(2**BLOOM_HASH_BITS // 64, np.int64)
    bloom_filter[indices.to_numpy()] = bitmasks.to_numpy()
    return bloom_filter


def _winnow(
    words: Words, spans: Sequence[int], gram: int, sieve: np.ndarray | None = None
) -> pa.ListArray:
    """Fingerprint each text for every window length in ``spans``, pruning with the Bloom filter ``sieve`` if given."""
    hashes = words.hashes()
    rolling_hash = RollingHash(hashes)
    rows, fingerprints = [], []
    for span in spans:
        size = min(gram, span)
        context_size = span - size
        gram_hashes = rolling_hash.everywhere(size)
        selected = _window_minima(gram_hashes, words.windows(span)[1], context_size + 1)
        if sieve is not None:
            bit = (gram_hashes[selected] >> np.uint64(64 - BLOOM_HASH_BITS)).view(
                np.int64
            )
            selected = selected[(sieve[bit >> 6] >> (bit & 63)) & 1 == 1]

        row = np.searchsorted(words.bounds, selected, "right") - 1
        position = selected - words.bounds[row]
        fields = {
            "span": np.full(len(selected), span, np.int32),
            "gram": gram_hashes[selected].view(np.int64),
            "place": position.astype(np.int32),
            "before": _gather_context_hashes(
                hashes, selected - 1, -1, np.minimum(context_size, position)
            ),
            "after": _gather_context_hashes(
                hashes,
                selected + size,
                1,
                np.minimum(context_size, words.counts[row] - position - size),
            ),
        }
        rows.append(row)
        fingerprints.append(
            pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )
    row = np.concatenate(rows)
    sorted_fingerprints = pa.concat_arrays(fingerprints).take(
        np.argsort(row, kind="stable")
    )
    return list_column(
        sorted_fingerprints,
        lengths_to_offsets(np.bincount(row, minlength=len(words.counts))),
    )


def _window_minima(
    gram_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices of the minimum hashes, including ties, in the windows of ``width`` beginning at ``starts``."""
    minima = np.zeros(len(gram_hashes) + width - 1, np.uint64)
    minima[starts + width - 1] = sliding_extreme(np.minimum, gram_hashes, width)[starts]
    return np.flatnonzero(sliding_extreme(np.maximum, minima, width) == gram_hashes)


def _gather_context_hashes(
    hashes: np.ndarray, starts: np.ndarray, direction: int, lengths: np.ndarray
) -> pa.ListArray:
    indices = np.repeat(starts, lengths) + direction * concat_ranges(lengths)
    return list_column(hashes[indices].view(np.int64), lengths_to_offsets(lengths))


def _join_and_extend_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame, window: int, gram: int
) -> DataFrame:
    """Join on fingerprint, extend each match while the context words are equal, and keep those that span a window.

    The join is salted to handle skew, since one leaked item may appear in much of the corpus.
    """

    def build_match_length_sql(side: str) -> str:
        offsets = range(window - gram + 1)
        when_clauses = (
            f"WHEN (get({side}, {n}) = get(item_{side}, {n})) IS NOT TRUE THEN {n}"
            for n in offsets
        )
        return f"CASE {' '.join(when_clauses)} END"

    return (
        salted_join(
            doc_fingerprints,
            item_fingerprints.withColumnRenamed("span", "item_span"),
            "gram",
        )
        .filter("span = item_span")
        .selectExpr(
            "key",
            "item_id",
            "span",
            f"bigint(place - {build_match_length_sql('before')}) AS start",
            f"bigint(place + least(span, {gram}) + {build_match_length_sql('after')}) AS end",
        )
        .filter("end - start >= span")
    )


def _merge_match_intervals(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches per document, returning the intervals, matched word count and item ids."""
    match_ranges = matches.groupBy("key", "start", "end").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_item_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("item_ids")))
    ).alias("item_ids")
    intervals = (
        match_ranges.withColumn("apart", F.col("start") > prev_max_end)
        .withColumn("interval", F.count_if("apart").over(doc_window))
        .groupBy("key", "interval")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), merged_item_ids)
    )
    return intervals.groupBy("key").agg(
        F.expr("sum(end - start) AS n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hits"),
        merged_item_ids,
    )
