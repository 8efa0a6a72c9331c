"""Pack tokenised documents into training sequences with minimal padding.

Pieces of equal length are interchangeable, so the packing plan is built from the length histogram alone and
its size depends on the sequence length, not on the corpus. Spark tokenises and splits the documents,
ranks the pieces within each length, and looks up each rank in the plan.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lintel.frames import create_small_dataframe
from lintel.llm.batches import (
    Columns,
    lengths_to_offsets,
    concat_ranges,
    select_id_and_text,
    list_column,
    map_slices,
)
from lintel.llm.layouts import Layout, plan_layouts
from lintel.llm.tokens import CachingTokenizer
from lintel.sources.scratch import materialize

SLICE_BYTES = 2**21
LEAST_SHARD = 256

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, first_offset long, per_sequence long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, using as few as the planner can.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than ``capacity``
    are split; the first piece may be shorter and the rest are full. Returns one row per piece with ``doc_id``,
    ``piece`` (zero-based), ``start`` within the document, ``length``, ``ids_crc32`` (over the ids as little-endian
    32-bit integers), ``sequence_id``, ``offset`` within the sequence, and ``ids`` if ``with_ids`` is set.
    Sequences are numbered from 0 and have no gaps.

    A null or empty text produces one piece containing ``end_id``. Every input row is packed, including
    duplicates and rows with a null id. The result does not depend on row order or partitioning.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    split_fn = partial(
        _pieces, shared=tokenizer_broadcast, capacity=capacity, end_id=end_id
    )
    pieces = materialize(
        map_slices(
            select_id_and_text(docs),
            split_fn,
            _PIECE_SCHEMA + ", ids array<int>" * with_ids,
            SLICE_BYTES,
        )
    )

    histogram = dict(pieces.groupBy("length").count().collect())
    slots = create_small_dataframe(
        spark, _generate_slots(plan_layouts(histogram, capacity)), _SLOTS_SCHEMA
    )
    return (
        _rank_within_length(pieces, histogram)
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            *(name for name in pieces.columns if name != "ids"),
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
            *(["ids"] if with_ids else []),
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _pieces(
    part: pa.RecordBatch, shared: Broadcast, capacity: int, end_id: int
) -> Columns:
    # Workers reuse a broadcast value across tasks, so storing the tokenizer in it preserves its cache.
    if "tokenizer" not in shared.value:
        shared.value["tokenizer"] = CachingTokenizer(shared.value["definition"])
    token_ids, bounds = shared.value["tokenizer"].encode(part["text"])
    token_ids = np.insert(token_ids, bounds[1:], end_id).astype("<u4", copy=False)

    doc_lengths = np.diff(bounds) + 1
    n_pieces = (doc_lengths + capacity - 1) // capacity
    row_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = concat_ranges(n_pieces)
    ends = (
        doc_lengths[row_indices]
        - (n_pieces[row_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    offsets = lengths_to_offsets(ends - starts)
    return {
        "doc_id": part["doc_id"].take(row_indices),
        "piece": piece_indices,
        "start": starts,
        "length": ends - starts,
        "ids_crc32": [
            zlib.crc32(token_ids[start:end])
            for start, end in zip(offsets[:-1], offsets[1:])
        ],
        "ids": list_column(token_ids.view("<i4"), offsets),
    }


def _generate_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and the position of the first piece for each length in each layout."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.pieces.items():
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + per_sequence * layout.repeats
            yield length, first_rank, next_rank[
                length
            ], first_sequence, offset, per_sequence
            offset += length * per_sequence
        first_sequence += layout.repeats


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each piece length. Frequent lengths are sharded to avoid skew."""
    # This shard size keeps both the pieces per shard and the shards per length small.
    shard_size = max(LEAST_SHARD, math.isqrt(sum(histogram.values())))
    shard_counts = [
        (length, count // shard_size + 1) for length, count in histogram.items()
    ]
    shard_counts_df = F.broadcast(
        create_small_dataframe(
            pieces.sparkSession, shard_counts, "length long, shards long"
        )
    )
    shard_expr = F.expr("pmod(xxhash64(doc_id, piece, ids_crc32), shards)")
    sharded_df = pieces.join(shard_counts_df, "length").withColumn("shard", shard_expr)

    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    offsets = (
        sharded_df.groupBy("length", "shard")
        .count()
        .select("length", "shard", shard_offset.alias("earlier"))
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("doc_id", "piece", "ids_crc32")
    )
    return sharded_df.join(offsets.hint("merge"), ["length", "shard"]).withColumn(
        "rank", F.col("earlier") + rank_in_shard - 1
    )
