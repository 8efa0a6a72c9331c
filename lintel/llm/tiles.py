"""Pairwise comparison within buckets, in tasks of bounded size.

A large bucket is split into blocks, and each pair of blocks (a tile) is processed by a single task. The task
compares in memory and returns only per-member results, so pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.llm.batches import Columns, find_run_starts
from lintel.operators.joins import salted_join
from lintel.sources.scratch import materialize

_TILE_KEY_COLUMNS = ("bucket", "low_part", "high_part")


def assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Assign ``(bucket, id, class_id, size)`` rows to blocks of about ``block_size``, for :func:`map_tiles`.

    Members of the same class need no comparison, so single-class buckets are dropped. In other buckets, only
    pairs that include an ``outsider`` (a member outside the largest class) are guaranteed to share a tile.
    """
    class_sizes = members.groupBy("bucket", "class_id").agg(F.sum("size").alias("size"))
    multi_class_buckets = materialize(
        class_sizes.groupBy("bucket")
        .agg(
            F.expr("sum(size) AS total"),
            F.expr("max(struct(size, class_id)) AS largest"),
        )
        .where("largest.size < total")
        .selectExpr(
            "bucket",
            "largest.class_id AS largest_class",
            f"ceil((total - largest.size) / {block_size}) AS outer_parts",
            f"if(total > {block_size}, ceil(largest.size / {block_size}), 0) AS inner_parts",
        )
    )
    in_inner_block = "class_id = largest_class AND inner_parts > 0"
    return salted_join(members, multi_class_buckets, "bucket").selectExpr(
        "bucket",
        "id",
        "class_id",
        "class_id != largest_class AS outsider",
        f"if({in_inner_block}, outer_parts + pmod(xxhash64(id), inner_parts), pmod(xxhash64(id), outer_parts)) AS part",
        f"if({in_inner_block}, outer_parts, outer_parts + inner_parts) AS parts_met",
    )


def map_tiles(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch, np.ndarray], Columns],
    ddl: str,
) -> DataFrame:
    """Apply ``compare`` to each batch of complete tiles and its tile boundaries, and return the resulting rows.

    Each member belongs to one block (``part``) of a ``bucket`` and is paired with blocks 0 to ``parts_met - 1``.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _rebatch_by_tile(batches):
            yield pa.RecordBatch.from_pydict(compare(batch, bounds), arrow_schema)

    replicated = (
        members.withColumn("other", F.explode(F.expr("sequence(0, parts_met - 1)")))
        .withColumns(
            {
                "low_part": F.least("part", "other"),
                "high_part": F.greatest("part", "other"),
            }
        )
        .drop("other", "parts_met")
    )
    return (
        replicated.repartition(*_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS)
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup sorted batches so that no tile is split across batches."""
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        tile_starts = find_run_starts(
            *(batch[name].to_numpy() for name in _TILE_KEY_COLUMNS)
        )
        if len(tile_starts) > 1:
            yield batch.slice(0, tile_starts[-1]), tile_starts
        pending = batch.slice(tile_starts[-1])
    if pending is not None:
        yield pending, np.array([0, len(pending)])
