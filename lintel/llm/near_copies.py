"""Near-duplicate document detection using Order MinHash, with banded alignment for verification.

Texts whose sketches match in a hash table share a bucket, and every pair in a bucket is a candidate. Since
only cluster membership matters, few pairs need to be compared:

1. Texts with identical words are deduplicated into a single node.
2. Each bucket member is aligned with the bucket's leader (its smallest id). This connects a group of
   duplicates of any size with one alignment per duplicate.
3. Texts with too many shingles that no other candidate has cannot match and are pruned.
   This empties the buckets caused by a common passage.
4. Buckets that still contain multiple clusters are compared pairwise, in tiles of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.functions.sql import named
from lintel.llm.alignment import has_common_subsequence
from lintel.llm.batches import (
    Columns,
    concat_ranges,
    select_id_and_text,
    list_column,
    map_slices,
)
from lintel.llm.components import connected_components
from lintel.llm.selection import (
    select_with_resolved_id,
    deduplicate_by_id,
    semi_join_docs,
    anti_join_docs,
)
from lintel.llm.shingles import Shingles
from lintel.llm.tiles import assign_blocks, map_tiles
from lintel.operators.joins import salted_join
from lintel.sources.scratch import materialize

SHINGLES_PER_BLOCK = 2**18
# Prevents floating-point error from pushing a product such as 0.8 * 5 above its exact integer value.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if an alignment matches, in order, at least ``threshold`` of the longer
    text's shingles of ``shingle`` words. A pair with similarity s collides in one table with probability about
    ``(s / (2 - s)) ** n_minima``. The defaults miss 2 in 10,000 pairs at 0.8 and 4 in a million at 0.85.
    """

    threshold: float = 0.8
    shingle: int = 5
    n_minima: int = 3
    n_tables: int = 24

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle, self.n_minima, self.n_tables) < 1
        ):
            raise ValueError(
                "The threshold lies above 0 and up to 1, and the sizes are positive."
            )

    def needed(self, size_a: np.ndarray | int, size_b: np.ndarray | int) -> np.ndarray:
        """Return the number of matching shingles required for texts with the given shingle counts."""
        return np.ceil(self.threshold * np.maximum(size_a, size_b) - _EPSILON).astype(
            np.int64
        )

    def reached(self, matches: str, size: str) -> str:
        """Return a SQL predicate that checks whether ``matches`` out of ``size`` shingles meets the threshold."""
        return f"{matches} >= {self.threshold}D * {size} - {_EPSILON}D"


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into connected components of near duplicates.

    Returns one row per input row with ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``kept``
    (whether the two are equal). Null text is treated as empty. Texts with no words, or shorter than a shingle,
    match only their exact duplicates. Rows with the same id are treated as one document. A row with a null id
    has no cluster and is kept.
    """
    input_df = select_id_and_text(docs)
    sketch_fn = partial(_compute_sketches, similarity=similarity)
    sketches = materialize(
        map_slices(
            input_df,
            sketch_fn,
            "doc_id long, digest binary, size long, buckets array<long>",
        )
    )
    nodes = materialize(
        sketches.filter("doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("id"),
            F.first("size").alias("size"),
            F.first("buckets").alias("buckets"),
        )
    )
    members = materialize(_find_candidate_buckets(nodes))
    texts = materialize(
        semi_join_docs(input_df, members.selectExpr("id AS doc_id").distinct())
        .distinct()
        .toDF("id", "text")
    )

    leader_components = connected_components(
        _find_leader_edges(members, texts, similarity)
    )
    non_leaders = members.filter("count > 2 AND id != leader.id").select(
        "bucket", "id", "size"
    )
    candidates = non_leaders.join(
        _find_unmatchable_members(non_leaders, texts, similarity), "id", "left_anti"
    )
    remaining_edges = _find_remaining_edges(
        materialize(_with_class_id(candidates, leader_components)), texts, similarity
    )
    components = connected_components(
        leader_components.toDF("a", "b").union(remaining_edges)
    )

    clusters = _with_class_id(nodes.select("id", "digest"), components).select(
        "digest", "class_id"
    )
    return salted_join(
        sketches.select("doc_id", "digest"), clusters, "digest", "left"
    ).selectExpr(
        "doc_id",
        "nvl2(doc_id, class_id, NULL) AS class_id",
        "coalesce(doc_id = class_id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each cluster, preserving all columns and deduplicating by id."""
    clusters = near_duplicate_classes(select_with_resolved_id(docs), similarity)
    duplicate_ids = materialize(
        clusters.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = anti_join_docs(docs, duplicate_ids)
    repeated_ids = duplicate_ids.filter("kept")
    return (
        unique_docs
        if repeated_ids.isEmpty()
        else unique_docs.union(deduplicate_by_id(semi_join_docs(docs, repeated_ids)))
    )


def _compute_sketches(part: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    shingles = Shingles(part["text"], similarity.shingle)
    sketches = shingles.sketches(similarity.n_tables, similarity.n_minima).view(
        np.int64
    )
    return {
        "doc_id": part["doc_id"],
        "digest": shingles.digests(),
        "size": shingles.counts,
        "buckets": list_column(
            sketches.ravel(), np.arange(len(part) + 1) * similarity.n_tables
        ),
    }


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per member of each multi-member bucket, with the bucket's ``count`` and ``leader``."""
    entries = nodes.selectExpr("explode(buckets) AS bucket", "id", "size")
    buckets = entries.groupBy("bucket").agg(
        *named(count="count(*)", id="min(id)", size="min_by(size, id)")
    )
    shared_buckets = materialize(
        buckets.filter("count > 1").selectExpr(
            "bucket", "count", "struct(id, size) AS leader"
        )
    )
    return salted_join(entries, shared_buckets, "bucket", key_counts=shared_buckets)


def _with_class_id(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "id", "left").selectExpr(
        *nodes.columns, "coalesce(component, id) AS class_id"
    )


def _find_leader_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified near-duplicate edges between bucket members and their leaders."""
    size_predicate = similarity.reached(
        "least(size, leader.size)", "greatest(size, leader.size)"
    )
    candidate_pairs = members.filter(
        f"id != leader.id AND {size_predicate}"
    ).selectExpr("id", "leader.id AS leader")
    pairs = materialize(candidate_pairs.distinct())
    pairs_with_texts = salted_join(
        pairs, texts.toDF("leader", "leader_text"), "leader"
    ).join(texts, "id")

    def verify_pairs(part: pa.RecordBatch) -> Columns:
        member, leader = (
            Shingles(part[name], similarity.shingle) for name in ("text", "leader_text")
        )
        min_matches = similarity.needed(member.counts, leader.counts)
        verified = part.filter(
            [
                has_common_subsequence(member.of(row), leader.of(row), min_matches[row])
                for row in range(len(part))
            ]
        )
        return {"a": verified["leader"], "b": verified["id"]}

    return map_slices(pairs_with_texts, verify_pairs, "a long, b long")


def _find_unmatchable_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids of members that share too few shingles with all others combined to match any of them."""

    def count_shingles(part: pa.RecordBatch) -> Columns:
        shingles = Shingles(part["text"], similarity.shingle)
        unique_shingles, first_indices, counts = np.unique(
            shingles.labelled(), return_index=True, return_counts=True
        )
        row_indices = shingles.owners[first_indices]
        ids = part["id"].take(row_indices)
        sizes = shingles.counts[row_indices]
        return {
            "shingle": unique_shingles.view(np.int64),
            "n": counts,
            "id": ids,
            "size": sizes,
        }

    member_texts = texts.join(members.select("id").distinct(), "id", "left_semi")
    shingle_counts = (
        map_slices(
            member_texts, count_shingles, "shingle long, n long, id long, size long"
        )
        .groupBy("shingle")
        .agg(
            F.sum("n").alias("n"), F.min("id").alias("id"), F.min("size").alias("size")
        )
    )
    unshared_counts = shingle_counts.filter("n = 1").groupBy("id", "size").count()
    return unshared_counts.filter(
        f"NOT {similarity.reached('size - count', 'size')}"
    ).select("id")


def _find_remaining_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges to merge all clusters that have near duplicates in the same bucket."""

    def compare_tiles(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        tiles = (
            batch.slice(start, end - start)
            for start, end in zip(bounds[:-1], bounds[1:])
        )
        edges = {edge for tile in tiles for edge in _find_tile_edges(tile, similarity)}
        return {"a": [a for a, _ in edges], "b": [b for _, b in edges]}

    return map_tiles(
        assign_blocks(members, SHINGLES_PER_BLOCK).join(texts, "id"),
        compare_tiles,
        "a long, b long",
    )


def _find_tile_edges(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    """Find edges by aligning each ``outsider`` row with members of other clusters that share enough shingles."""
    shingles = Shingles(tile["text"], similarity.shingle)
    labelled_shingles = shingles.labelled()
    sort_order = np.argsort(labelled_shingles)
    sorted_shingles = labelled_shingles[sort_order]
    row_indices = shingles.owners[sort_order]
    ids = tile["id"].to_pylist()
    class_ids = tile["class_id"].to_numpy().copy()

    edges = []
    for row in np.flatnonzero(tile["outsider"]):
        row_shingles = labelled_shingles[
            shingles.bounds[row] : shingles.bounds[row + 1]
        ]
        starts = np.searchsorted(sorted_shingles, row_shingles)
        doc_counts = np.searchsorted(sorted_shingles, row_shingles, "right") - starts
        overlap = np.bincount(
            row_indices[np.repeat(starts, doc_counts) + concat_ranges(doc_counts)],
            minlength=len(ids),
        )
        min_matches = similarity.needed(shingles.counts, len(row_shingles))
        for other in np.flatnonzero(
            (overlap >= min_matches) & (class_ids != class_ids[row])
        ):
            if class_ids[other] != class_ids[row] and has_common_subsequence(
                shingles.of(row), shingles.of(other), min_matches[other]
            ):
                class_ids[class_ids == class_ids[other]] = class_ids[row]
                edges.append((ids[row], ids[other]))
    return edges
