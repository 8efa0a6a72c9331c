"""Near-duplicate embedding detection using spherical-cap filters, verified by exact cosine similarity.

Identical vectors are deduplicated into one weighted node. Nodes are first bucketed as ids only, and a vector
is shuffled only to the filters where it needs comparing. A pair usually shares several filters and is counted
only in the largest, so tasks can return edge counts and a spanning forest instead of pairs. A dense cluster is
thus compared once, in the filter that contains all of it, and elsewhere only with nodes outside the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.llm.batches import Columns
from lintel.llm.cap_filters import CapFilters
from lintel.llm.components import connected_components, local_connected_components
from lintel.llm.tiles import assign_blocks, map_tiles
from lintel.llm.words import hash_combine
from lintel.operators.joins import salted_join
from lintel.sources.scratch import materialize

VECTORS_PER_PART = 1024
_VECTORS_PER_BATCH = 2048
_FILTERS_PER_BATCH = 2048

_VALID_ROW_PREDICATE = """label IS NOT NULL AND vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    cosine: float = 0.93,
    miss_rate: float = 1e-4,
    seed: int = 42,
) -> DataFrame:
    """Match ``(vec_id, embedding, label)`` rows with the same label and a similarity of at least ``cosine``.

    The false negative rate is about ``miss_rate`` at the threshold and far lower for more similar pairs. Pairs
    below the threshold never match. Returns one row per input row with ``vec_id``, ``n_links`` (the number of
    other rows it matches), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether
    that is its own id).

    A row matches nothing if its id or label is null, or if its vector is null, empty, zero, or contains a null,
    NaN or infinity. Vectors of different dimensions do not match. Duplicate rows match each other.
    """
    if not (0 < cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "The cosine lies above 0 and up to 1, and the miss rate between 0 and 1."
        )
    # Combine two differently seeded hashes into a 128-bit digest.
    digest_expr = "struct(xxhash64(1, label, embedding) AS high, xxhash64(2, label, embedding) AS low)"
    hashed_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        "xxhash64(label, size(embedding)) AS family",
        f"if({_VALID_ROW_PREDICATE}, {digest_expr}, NULL) AS digest",
    )
    nodes = materialize(
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest", "family")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    family_stats = nodes.groupBy("family").agg(
        F.count("*").alias("n"), F.max(F.size("embedding")).alias("dimension")
    )
    n_vectors, dimension = family_stats.agg(F.max("n"), F.max("dimension")).first()
    filters = CapFilters.design(dimension or 0, n_vectors or 0, cosine, miss_rate, seed)

    compare_fn = partial(_compare_tiles, cosine=cosine)
    tile_results = materialize(
        map_tiles(
            _assign_shared_filters(nodes, filters),
            compare_fn,
            "id long, n_links long, root long",
        )
    )
    edge_counts = tile_results.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(
        tile_results.selectExpr("id AS a", "root AS b").distinct()
    )
    node_results = (
        nodes.join(edge_counts, "id", "left")
        .join(components, "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(component, id) AS component",
        )
    )
    return salted_join(
        materialize(hashed_df.select("vec_id", "digest")),
        node_results,
        "digest",
        "left",
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )


def _assign_shared_filters(nodes: DataFrame, filters: CapFilters) -> DataFrame:
    """Assign each node's vector to the filters that need it, listing the larger filters it passes in ``earlier``."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                chunk = batch.slice(start, _VECTORS_PER_BATCH)
                row_indices, filter_ids = filters.decode(
                    _to_normalized_matrix(chunk["embedding"])
                )
                buckets = hash_combine(
                    chunk["family"].to_numpy().view(np.uint64)[row_indices], filter_ids
                )
                yield pa.record_batch(
                    {
                        "bucket": buckets.view(np.int64),
                        "id": chunk["id"].take(row_indices),
                    }
                )

    entries = materialize(
        nodes.select("id", "family", "embedding").mapInArrow(
            assign_buckets, "bucket long, id long"
        )
    )
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    buckets_by_size = F.sort_array(
        F.collect_list(F.struct("count", "bucket")), asc=False
    )["bucket"].alias("buckets")
    node_buckets = materialize(
        salted_join(entries, shared_buckets, "bucket", key_counts=shared_buckets)
        .groupBy("id")
        .agg(buckets_by_size)
    )
    # Nodes with the same first filter are already compared there, so they share a class_id in all later filters.
    members = node_buckets.selectExpr(
        "id", "buckets[0] AS first", "explode(buckets) AS bucket"
    ).selectExpr(
        "bucket", "id", "if(bucket = first, id, first) AS class_id", "1 AS size"
    )
    vectors = nodes.select("id", "copies", "embedding")
    assignments = (
        assign_blocks(members, VECTORS_PER_PART)
        .join(node_buckets, "id")
        .join(vectors, "id")
    )
    return assignments.withColumn(
        "earlier", F.expr("slice(buckets, 1, array_position(buckets, bucket) - 1)")
    ).drop("buckets")


def _to_normalized_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return the vectors as an L2-normalised float64 matrix, zero-padded to the largest dimension."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        vectors.flatten().cast(pa.float64()).to_numpy()
    )
    # Divide by the largest component first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_tiles(batch: pa.RecordBatch, bounds: np.ndarray, cosine: float) -> Columns:
    """Return each matched node's edge count and component root per tile, excluding pairs from earlier filters."""
    vectors = _to_normalized_matrix(batch["embedding"])
    ids, weights, is_outsider = (
        np.asarray(batch[name]) for name in ("id", "copies", "outsider")
    )
    part, low_part, high_part = (
        batch[name].to_numpy() for name in ("part", "low_part", "high_part")
    )
    edge_counts = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    # Most tiles contain just two dissimilar vectors, so prune those in one vectorised pass.
    starts, ends = bounds[:-1], bounds[1:]
    is_candidate = (ends - starts > 2) | (
        (vectors[starts] * vectors[ends - 1]).sum(axis=1) > cosine - 1e-9
    )
    for start, end in zip(starts[is_candidate].tolist(), ends[is_candidate].tolist()):
        tile = np.arange(start, end)
        left = tile[is_outsider[tile] & (part[tile] == low_part[start])]
        right = tile[part[tile] == high_part[start]]
        is_similar = vectors[left] @ vectors[right].T >= cosine
        if low_part[start] == high_part[start]:
            is_similar &= (left[:, None] < right) | ~is_outsider[right]
        if not is_similar.any():
            continue
        a, b = np.nonzero(
            is_similar
            & ~_shares_earlier_filter(
                batch["earlier"].take(left), batch["earlier"].take(right)
            )
        )
        a, b = left[a], right[b]
        np.add.at(edge_counts, a, weights[b])
        np.add.at(edge_counts, b, weights[a])
        roots[start:end] = start + local_connected_components(
            a - start, b - start, end - start
        )
    has_edges = edge_counts > 0
    return {
        "id": ids[has_edges],
        "n_links": edge_counts[has_edges],
        "root": ids[roots[has_edges]],
    }


def _shares_earlier_filter(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of left and right lists that share a filter."""
    has_overlap = np.zeros((len(left), len(right)), bool)
    common_filters = np.intersect1d(left.flatten(), right.flatten())
    for start in range(0, len(common_filters), _FILTERS_PER_BATCH):
        filters = common_filters[start : start + _FILTERS_PER_BATCH]
        has_overlap |= (
            _incidence_matrix(left, filters) @ _incidence_matrix(right, filters).T > 0
        )
    return has_overlap


def _incidence_matrix(filter_lists: pa.ListArray, filters: np.ndarray) -> np.ndarray:
    flat_filters = filter_lists.flatten().to_numpy()
    rows = np.repeat(
        np.arange(len(filter_lists)), filter_lists.value_lengths().to_numpy()
    )
    columns = np.minimum(np.searchsorted(filters, flat_filters), len(filters) - 1)
    is_present = filters[columns] == flat_filters
    matrix = np.zeros((len(filter_lists), len(filters)), np.float32)
    matrix[rows[is_present], columns[is_present]] = 1
    return matrix
