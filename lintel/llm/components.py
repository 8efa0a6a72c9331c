"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.operators.joins import salted_join
from lintel.sources.scratch import materialize

EDGES_PER_TASK = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node ``id`` in the edges ``(a, b)`` with the smallest id reachable from it, as ``component``.

    Self-loops are ignored. Each iteration merges every node into the neighbour with the smallest hash (randomised
    contraction; Bögeholz, Brand and Todor, 2020). This removes a constant fraction of the nodes regardless
    of topology, until at most ``EDGES_PER_TASK`` edges remain for a single task to resolve in memory.
    """
    edges = materialize(edges.filter("a != b").select("a", "b"))
    merges = []
    while edges.count() > EDGES_PER_TASK:
        endpoints = edges.selectExpr("explode(array(a, b)) AS id", "a", "b")
        min_neighbour = f"min(least(struct(xxhash64(a, {len(merges)}), a AS id), struct(xxhash64(b, {len(merges)}), b AS id)))"
        merges.append(
            materialize(
                endpoints.groupBy("id").agg(F.expr(f"{min_neighbour}.id AS component"))
            )
        )
        contracted = _relabel_with_components(
            _relabel_with_components(edges, "a", merges[-1]), "b", merges[-1]
        ).filter("a != b")
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _resolve_components_locally, "id long, component long"
        )
    )
    if not merges:
        return labels
    for merge in reversed(merges):
        labels = materialize(_relabel_with_components(merge, "component", labels))
    min_ids = materialize(
        labels.groupBy("component").agg(F.min("id")).toDF("id", "component")
    )
    return materialize(_relabel_with_components(labels, "component", min_ids))


def local_connected_components(
    a: np.ndarray, b: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node reachable via the edges ``(a, b)`` for each node from 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots


def _relabel_with_components(
    df: DataFrame, column: str, labels: DataFrame
) -> DataFrame:
    """Replace the ids in ``column`` with their component labels, leaving unmatched ids unchanged."""
    joined = salted_join(
        df, labels.selectExpr(f"id AS {column}", "component AS target"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()]).ravel()
        for batch in batches
    ]
    if endpoints:
        ids, nodes = np.unique(np.concatenate(endpoints), return_inverse=True)
        yield pa.record_batch(
            {
                "id": ids,
                "component": ids[
                    local_connected_components(nodes[0::2], nodes[1::2], len(ids))
                ],
            }
        )
