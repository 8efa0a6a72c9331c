"""Tests for spherical cap filters and near-duplicate embedding detection against a brute-force reference."""

from itertools import combinations

import numpy as np
import pytest

from lintel.llm import near_vectors
from lintel.llm.cap_filters import CapFilters
from tests.llm.corpus import to_multiset, connected_component_ids


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - vectors * (vectors * noise).sum(-1, keepdims=True)
    )


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    filters = CapFilters(dimension=48, n_codewords=12, level=0.3, n_codes=1)
    vectors = l2_normalize(np.random.default_rng(1).standard_normal((30, 48)))
    a, b, c = filters.codewords(0)
    directions = (
        a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :]
    ).reshape(48, -1)
    assert np.allclose(np.linalg.norm(directions, axis=0), 1)
    assert to_multiset(zip(*filters.decode(vectors))) == to_multiset(
        np.argwhere(vectors @ directions > 0.3)
    )


@pytest.mark.parametrize(
    "dimension, n_vectors", [(3, 10), (64, 5_000), (64, 1_000_000)]
)
def test_pairs_at_the_threshold_share_a_filter(dimension, n_vectors):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((500, dimension)))
    filters = CapFilters.design(dimension, n_vectors, cosine=0.93, miss_rate=1e-4)
    base_hits, paired_hits = (
        set(zip(*filters.decode(vectors)))
        for vectors in (base_vectors, make_vectors_at_cosine(base_vectors, 0.93, rng))
    )
    assert len({row for row, _ in base_hits & paired_hits}) >= 498


@pytest.mark.parametrize("part_size", [1024, 8])
def test_degrees_and_connected_components_match_brute_force(
    frame, monkeypatch, settings, part_size
):
    monkeypatch.setattr(near_vectors, "VECTORS_PER_PART", part_size)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = np.random.default_rng(3)
    centre, *unrelated_vectors = l2_normalize(rng.standard_normal((40, 16)))
    chain = [unrelated_vectors[0]]
    for cosine in (0.931, 0.94, 0.929, 0.95):
        chain.append(make_vectors_at_cosine(chain[-1], cosine, rng))
    vectors = [
        *unrelated_vectors,
        *chain,
        *(make_vectors_at_cosine(centre, 0.965, rng) for _ in range(40)),
        centre,
        centre,
        3 * centre,
    ]
    rows = [(n - 5, vector.tolist(), 1) for n, vector in enumerate(vectors)] + [
        (200, centre.tolist(), 2)
    ]
    rows += [rows[3]]
    unit_vectors = l2_normalize(np.array([vector for _, vector, _ in rows]))
    is_similar = unit_vectors @ unit_vectors.T >= 0.93
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if rows[a][2] == rows[b][2] and is_similar[a, b]
    ]
    component_ids = connected_component_ids(
        [row[0] for row in rows], ((rows[a][0], rows[b][0]) for a, b in edges)
    )
    expected = [
        (row[0], sum(index in edge for edge in edges), component_ids[row[0]])
        for index, row in enumerate(rows)
    ]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    edge_case_rows = [
        (300 + n, vector, 1) for n, vector in enumerate(invalid_vectors)
    ] + [(400, [1.0], None), (401, [1.0], None)]
    edge_case_rows += [(402, [*centre, 0.0], 1), (None, centre.tolist(), 1)]
    expected += [(vec_id, 0, vec_id) for vec_id, *_ in edge_case_rows] + [
        (500, 1, 500),
        (501, 1, 500),
    ]
    edge_case_rows += [(500, [1e300, 1e300], 1), (501, [1e-300, 1e-300], 1)]

    embeddings_df = frame(
        "vec_id long, embedding array<double>, label int", rows + edge_case_rows
    ).selectExpr("*", "1 id", "2 digest")
    result_df = near_vectors.find_near_duplicate_vectors(embeddings_df)
    assert to_multiset(result_df.collect()) == to_multiset(
        (*row, row[0] == row[2]) for row in expected
    )
