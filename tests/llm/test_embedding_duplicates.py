"""Test int8 candidate filtering and embedding clustering against brute-force float64 cosines."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparing import values
from tests.llm.corpora import embeddings, reference_components
from tillworks.llm.embedding_duplicates import (
    cluster_embeddings,
    iter_candidate_pairs,
    quantise,
)


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(count, dim, seed):
    """Generate vectors around a few centroids, with many pairs near a cosine similarity of 0.9."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, dim))
    return centroids[rng.integers(12, size=count)] + rng.normal(0, 0.36, (count, dim))


@pytest.mark.parametrize("width", [3, 64, 1500])
def test_candidate_filter_keeps_all_matches_and_prunes_dissimilar_pairs(width):
    vectors = units(make_clustered_vectors(400, width, width))
    is_candidate = np.zeros((400, 400), bool)
    for pairs in iter_candidate_pairs(quantise(vectors), quantise(vectors), 0.9):
        is_candidate[pairs] = True
    similarities = vectors @ vectors.T
    assert is_candidate[similarities >= 0.9].all()
    assert not is_candidate[similarities < 0.86].any()


@pytest.mark.usefixtures("either_size")
def test_edges_and_components_match_brute_force(spark):
    vectors = make_clustered_vectors(240, 16, 1)
    vectors[::3] = vectors[1]
    adjacency = (units(vectors) @ units(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    clusters_df = cluster_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), tile_rows=40
    )
    assert values(clusters_df) == [
        (i, adjacency[i].sum(), min_id, i == min_id) for i, min_id in components.items()
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan")],
        [float("inf")],
    ]
    rows = [
        (10, [1.0]),
        (11, [1e300, 1e299]),
        (12, [1e-300, 0.0]),
        *[(13, [0.0, 1.0])] * 2,
    ]
    clusters_df = cluster_embeddings(
        embeddings(spark, [*enumerate(invalid_vectors), *rows, (None, [1.0])])
    )
    assert values(clusters_df) == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 2, 10, False),
        *[(13, 1, 13, True)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(embeddings(spark, [])).isEmpty()
