"""Tests for no-random-access (NRA) top-k search against a brute-force ranking."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparing import values
from tests.llm.corpora import embeddings
from tillworks.llm.top_k import quantize_vector, search_top_k, top_inner_products


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-int(np.dot(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sorted(results)


@pytest.mark.parametrize("spread", [1, 1000])
def test_sharded_search_matches_brute_force_with_ties(spark, spread):
    vectors = np.random.default_rng(1).integers(-spread, spread + 1, (300, 6))
    rows = list(enumerate(vectors.tolist()))
    queries_df = embeddings(spark, rows[::9], "long")
    candidates_df = embeddings(spark, rows, "long")
    top_k_df = top_inner_products(
        queries_df, candidates_df, 5, shard_rows=70, block_rows=12
    )
    assert values(top_k_df) == brute_force_top_k(rows[::9], rows, 5)


def test_search_stops_early_once_top_k_is_final():
    vectors = np.random.default_rng(2).integers(-10, 10, (1000, 8))
    vectors[[3, 500]] = 1000
    ((_, top_indices, depth),) = search_top_k(np.ones((1, 8), np.int64), vectors, 2)
    assert (top_indices.tolist(), 2 * depth) == ([3, 500], len(vectors) // 2)


def test_handles_nulls_duplicates_ragged_vectors_and_overflow(spark):
    rows = [
        (1, [2, 3]),
        (2, [5]),
        (2, [5]),
        (2, [1]),
        (3, []),
        (4, None),
        (5, [1, None]),
    ]
    rows += [(None, [9, 9]), (6, [2**62, 2**62]), (7, [-(2**62), -(2**62)])]
    vectors_df = embeddings(spark, rows, "long")
    assert values(
        top_inner_products(vectors_df.filter("vec_id IN (1, 4, 5)"), vectors_df, 9)
    ) == [
        (1, 1, 6, 2**63 - 1),
        (1, 2, 2, 10),
        (1, 3, 3, 0),
        (1, 4, 7, -(2**63)),
    ]


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_df = embeddings(spark, [(1, [1])], "long")
    empty_df = embeddings(spark, [], "long")
    for queries_df, candidates_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert top_inner_products(queries_df, candidates_df, 5).isEmpty()


def test_quantize_floors_finite_vectors_and_nulls_others(spark):
    rows = [
        (1, [-0.001, 0.5]),
        (2, [float("nan")]),
        (3, [float("-inf")]),
        (4, [None]),
        (5, None),
    ]
    quantized_df = embeddings(spark, rows).select(
        quantize_vector("embedding", 256).alias("parts")
    )
    assert values(quantized_df, "parts") == [None] * 4 + [[-1, 128]]
