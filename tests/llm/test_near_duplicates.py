"""Test BagMinHash signatures and near-duplicate clustering against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, reference_components, prose
from tillworks.llm.bag_minhash import MultisetBatch
from tillworks.llm.near_duplicates import NearDuplicateDetector


def bag(text, size=5):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def similarity(left, right):
    return (left & right).total() / (left | right).total()


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def reference_clusters(texts):
    multisets = list(map(bag, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = ((i, j) for i, j in pairs if similarity(multisets[i], multisets[j]) >= 0.8)
    return reference_components(range(len(texts)), edges)


@pytest.mark.parametrize(
    "texts",
    [
        ("a " * 100 + "b", "a " * 30 + "b"),
        ("a a a b b c", "a b b b b b b d"),
        (prose(1, 300), prose(1, 200) + " z" * 37),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(texts):
    batch = MultisetBatch.of_shingles(pa.array(texts), 1)
    exact_similarity = similarity(*(bag(text, 1) for text in texts))
    left_signature, right_signature = batch.signatures(4000)
    assert batch.similarity(0, 1) == exact_similarity
    assert (left_signature == right_signature).mean() == pytest.approx(
        exact_similarity, abs=0.03
    )


def test_signatures_are_independent_of_batching():
    texts = pa.array([prose(1, 50), "", "w " * 999, prose(2, 3)])
    unbatched = [
        MultisetBatch.of_shingles(texts[i : i + 1], 5).signatures(64)
        for i in range(len(texts))
    ]
    assert np.array_equal(
        MultisetBatch.of_shingles(texts, 5).signatures(64), np.concatenate(unbatched)
    )


def test_parity_hamming_distance_never_exceeds_symmetric_difference():
    texts = [
        apply_random_edits(prose(3, 900) + " echo" * 50, edits, edits)
        for edits in (0, 1, 5, 40, 400)
    ]
    parities = MultisetBatch.of_shingles(pa.array(texts), 5).parities().view(np.uint64)
    for i, j in combinations(range(len(texts)), 2):
        left, right = bag(texts[i]), bag(texts[j])
        hamming_distance = np.bitwise_count(parities[i] ^ parities[j]).sum()
        assert hamming_distance <= ((left - right) + (right - left)).total()


@pytest.mark.usefixtures("either_size")
def test_clusters_match_brute_force(spark):
    original = prose(1, 200)
    shared_prefix = prose(2, 60)
    texts = [*EDGE_CASE_TEXTS, *[original] * 20, original.upper()]
    texts += [apply_random_edits(original, 1 + seed % 7, seed) for seed in range(50)]
    texts += [
        f"{shared_prefix} {prose(seed, 4 + seed % 12)}" for seed in range(100, 140)
    ]
    texts += [
        " ".join(prose(4, 400).split()[start : start + 100])
        for start in range(0, 300, 9)
    ]
    texts += ["same " * 40, "same " * 45, "same " * 400]
    texts += [
        prose(5, 30_000),
        apply_random_edits(prose(5, 30_000), 300, 0),
        prose(5, 15_000),
    ]
    random.Random(0).shuffle(texts)
    clusters_df = NearDuplicateDetector(tile_shingles=2000).classes(
        documents(spark, enumerate(texts))
    )
    expected = [
        (i, min_id, i == min_id, 1) for i, min_id in reference_clusters(texts).items()
    ]
    assert values(clusters_df) == expected


def test_similarity_threshold_is_inclusive(spark):
    texts = [prose(1, 104), prose(1, 84), prose(2, 104), prose(2, 83)]
    clusters_df = NearDuplicateDetector().classes(documents(spark, enumerate(texts)))
    assert values(clusters_df, "class_id") == [0, 0, 2, 3]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a, text_b = prose(1, 50), prose(2, 50)
    rows = [
        (2, text_a),
        (2, text_a),
        (3, text_a),
        (None, text_a),
        (4, None),
        (5, ""),
        (6, text_b),
        (6, "x"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = NearDuplicateDetector().drop(docs)
    assert (deduplicated_df.columns, values(deduplicated_df, "doc_id")) == (
        docs.columns,
        [None, 2, 4, 6],
    )


def test_empty_input_returns_no_clusters(spark):
    assert NearDuplicateDetector().classes(documents(spark, [])).isEmpty()
