"""Test the byte-level network and the quality model. The low-quality text is synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tillworks.llm.byte_network import (
    PAD_SYMBOL,
    REPEAT_SYMBOL,
    REPEAT_BYTES,
    MAX_REPEAT_DISTANCE,
    FILTER_BYTES,
    ByteNetwork,
    chunk_texts,
    train,
    mark_repeats,
)
from tillworks.llm.quality import QualityModel
from tillworks.operators.frames import literal_frame


def junk(seed, words):
    return prose(seed, words).replace(" ", "$$$ ")


def repeat_words(text):
    return " ".join(word for word in text.split() for _ in range(12))


def make_chunks(texts):
    return chunk_texts(pa.array(texts, pa.large_string()))


def labels(spark, rows):
    return literal_frame(spark, list(rows), "doc_id long, quality int")


def fit_model(spark, order):
    doc_rows = [(i, (junk, prose)[i % 2](i, 60)) for i in range(80)] + [(80, None)]
    label_rows = [*((i, i % 2) for i in range(81)), (1, None), (2, 7), (999, 1)]
    return QualityModel.fit(
        documents(spark, doc_rows[::order]), labels(spark, label_rows), steps=80
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, 1)


@pytest.mark.parametrize("length", [4, 127, 128, 129, 252, 253, 5000])
def test_chunks_cover_every_byte_window(length):
    text = prose(length, length)[:length]
    chunks, _ = chunk_texts(
        pa.array(["before", text, "after"], pa.large_string()).slice(1, 1)
    )

    def extract_windows(data):
        return {
            tuple(data[i : i + FILTER_BYTES])
            for i in range(len(data) - FILTER_BYTES + 1)
        }

    assert extract_windows(text.encode()) <= set().union(
        *map(extract_windows, chunks.tolist())
    )


def test_repeat_markers_match_brute_force_lookback():
    def get_expected_symbol(chunk, end):
        start = end - REPEAT_BYTES
        prior_windows = [
            chunk[i : i + REPEAT_BYTES]
            for i in range(max(start - MAX_REPEAT_DISTANCE, 0), start)
        ]
        return (
            REPEAT_SYMBOL
            if chunk[end - 1] != PAD_SYMBOL and chunk[start:end] in prior_windows
            else chunk[end - 1]
        )

    chunks, _ = make_chunks(
        [*(text or "" for text in EDGE_CASE_TEXTS), repeat_words(prose(1, 1000))]
    )
    expected = [
        [get_expected_symbol(row, i + 1) for i in range(len(row))]
        for row in chunks.tolist()
    ]
    assert mark_repeats(chunks).tolist() == expected


def test_detects_repetition_of_unseen_words():
    texts = [
        prose(seed, 60) if seed % 2 else repeat_words(prose(seed, 5))
        for seed in range(12)
    ]
    network = train(*make_chunks(texts), np.arange(12) % 2, steps=80, seed=0)
    holdout_texts = [prose(seed, 60) for seed in range(100, 130)]
    repeated_scores = network.probabilities(
        *make_chunks([repeat_words(text) for text in holdout_texts])
    )
    assert (
        repeated_scores.max()
        < 0.3
        < network.probabilities(*make_chunks(holdout_texts)).min()
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    initial_params = vars(ByteNetwork.untrained(rng))
    random_params = {
        name: rng.normal(0, 0.3, param.shape) for name, param in initial_params.items()
    }
    network = ByteNetwork(**random_params)
    batch = make_chunks([prose(1, 60), junk(2, 9), "", repeat_words(prose(3, 2))])
    targets = np.array([1, 0, 0, 0])

    def compute_loss():
        return -np.log(np.abs(network.probabilities(*batch) - 1 + targets)).mean()

    for name, gradient in vars(network.gradient(*batch, targets)).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        weights = getattr(network, name)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation


def test_quality_filter_scores_the_full_text(spark, model):
    texts = [prose(500, 50), junk(501, 50)]
    texts += [junk(1, 2000) + prose(2, 50_000), prose(1, 2000) + junk(2, 50_000)]
    docs = documents(spark, enumerate(texts))
    filtered_df = model.keep_good(docs)
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs.columns,
        [0, 2],
    )


def test_scores_edge_case_rows_and_treats_null_as_empty(spark, model):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "")])
    scores = [row[1] for row in values(docs.select("doc_id", model.score("text")))]
    assert len(set(scores[:4])) == 1
    assert all(0 <= score <= 1 for score in scores)
    assert model.keep_good(documents(spark, [])).isEmpty()


def test_model_is_independent_of_row_order_and_round_trips_through_json(spark, model):
    assert (
        QualityModel.from_json(fit_model(spark, -1).to_json()).to_json()
        == model.to_json()
    )


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, marks, score):
    docs = documents(spark, enumerate(["a", "b"]))
    scored_df = docs.select(QualityModel.fit(docs, labels(spark, marks)).score("text"))
    assert values(scored_df) == [(score,)] * 2
