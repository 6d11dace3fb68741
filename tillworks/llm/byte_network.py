"""A small byte-level convolutional network, implemented in NumPy.

Each chunk of a text goes through a convolution, max pooling and a hidden layer. The probability is
computed from the mean hidden activations across chunks, so it doesn't drift with text length.

Filters are too narrow to detect repeated words, so bytes that repeat a recent sequence are replaced
with a dedicated symbol. The weights learnt for that symbol generalise to any word or script.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillworks.llm.batches import (
    strings_to_buffers,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
)

CHUNK_BYTES = 128
FILTER_BYTES = 4
# Chunks overlap so that every filter window is fully contained in at least one chunk.
OVERLAP_BYTES = FILTER_BYTES
# Pads texts that are shorter than one chunk.
PAD_SYMBOL = 256
# Replaces the last of `REPEAT_BYTES` bytes that also occur up to `MAX_REPEAT_DISTANCE` bytes back.
REPEAT_SYMBOL = 257
REPEAT_BYTES = 8
MAX_REPEAT_DISTANCE = 24
NUM_SYMBOLS = 258

EMBEDDING_SIZE = 8
NUM_FILTERS = 24
HIDDEN_UNITS = 16

# Each training step samples a few random chunks per text to prevent overfitting.
CHUNKS_PER_STEP = 3

# Small batches keep the activations in the CPU cache.
CHUNK_BATCH_SIZE = 24
REPEAT_MARKING_BATCH_SIZE = 512


def chunk_texts(
    texts: pa.LargeStringArray, max_chunks: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks covering each text, and the chunk count per text (at least one).

    If `max_chunks` is set, longer texts are capped at that many, evenly spaced from start to end.
    """
    data, offsets = strings_to_buffers(texts)
    lengths = np.diff(offsets)
    counts = np.clip(
        -((OVERLAP_BYTES - lengths) // (CHUNK_BYTES - OVERLAP_BYTES)), 1, max_chunks
    )
    text_ids = segment_ids(counts)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    gaps = np.maximum(counts - 1, 1)
    starts = (
        offsets[text_ids]
        + segment_positions(counts) * last_start[text_ids] // gaps[text_ids]
    )
    windows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)
    chunks = windows[starts].astype(np.int16)
    short_rows = np.flatnonzero(lengths[text_ids] < CHUNK_BYTES)
    in_bounds = np.arange(CHUNK_BYTES) < lengths[text_ids[short_rows], None]
    chunks[short_rows] = np.where(in_bounds, chunks[short_rows], PAD_SYMBOL)
    return chunks, counts


def mark_repeats(chunks: np.ndarray) -> np.ndarray:
    """Return a copy with `REPEAT_SYMBOL` for each byte that ends a nearby repeat in its chunk."""
    marked = chunks.copy()
    for start in range(0, len(chunks), REPEAT_MARKING_BATCH_SIZE):
        batch = marked[start : start + REPEAT_MARKING_BATCH_SIZE]
        ngrams = np.zeros((CHUNK_BYTES - REPEAT_BYTES + 1, len(batch)), np.uint64)
        by_position = batch.T.astype(ngrams.dtype, order="C")
        for shift in range(REPEAT_BYTES):
            ngrams = (ngrams << 8) + by_position[shift : shift + len(ngrams)]
        is_repeat = np.zeros(ngrams.shape, bool)
        for lag in range(1, MAX_REPEAT_DISTANCE + 1):
            is_repeat[lag:] |= ngrams[lag:] == ngrams[:-lag]
        last_bytes = batch[:, REPEAT_BYTES - 1 :]
        last_bytes[is_repeat.T & (last_bytes != PAD_SYMBOL)] = REPEAT_SYMBOL
    return marked


@dataclass
class ByteNetwork:
    """Network weights with forward and backward passes. Inputs come from `chunk_texts`."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Create a randomly initialised network that predicts 0.5 for every text."""

        def init_weights(rows: int, columns: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (rows, columns)).astype(np.float32)

        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        hidden = init_weights(NUM_FILTERS, HIDDEN_UNITS, NUM_FILTERS**-0.5)
        return cls(
            embedding=init_weights(NUM_SYMBOLS, EMBEDDING_SIZE, 0.5),
            filters=init_weights(fan_in, NUM_FILTERS, fan_in**-0.5),
            # Max-pooled inputs are all positive; centre the weights so that no unit starts dead.
            hidden=hidden - hidden.mean(axis=0),
            hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
            output=np.zeros(HIDDEN_UNITS, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    def probabilities(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        activations = self._activations(mark_repeats(chunks))
        pooled = np.concatenate([batch.max(axis=0) for batch in activations])
        return self._head(pooled, counts)[-1]

    def gradient(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> ByteNetwork:
        """Return the gradient of the mean log loss with respect to each weight."""
        chunks = mark_repeats(chunks)
        peaks = np.concatenate(
            [batch.argmax(axis=0) for batch in self._activations(chunks)]
        )
        windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)
        peak_bytes = windows[np.arange(len(chunks))[:, None], peaks]
        peak_inputs = self.embedding.take(peak_bytes, axis=0).reshape(
            len(chunks), NUM_FILTERS, -1
        )
        pooled = np.einsum("cfi,if->cf", peak_inputs, self.filters)
        features, mean_features, probabilities = self._head(pooled, counts)

        grad_output = (probabilities - labels) / len(labels)
        grad_hidden = np.outer(np.repeat(grad_output / counts, counts), self.output) * (
            features > 0
        )
        grad_pooled = grad_hidden @ self.hidden.T
        # Accumulate the gradient by filter, position within the filter and byte value.
        bins = (
            np.arange(NUM_FILTERS * FILTER_BYTES).reshape(NUM_FILTERS, -1) * NUM_SYMBOLS
            + peak_bytes
        )
        bin_weights = np.repeat(grad_pooled.ravel(), FILTER_BYTES)
        grad_bytes = np.bincount(
            bins.ravel(), bin_weights, NUM_FILTERS * FILTER_BYTES * NUM_SYMBOLS
        )
        grad_bytes = grad_bytes.reshape(-1, NUM_SYMBOLS)
        return ByteNetwork(
            embedding=grad_bytes.T @ self.filters.T.reshape(-1, EMBEDDING_SIZE),
            filters=(grad_bytes @ self.embedding).reshape(NUM_FILTERS, -1).T,
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_output @ mean_features,
            output_bias=grad_output.sum(keepdims=True),
        )

    def _activations(self, chunks: np.ndarray):
        """Yield convolution outputs of shape (position, chunk, filter), one batch at a time."""
        windows = sliding_window_view(chunks, FILTER_BYTES, axis=1).transpose(1, 0, 2)
        for start in range(0, len(chunks), CHUNK_BATCH_SIZE):
            inputs = self.embedding.take(
                windows[:, start : start + CHUNK_BATCH_SIZE], axis=0
            )
            flat = inputs.reshape(-1, len(self.filters)) @ self.filters
            yield flat.reshape(len(windows), -1, NUM_FILTERS)

    def _head(self, pooled: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        features = np.maximum(
            pooled.astype(np.float64) @ self.hidden + self.hidden_bias, 0
        )
        mean_features = (
            np.add.reduceat(features, lengths_to_offsets(counts)[:-1]) / counts[:, None]
        )
        return (
            features,
            mean_features,
            0.5 + 0.5 * np.tanh((mean_features @ self.output + self.output_bias) / 2),
        )


def train(
    chunks: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
    samples_per_label: int = 32,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train a network with Adam on balanced batches of `samples_per_label` texts per label.

    The prior log-odds are added to the output bias afterwards to correct for the balanced sampling.
    If either label is absent, training is skipped and the network predicts only that prior.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    ids_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    chunk_offsets = lengths_to_offsets(counts)
    moments = {
        name: np.zeros((2, *weights.shape)) for name, weights in vars(network).items()
    }
    for step in range(1, steps + 1 if all(map(len, ids_by_label)) else 0):
        batch = np.concatenate(
            [rng.choice(ids, samples_per_label) for ids in ids_by_label]
        )
        sample_counts = np.full(len(batch), CHUNKS_PER_STEP)
        rows = np.repeat(chunk_offsets[batch], sample_counts) + rng.integers(
            counts[batch].repeat(sample_counts)
        )
        gradient = network.gradient(chunks[rows], sample_counts, labels[batch])
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, grad in vars(gradient).items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            getattr(network, name)[...] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
    network.output_bias += math.log(
        (len(ids_by_label[1]) + 1) / (len(ids_by_label[0]) + 1)
    )
    return network
