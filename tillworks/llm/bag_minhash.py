"""Compute word-shingle multisets (bags) and BagMinHash signatures for batches of texts.

Signatures follow Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillworks.llm.batches import (
    hash_words,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
)

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

PARITY_WORDS = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each 64-bit value."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class MultisetBatch:
    """Multisets in CSR layout: `offsets` delimit each bag's sorted `elements` and `weights`."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, size: int) -> MultisetBatch:
        """Build bags of hashed, lowercased `size`-word shingles. Shorter texts yield one each."""
        tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        words = tokens.flatten().dictionary_encode()
        hashes = hash_words(words.dictionary)
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        doc_ids = pc.list_parent_indices(tokens).to_numpy()[is_word]
        word_counts = np.bincount(doc_ids, minlength=len(texts))

        padded = np.zeros(len(doc_ids) + size * (len(texts) + 1), np.uint64)
        padded[np.arange(len(doc_ids)) + size * doc_ids] = hashes[
            words.indices.to_numpy()[is_word]
        ]
        rolling_hashes = np.zeros(len(padded) - size, np.uint64)
        for shift in range(size):
            rolling_hashes = (
                rolling_hashes * SPLITMIX_GAMMA + padded[shift : shift - size]
            )
        shingle_counts = np.maximum(word_counts - size + 1, 1)
        shingles = rolling_hashes[
            np.repeat(lengths_to_offsets(word_counts + size)[:-1], shingle_counts)
            + segment_positions(shingle_counts)
        ]

        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            shingles[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def bag(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the elements and weights of the bag at `index`."""
        segment = slice(self.offsets[index], self.offsets[index + 1])
        return self.elements[segment], self.weights[segment]

    def totals(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def digests(self) -> list[bytes]:
        """Return a 128-bit content hash of each bag."""
        return [xxhash.xxh3_128_digest(b"".join(self.bag(i))) for i in range(len(self))]

    def similarity(self, i: int, j: int) -> float:
        """Return the weighted Jaccard similarity: sum of min weights over sum of max weights."""
        (left, left_weights), (right, right_weights) = self.bag(i), self.bag(j)
        indices = np.minimum(right.searchsorted(left), len(right) - 1)
        intersection = np.minimum(left_weights, right_weights[indices])[
            right[indices] == left
        ].sum()
        return intersection / (left_weights.sum() + right_weights.sum() - intersection)

    def parities(self) -> np.ndarray:
        """Return a parity sketch per bag, in which each occurrence of an element flips one bit.

        The Hamming distance between sketches is a lower bound on the bags' symmetric difference.
        """
        num_bits = 64 * PARITY_WORDS
        occurrences = segment_positions(self.weights).astype(np.uint64)
        bit_indices = (
            mix64(np.repeat(self.elements, self.weights) + occurrences * SPLITMIX_GAMMA)
            % num_bits
        )
        flat_indices = segment_ids(self.totals()) * num_bits + bit_indices.astype(
            np.int64
        )
        is_odd = np.bincount(flat_indices, minlength=len(self) * num_bits) % 2 == 1
        return np.packbits(is_odd).view("<i8").reshape(len(self), PARITY_WORDS)

    def signatures(self, size: int) -> np.ndarray:
        """Compute `size` components per bag; two bags match in each with probability `similarity`.

        Each weight level of each element is a Poisson process whose points are assigned to random
        components. A component stores the minimum arrival time over the levels within each
        element's weight. Instead of being simulated individually, levels are grouped into ranges
        (0, 1], (1, 2], (2, 4], ..., each simulated as one process at the combined rate, with random
        bits selecting each point's level. A process stops once its time exceeds all components.
        """
        range_counts = np.frexp(self.weights - 1)[1] + 1
        element_ids = segment_ids(range_counts)
        range_ids = segment_positions(range_counts)
        lower_bounds = (1 << range_ids) >> 1
        rates, thresholds = (
            np.maximum(lower_bounds, 1),
            self.weights[element_ids] - lower_bounds,
        )
        bag_ids = segment_ids(np.diff(self.offsets))[element_ids]
        rng_state = mix64(
            self.elements[element_ids] + range_ids.astype(np.uint64) * SPLITMIX_GAMMA
        )
        arrivals = _sample_exponential(rng_state) / rates

        min_times = np.full((len(self), size), np.inf)
        # Interval in which a bag generates one point per component on average.
        time_step = size / self.totals()
        horizon = time_step * (math.log(size) + 0.5)
        while len(arrivals):
            due = np.flatnonzero(arrivals <= horizon[bag_ids])
            while len(due):
                seed = rng_state[due] + SPLITMIX_GAMMA
                time = arrivals[due]
                rate = rates[due]
                bag = bag_ids[due]
                bits = mix64(seed).view(np.int64)
                is_accepted = ((bits >> 32) & (rate - 1)) < thresholds[due]
                component = bag * size + (((bits & 0xFFFFFFFF) * size) >> 32)
                np.minimum.at(
                    min_times.ravel(), component, np.where(is_accepted, time, np.inf)
                )
                rng_state[due] = seed = seed + SPLITMIX_GAMMA
                arrivals[due] = time = time + _sample_exponential(seed) / rate
                due = due[time <= horizon[bag]]
            active = np.flatnonzero(arrivals < min_times.max(axis=1)[bag_ids])
            rng_state, arrivals, rates, thresholds, bag_ids = (
                array[active]
                for array in (rng_state, arrivals, rates, thresholds, bag_ids)
            )
            horizon += time_step
        # Round to float32 to mask CPU-dependent differences in the last digit of the logarithm.
        return min_times.astype(np.float32).view(np.uint32)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and hash each to a 64-bit key."""
    bands = signatures.reshape(len(signatures), num_bands, -1)
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def _sample_exponential(seeds: np.ndarray) -> np.ndarray:
    return -np.log(((mix64(seeds) >> 11) + 1) * 2.0**-53)
