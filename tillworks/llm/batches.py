"""Vectorised helpers for Arrow text batches that avoid creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Added to each row's text size so that slices of empty strings are bounded too.
ROW_OVERHEAD_BYTES = 256


def iter_text_slices(
    texts: pa.Array, target_bytes: int
) -> Iterator[pa.LargeStringArray]:
    """Yield slices of whole texts, each at most `target_bytes` plus the size of its first text."""
    texts = texts.cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES)
    starts = np.flatnonzero(np.diff(ends // target_bytes, prepend=-1))
    for start, end in pairwise([*starts, len(texts)]):
        yield texts.slice(start, end - start)


def strings_to_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their zero-based offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from bytes and offsets. Inverse of `strings_to_buffers`."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split `values` into a list array at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def append_to_lists(lists: pa.ListArray, value: int) -> pa.ListArray:
    """Return the lists with `value` appended to each."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = np.insert(lists.flatten().to_numpy(), np.cumsum(lengths), value)
    return to_list_array(values, lengths_to_offsets(lengths + 1))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


class WordCache:
    """Encodes texts word by word, caching each distinct word's token ids (about 60 bytes a word).

    Only the first `capacity` distinct words are cached; the rest are re-encoded on every call that
    contains them. Frequent words appear early in any corpus, so they end up in the cache.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        capacity: int = 1_000_000,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        # Word hashes in ascending order, and each one's index into the arrays above.
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of words."""
        words = texts.flatten().dictionary_encode()
        ids_by_word = self._ids_of(words.dictionary.cast(pa.string())).take(
            words.indices
        )
        text_offsets = lengths_to_offsets(pc.list_value_length(texts).to_numpy())
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[text_offsets]
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        hashes, ids = hash_words(unique_words), self._ids
        order = hashes.argsort()
        slots = self._hashes.searchsorted(hashes[order])
        indices = np.zeros(len(unique_words), np.int32)
        is_miss = np.ones(len(unique_words), bool)
        if len(ids):
            indices[order] = self._places.take(slots, mode="clip")
            is_miss = pc.not_equal(self._words.take(indices), unique_words).to_numpy(
                False
            )[order]
        if len(misses := order[is_miss]):
            indices[misses] = len(ids) + np.arange(len(misses))
            to_cache = misses[: self._capacity - len(ids)]
            encoded = self._encode_words(
                unique_words.take(misses).cast(pa.large_string())
            )
            ids = pa.concat_arrays([ids, encoded])
            if len(to_cache):
                slots = slots[is_miss][: len(to_cache)]
                self._hashes = np.insert(self._hashes, slots, hashes[to_cache])
                self._places = np.insert(self._places, slots, indices[to_cache])
                self._words = pa.concat_arrays(
                    [self._words, unique_words.take(to_cache)]
                )
                self._ids = ids[: self._capacity]
        return ids.take(indices)
