"""Byte-pair encoding (BPE) with a priority queue of adjacent symbol pairs.

A word starts as a sequence of characters. Of the adjacent pairs that form a vocabulary piece, the
highest-scoring one merges first, with ties going to the leftmost. The new symbol's pairs are then
added to the queue.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.batches import (
    strings_to_buffers,
    lengths_to_offsets,
    matrix_to_list_array,
)

# Words of up to this many characters use the vectorized numpy path.
MAX_SHORT_WORD_LENGTH = 32
NO_MERGE_RANK = np.iinfo(np.int32).max
NUM_CODE_POINTS = 0x110000


class BpeMergeEncoder:
    """Encodes words with the pieces in `ids` and `scores`, with a fallback for other characters."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        encode_unknown: Callable[[str], list[int]],
    ) -> None:
        self._ids, self._spell = ids, encode_unknown
        ranks = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
        }
        self._turns = {piece: ranks[score] for piece, score in scores.items()}
        self._character_ids = np.full(NUM_CODE_POINTS, -1, np.int32)
        pairs = []
        for piece, piece_id in ids.items():
            if len(piece) == 1:
                self._character_ids[ord(piece)] = piece_id
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    key = ids[piece[:split]] << 32 | ids[piece[split:]]
                    pairs.append((key, self._turns[piece], piece_id))
        # Looking up an out-of-vocabulary pair returns -1, which indexes this trailing sentinel.
        keys, rank, piece_id = np.array([*pairs, (-1, NO_MERGE_RANK, -1)], np.int64).T
        self._pairs = pd.Index(keys.copy())
        self._pair_turns = rank.astype(np.int32)
        self._pair_ids = piece_id.astype(np.int32)

    def encode_word(self, word: str) -> list[int]:
        """Encode one word of any length to token ids, using a heap of candidate merges."""
        size = len(word)
        # `ends[i]` is the end of the symbol starting at i, or 0 once it is merged into another.
        ends = list(range(1, size + 1))
        previous = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < size:
                end = ends[ends[start]]
                if (rank := self._turns.get(word[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < size and ends[middle] == end:
                ends[start], ends[middle], previous[end] = end, 0, start
                push_candidate(previous[start])
                push_candidate(start)
        ids = []
        for symbol in (word[start:end] for start, end in enumerate(ends) if end):
            ids += [self._ids[symbol]] if symbol in self._ids else self._spell(symbol)
        return ids

    def encode_words(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Encode a batch of non-empty words, with the same results as `encode_word`.

        Short words with the same symbol count form the rows of a matrix, with a parallel matrix of
        merge ranks. All rows apply their best merge at once, then join the next shorter group.
        """
        lengths = pc.utf8_length(words).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        code_points = np.frombuffer(
            str(strings_to_buffers(words)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        char_ids = self._character_ids[code_points]
        can_batch = (lengths <= MAX_SHORT_WORD_LENGTH) & (
            np.minimum.reduceat(char_ids, starts) >= 0
        )

        fallback_ids = [
            self.encode_word(word) for word in words.filter(~can_batch).to_pylist()
        ]
        result_rows = [np.flatnonzero(~can_batch)]
        results = [pa.array(fallback_ids, pa.list_(pa.int32()))]
        pending = []
        for size in range(lengths[can_batch].max(initial=0), 0, -1):
            new_rows = np.flatnonzero(can_batch & (lengths == size))
            symbols = char_ids[starts[new_rows, None] + np.arange(size)]
            ranks = np.full(symbols.shape, NO_MERGE_RANK, np.int32)
            ranks[:, :-1] = self._pair_turns[
                self._find(symbols[:, :-1], symbols[:, 1:])
            ]
            rows, symbols, ranks = map(
                np.concatenate, zip((new_rows, symbols, ranks), *pending)
            )
            done = ranks.min(axis=1) == NO_MERGE_RANK
            result_rows.append(rows[done])
            results.append(matrix_to_list_array(symbols[done]))
            pending = [(rows[~done], *self._merge_best(symbols[~done], ranks[~done]))]
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(result_rows)))

    def _merge_best(
        self, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply each row's best merge. Each rank is for a symbol and its right neighbour."""
        num_rows = len(symbols)
        size = symbols.shape[1] - 1
        rows = np.arange(num_rows)
        pos = ranks.argmin(axis=1)
        symbols[rows, pos] = self._pair_ids[
            self._find(symbols[rows, pos], symbols[rows, pos + 1])
        ]
        ranks[rows, pos] = NO_MERGE_RANK
        keep = np.arange(size + 1) != pos[:, None] + 1
        symbols = symbols[keep].reshape(num_rows, size)
        ranks = ranks[keep].reshape(num_rows, size)
        for left in (pos - 1, pos):
            valid = np.flatnonzero((left >= 0) & (left + 1 < size))
            pairs = self._find(
                symbols[valid, left[valid]], symbols[valid, left[valid] + 1]
            )
            ranks[valid, left[valid]] = self._pair_turns[pairs]
        return symbols, ranks

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._pairs.get_indexer(keys.ravel()).reshape(keys.shape)
