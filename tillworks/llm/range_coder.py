"""An adaptive context-mixing range coder for token ids.

A block of ids is split into lanes of consecutive ids. Each lane has its own range coder, and all
lanes advance in lockstep using vectorised NumPy operations. They share one model, which is reset
for every block and updated with each coded id, so blocks can be decoded independently.
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np

from tillworks.llm.batches import lengths_to_offsets

# Exclusive upper bound on token ids.
ID_LIMIT = 1 << 22
IDS_PER_LANE = 1024

# A lane's range has up to WINDOW_BITS bits. At LOW_BITS, renormalisation emits a 32-bit digit.
WINDOW_BITS = 62
LOW_BITS = WINDOW_BITS - 32
LOW_MASK = (1 << LOW_BITS) - 1
DIGIT_MASK = (1 << 32) - 1

PAIR_TABLE_BITS = 18
MAX_BONUS = 1 << 26
# Mixing weights are fitted on this many lanes, in fixed point where one id counts as WEIGHT_SCALE.
TRAINING_LANES = 128
WEIGHT_SCALE = 1 << 10
REFRESH_STEPS = 64

# The number of ids, then the size in bytes of the compressed alphabet bitmap.
HEADER_FORMAT = "<QI"


class ContextMixingModel:
    """A linear mixture of three predictors of each lane's next symbol.

    Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 each predict the symbol that
    last followed the same one- or two-symbol context, and add a bonus to its frequency. The
    bonuses are the mixing weights. They depend on the last two hits or misses of both contexts,
    and are refitted by expectation-maximisation. All arithmetic is exact, so predictions are
    deterministic across platforms.
    """

    def __init__(self, alphabet_size: int, num_lanes: int) -> None:
        # Each table entry packs the predicted symbol above two bits of hit history.
        self._tables = [
            np.zeros(size, np.int32) for size in (alphabet_size, 1 << PAIR_TABLE_BITS)
        ]
        self._contexts = [np.zeros(num_lanes, np.intp)] * 2
        self._previous = np.zeros(num_lanes, np.int32)
        self._counts = np.zeros(alphabet_size, np.int64)
        self._shares = np.zeros((3, 16), np.int64)
        self._recent_symbols = []
        self._recent_lessons = []
        self._step = 0
        self._refresh()

    def predict(self) -> np.ndarray:
        """Look up each lane's contexts and return its total frequency."""
        self._entries = [
            table[context] for table, context in zip(self._tables, self._contexts)
        ]
        self._guesses = [entry >> 2 for entry in self._entries]
        self._history = (((self._entries[0] & 3) << 2) | (self._entries[1] & 3)).astype(
            np.intp
        )
        self._bonuses = [weights[self._history] for weights in self._weights]
        return self._bonuses[0] + self._bonuses[1] + self._starts[-1]

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose cumulative frequency intervals contain `targets`."""
        (order1_symbol, order2_symbol), (order1_bonus, order2_bonus) = (
            self._guesses,
            self._bonuses,
        )
        order1_offset = (
            targets
            - self._starts.take(order1_symbol)
            - order2_bonus * (order2_symbol < order1_symbol)
        )
        order2_offset = (
            targets
            - self._starts.take(order2_symbol)
            - order1_bonus * (order1_symbol <= order2_symbol)
        )
        order0_targets = targets - np.minimum(
            order1_offset & ~(order1_offset >> 31), order1_bonus
        )
        order0_targets -= np.minimum(
            order2_offset & ~(order2_offset >> 31), order2_bonus
        )
        return self._symbol_at.take(order0_targets)

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with `symbols` and return their pre-update interval starts and widths."""
        indices = symbols.astype(np.intp)
        start = self._starts[indices]
        width = self._widths[indices]
        observation = [self._history[:TRAINING_LANES], width[:TRAINING_LANES].copy()]
        symbol_bits = symbols << 2
        for order, (predicted, bonus) in enumerate(zip(self._guesses, self._bonuses)):
            hit = (predicted == symbols).astype(np.int32)
            hit_bonus = bonus & -hit
            width += hit_bonus
            start += bonus & ((predicted - symbols) >> 31)
            history = ((self._entries[order] & 1) << 1) | hit
            self._tables[order][self._contexts[order]] = symbol_bits | history
            observation.append(hit_bonus[:TRAINING_LANES])
        pair_hash = (self._previous * 40503 + symbols) & ((1 << PAIR_TABLE_BITS) - 1)
        self._previous, self._contexts = symbols, [indices, pair_hash.astype(np.intp)]
        self._recent_symbols.append(symbols)
        self._recent_lessons.append(observation)
        self._step += 1
        if self._step % REFRESH_STEPS == 0 or self._step.bit_count() == 1:
            self._learn()
            self._refresh()
        return start, width

    def _learn(self) -> None:
        recent_symbols = np.concatenate(self._recent_symbols)
        self._counts += np.bincount(recent_symbols, minlength=len(self._counts))
        history, *contributions = (
            np.concatenate(arrays, dtype=np.int64)
            for arrays in zip(*self._recent_lessons, strict=True)
        )
        self._shares //= 2
        for responsibilities, contribution in zip(
            self._shares, contributions, strict=True
        ):
            np.add.at(
                responsibilities,
                history,
                contribution * WEIGHT_SCALE // sum(contributions),
            )
        self._recent_symbols, self._recent_lessons = [], []

    def _refresh(self) -> None:
        smoothed = 4 * self._counts + 1
        widths = 1 + smoothed * max(1 << 16, 8 * len(smoothed)) // smoothed.sum()
        self._widths, self._starts = widths.astype(np.int32), lengths_to_offsets(
            widths
        ).astype(np.int32)
        self._symbol_at = np.repeat(
            np.arange(len(smoothed), dtype=np.int32), self._widths
        )
        order0_mass = self._shares[0] + WEIGHT_SCALE
        context_mass = self._shares[1:] + WEIGHT_SCALE // 4
        weights = np.minimum(widths.sum() * context_mass // order0_mass, MAX_BONUS)
        self._weights = weights.astype(np.int32)


def compress(ids: np.ndarray) -> bytes:
    """Compress a block of token ids."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < ID_LIMIT:
        raise ValueError(f"token ids must lie between 0 and {ID_LIMIT - 1}")
    alphabet_bitmap = np.zeros(ids.max(initial=0) + 1, bool)
    alphabet_bitmap[0] = alphabet_bitmap[ids] = True
    num_lanes, num_steps = _lane_layout(len(ids))
    symbols = np.zeros(num_lanes * num_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(alphabet_bitmap, dtype=np.int32) - 1)[ids]
    symbols = _blocked_transpose(symbols.reshape(num_lanes, num_steps))

    model = ContextMixingModel(alphabet_bitmap.sum(), num_lanes)
    low, range_size = np.zeros(num_lanes, np.int64), np.full(
        num_lanes, 1 << WINDOW_BITS
    )
    digit_counts = np.zeros(num_lanes, np.int64)
    output = []

    def emit_digits(lanes: np.ndarray) -> None:
        lane_low = low.take(lanes)
        position = digit_counts.take(lanes)
        output.append(
            (lanes.astype(np.int32), position.astype(np.int32), lane_low >> LOW_BITS)
        )
        digit_counts[lanes] = position + 1
        low[lanes] = (lane_low & LOW_MASK) << 32

    for step_symbols in symbols:
        scale = range_size // model.predict()
        start, width = model.advance(step_symbols)
        low += scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size <= LOW_MASK)
        emit_digits(renorm_lanes)
        range_size[renorm_lanes] <<= 32
    for _ in range(2):
        emit_digits(np.arange(num_lanes))

    lane_starts = lengths_to_offsets(digit_counts)
    digits = np.empty(lane_starts[-1], np.int64)
    for lane, position, digit in output:
        digits[lane_starts.take(lane) + position] = digit
    while len(carry_indices := np.flatnonzero(digits > DIGIT_MASK)):
        digits[carry_indices] -= DIGIT_MASK + 1
        digits[carry_indices - 1] += 1
    compressed_alphabet = zlib.compress(np.packbits(alphabet_bitmap))
    sections = [compressed_alphabet, digit_counts.astype("<u2"), digits.astype("<u4")]
    return b"".join(
        [struct.pack(HEADER_FORMAT, len(ids), len(compressed_alphabet)), *sections]
    )


def decompress(block: bytes | memoryview) -> np.ndarray:
    """Decode the token ids from a block produced by `compress`."""
    num_ids, alphabet_bytes = struct.unpack_from(HEADER_FORMAT, block)
    num_lanes, num_steps = _lane_layout(num_ids)
    header_bytes = struct.calcsize(HEADER_FORMAT)
    body_offset = header_bytes + alphabet_bytes
    alphabet_bitmap = np.unpackbits(
        np.frombuffer(zlib.decompress(block[header_bytes:body_offset]), np.uint8)
    )
    alphabet = np.flatnonzero(alphabet_bitmap).astype(np.int32)
    cursor = lengths_to_offsets(np.frombuffer(block, "<u2", num_lanes, body_offset))[
        :-1
    ]
    digits = np.frombuffer(block, "<u4", offset=body_offset + 2 * num_lanes)
    # The window ends mid-digit, so each refill combines the rest of one digit with most of the next.
    leftover_bits = 32 - LOW_BITS
    refills = (digits[1:-1] << LOW_BITS) | (digits[2:] >> leftover_bits)
    code_offset = (digits[cursor].astype(np.int64) << LOW_BITS) | (
        digits[cursor + 1] >> leftover_bits
    )

    model = ContextMixingModel(len(alphabet), num_lanes)
    range_size = np.full(num_lanes, 1 << WINDOW_BITS)
    ids = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in ids:
        scale = range_size // model.predict()
        symbols = model.locate((code_offset // scale).astype(np.int32))
        start, width = model.advance(symbols)
        step_ids[:] = alphabet.take(symbols)
        code_offset -= scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size <= LOW_MASK)
        position = cursor.take(renorm_lanes)
        code_offset[renorm_lanes] = (
            code_offset.take(renorm_lanes) << 32
        ) | refills.take(position)
        cursor[renorm_lanes] = position + 1
        range_size[renorm_lanes] <<= 32
    return _blocked_transpose(ids).ravel()[:num_ids]


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in row blocks that fit in the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 32):
        transposed[:, start : start + 32] = matrix[start : start + 32].T
    return transposed


def _lane_layout(num_ids: int) -> tuple[int, int]:
    """Return lane and step counts. The step count is odd, as power-of-two strides thrash caches."""
    num_lanes = max(1, math.ceil(num_ids / IDS_PER_LANE))
    return num_lanes, math.ceil(num_ids / num_lanes) | 1
