"""SentencePiece encoding and decoding for BPE models, vectorized over Arrow batches.

The sentencepiece library supplies the pieces and scores. BPE merges are applied here, once per
distinct word in a task, and a sample of every batch is validated against the library.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from tillworks.llm.batches import (
    WordCache,
    strings_to_buffers,
    to_list_array,
    lengths_to_offsets,
    buffers_to_strings,
    iter_text_slices,
    append_to_lists,
)
from tillworks.llm.columns import to_valid_utf8
from tillworks.llm.merge_agenda import BpeMergeEncoder

SPACE_MARK = "▁"
SPACE = ord(" ")
SLICE_BYTES = 1 << 20
WORD_CACHE_SIZE = 150_000
ROWS_PER_BATCH = 256

# Synthetic input used to detect models that normalize text or use a different segmentation.
PROBE = "  Ａ ﬁne  probe:\tunbelievably tokenisable, 12 345 étés \U0001f9ea\n"


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """Column functions that match the sentencepiece library's encoding and decoding for `model`.

    Rows are processed independently and never truncated, regardless of other columns. Null text
    is treated as empty, and a null id array decodes to an empty string. Every `check_every`-th row
    of a batch, starting with the first, is validated against the library; a mismatch fails the job.
    """

    model: bytes
    add_end: bool = True
    check_every: int = 100

    @classmethod
    def from_file(cls, model_path: str, **kwargs) -> SentencePieceTokenizer:
        """Load and validate a model. It must use BPE, skip normalization and add a prefix space."""
        model = Path(model_path).read_bytes()
        Vocabulary(model, check_every=1).encode(pa.array([PROBE], pa.large_string()))
        return cls(model, **kwargs)

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token ids."""
        return self._encoding("array<int>", lambda vocabulary, ids: ids)(
            to_valid_utf8(text)
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of `ids` and `decoded` text."""

        def with_decoded(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
            return pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["ids", "decoded"]
            )

        return self._encoding("ids array<int>, decoded string", with_decoded)(
            to_valid_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null elements are skipped; an out-of-range id fails the job."""
        model, check_every = self.model, self.check_every

        @arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = None
            for batch in batches:
                vocabulary = vocabulary or Vocabulary(model, check_every)
                for offset in range(0, len(batch), ROWS_PER_BATCH):
                    yield vocabulary.decode(batch.slice(offset, ROWS_PER_BATCH))

        return decode_pieces(coalesce(array_compact(ids), array()).cast("array<int>"))

    def _encoding(
        self,
        return_type: str,
        postprocess: Callable[[Vocabulary, pa.ListArray], pa.Array],
    ):
        model = self.model
        add_end = self.add_end
        check_every = self.check_every

        @arrow_udf(return_type)
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = None
            for batch in batches:
                vocabulary = vocabulary or Vocabulary(model, check_every)
                for texts in iter_text_slices(batch, SLICE_BYTES):
                    ids = vocabulary.encode(texts)
                    yield postprocess(
                        vocabulary,
                        append_to_lists(ids, vocabulary.end_id) if add_end else ids,
                    )

        return encode_pieces


class Vocabulary:
    """Per-task lookup tables for a model. Pieces are stored with `SPACE_MARK` as a plain space."""

    def __init__(self, model: bytes, check_every: int) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._check_every = check_every
        self.end_id = processor.eos_id()
        piece_ids = {}
        scores = {}
        byte_ids = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            elif " " in piece.lstrip(" "):
                raise ValueError(f"pieces that span words are not supported: {piece!r}")
            else:
                piece_ids[piece], scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
                surfaces.append(piece.encode())
        if len(byte_ids) != 256:
            raise ValueError("models without byte fallback are not supported")
        encoder = BpeMergeEncoder(
            piece_ids,
            scores,
            lambda symbol: [byte_ids[byte] for byte in symbol.encode()],
        )
        self._words = WordCache(encoder.encode_words, WORD_CACHE_SIZE)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._own_spaces = [byte_ids[SPACE], processor.unk_id()]

    def encode(self, texts: pa.LargeStringArray) -> pa.ListArray:
        """Encode each text as token ids, without appending the EOS id."""
        data, offsets = strings_to_buffers(pc.replace_substring(texts, SPACE_MARK, " "))
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], SPACE)
        offsets = offsets + lengths_to_offsets(has_text)
        # Spaces only occur at the start of a piece, so merges never cross a word boundary.
        is_space = data == SPACE
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        ids = self._words.encode(
            to_list_array(
                buffers_to_strings(data, word_starts), word_starts.searchsorted(offsets)
            )
        )
        for row in range(0, len(texts), self._check_every):
            if ids[row].values.to_numpy().tolist() != self._library.encode(
                texts[row].as_py()
            ):
                raise ValueError(
                    "the ids differ from the library's; is the model of merge type?"
                )
        return ids

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten()
        data, piece_starts = strings_to_buffers(self._surfaces.take(flat_ids))
        offsets = piece_starts[lengths_to_offsets(pc.list_value_length(ids).to_numpy())]
        # A control piece decodes to nothing, but invalidates a multi-byte character it interrupts.
        control_offsets = piece_starts[1:][
            (np.diff(piece_starts) == 0) & (piece_starts[1:] < len(data))
        ]
        data = data.copy()
        data[control_offsets[data[control_offsets] >> 6 == 0b10]] = 0xFF
        # Strip the prefix space added by encoding, but keep one from a byte or unknown piece.
        has_prefix = np.diff(offsets) > 0
        text_starts = offsets[:-1][has_prefix]
        first_ids = flat_ids.to_numpy()[
            piece_starts.searchsorted(text_starts, "right") - 1
        ]
        has_prefix[has_prefix] = (data[text_starts] == SPACE) & ~np.isin(
            first_ids, self._own_spaces
        )
        texts = buffers_to_strings(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - lengths_to_offsets(has_prefix),
        )
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array(
                map(_replace_invalid_utf8, texts.cast(pa.large_binary()).to_pylist())
            )
        for row in range(0, len(ids), self._check_every):
            if texts[row].as_py() != self._library.decode(
                ids[row].values.to_numpy().tolist()
            ):
                raise ValueError("a decoded text differs from the library's")
        return texts.cast(pa.string())


def _replace_invalid_utf8(text: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD to match sentencepiece."""
    return re.sub("[\udc80-\udcff]", "\ufffd", text.decode(errors="surrogateescape"))
