"""Word-level caching for the tokenizers library, so each distinct word is tokenized only once.

This requires a tokenizer that discards whitespace, so that a text's token ids are the concatenated
ids of its words. Each optimization is checked against the tokenizer and disabled if any id differs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillworks.llm.batches import (
    WordCache,
    strings_to_buffers,
    to_list_array,
    lengths_to_offsets,
    buffers_to_strings,
    iter_text_slices,
)

# Limit the input per call, since the library's memory usage is many times the input size.
LIBRARY_BYTES = 1 << 18
WORDS_PER_RUN = 256

# Synthetic input used to detect whether whitespace affects a tokenizer's output.
PROBE = " It's  a\tprobe,\r\n\n\x0bof 12 Ärger\x0c... \u0301x "
# Code point ranges that cover all cased letters.
CASED_RANGES = (range(0xD800), range(0xF900, 0x1F000))


class WordEncoder:
    """Encodes arrays of whole texts, without special tokens, truncation or padding."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_word = (
            self._library([PROBE]).values == self._library(PROBE.split()).values
        )
        self._cache = WordCache(self._encode_words)

        vocabulary = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation = sorted(set(string.punctuation).difference(*added_tokens))
        unspaced, spaced = (
            [f"ab{sep}{char}s" for char in punctuation] for sep in ("", " ")
        )
        self._starts_word = np.zeros(256, bool)
        self._starts_word[list(map(ord, punctuation))] = self._agree(unspaced, spaced)

        chars = pa.array(map(chr, chain(*CASED_RANGES)))
        uppercase = chars.filter(pc.not_equal(chars, pc.utf8_lower(chars)))
        can_lowercase = self._agree(
            uppercase.to_pylist(), pc.utf8_lower(uppercase).to_pylist()
        )
        # A combining mark may compose with a lowercase letter but not with its uppercase form.
        case_sensitive_pattern = (
            rf"[\p{{M}}{''.join(uppercase.filter(~can_lowercase).to_pylist())}]"
        )
        self._case_matters = "|".join(
            [case_sensitive_pattern, *(rf"(?i:\Q{token}\E)" for token in added_tokens)]
        )

    def encode(self, texts: pa.LargeStringArray) -> pa.ListArray:
        """Encode each text as token ids."""
        if self._by_word:
            return self._cache.encode(
                pc.ascii_split_whitespace(self._simplified(texts))
            )
        chunks = iter_text_slices(texts, LIBRARY_BYTES)
        return pa.concat_arrays([self._library(chunk.to_pylist()) for chunk in chunks])

    def _simplified(self, texts: pa.LargeStringArray) -> pa.LargeStringArray:
        """Lowercase and split off punctuation where ids are unaffected, to increase cache hits."""
        is_case_sensitive = pc.match_substring_regex(texts, self._case_matters)
        data, offsets = strings_to_buffers(
            pc.if_else(is_case_sensitive, texts, pc.utf8_lower(texts))
        )
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        word_ends = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (data[1:] != ord(" "))) + 1
        )
        split_points = word_ends[self._starts_word[data[word_ends]]]
        return buffers_to_strings(
            np.insert(data, split_points, ord(" ")),
            offsets + split_points.searchsorted(offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, joining alphabetic ones for speed and splitting on end-of-word tokens."""
        is_batchable = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        word_array = words.to_numpy(zero_copy_only=False)
        batchable_words = word_array[is_batchable].tolist()
        chunks = [self._library(word_array[~is_batchable].tolist())]
        for offset in range(0, len(batchable_words), WORDS_PER_RUN):
            batch = batchable_words[offset : offset + WORDS_PER_RUN]
            ids = self._library([" ".join(batch)]).values
            word_ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
            is_aligned = len(word_ends) == len(batch)
            chunks.append(
                to_list_array(ids, np.append(0, word_ends))
                if is_aligned
                else self._library(batch)
            )
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(is_batchable, stable=True))
        )

    def _agree(
        self, left_texts: Sequence[str], right_texts: Sequence[str]
    ) -> np.ndarray:
        pairs = zip(
            self._library(left_texts).to_pylist(),
            self._library(right_texts).to_pylist(),
            strict=True,
        )
        return np.array([left == right for left, right in pairs], bool)

    def _library(self, texts: Sequence[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        rows = [encoding.ids for encoding in encodings]
        offsets = lengths_to_offsets(np.array([len(row) for row in rows], np.int64))
        return to_list_array(
            np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1]), offsets
        )
