"""Per-language text likelihoods estimated from hashed byte trigram counts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tillworks.llm.batches import (
    strings_to_buffers,
    matrix_to_list_array,
    iter_text_slices,
)
from tillworks.llm.columns import to_valid_utf8

NGRAM_BYTES = 3
BUCKET_BITS = 16
# Extra bucket for trigrams whose middle byte is not a letter. It does not affect scores.
IGNORED_BUCKET = 1 << BUCKET_BITS
SLICE_BYTES = 1 << 20

# Weight of the mean profile mixed into each language's profile to avoid zero probabilities.
BACKGROUND_WEIGHT = 0.01

# Lookup table that maps lowercase letters and non-ASCII bytes to themselves, and the rest to 0.
LETTERS = np.array(
    [byte * (byte > 127 or chr(byte).islower()) for byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Trigram bucket log-probabilities, with one row per entry in `languages`."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        most_languages: int = 256,
        text_column: str = "text",
        language_column: str = "lang",
    ) -> LanguageProfiles:
        """Fit profiles by counting trigrams over the full text of every labelled document.

        Counts are pre-aggregated per partition, and at most `most_languages` * 65,536 totals are
        collected to the driver; more languages raise a `ValueError`. Null labels and texts without
        letters are ignored.
        """
        labelled_df = docs.filter(col(language_column).isNotNull()).select(
            col(language_column).cast("string").alias("lang"),
            to_valid_utf8(text_column).alias("text"),
        )
        if labelled_df.select("lang").distinct().count() > most_languages:
            raise ValueError(
                f"{language_column} holds more than {most_languages} languages"
            )
        counts_df = labelled_df.mapInArrow(
            _count_trigrams, "lang string, bucket long, count long"
        )
        totals = (
            counts_df.groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages = sorted(totals["lang"].unique().to_pylist())
        language_idx = pc.index_in(
            totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        freqs = np.zeros((len(languages), IGNORED_BUCKET + 1))
        freqs[language_idx, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
        freqs /= freqs.sum(axis=1, keepdims=True)
        background = freqs.sum(axis=0) / max(len(languages), 1)
        smoothed = np.where(
            background > 0, freqs + BACKGROUND_WEIGHT * (background - freqs), 1
        )
        return cls(languages, np.log(smoothed).astype(np.float32))

    def log_likelihoods(self, text: Column | str) -> Column:
        """Return an array column with the full text's log-likelihood under each language.

        Each byte appears in three trigrams, so the sum is divided by three. Texts with no known
        trigram, including null and empty ones, score 0 for every language.
        """
        log_probs = self.log_probabilities

        @arrow_udf("array<double>")
        def likelihoods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for texts in iter_text_slices(batch, SLICE_BYTES):
                    buckets, starts = _hash_trigrams(texts)
                    sums = np.zeros((len(texts), len(log_probs)))
                    for column, profile in zip(sums.T, log_probs, strict=True):
                        column[:] = np.add.reduceat(
                            profile.take(buckets), starts, dtype=np.float64
                        )
                    yield matrix_to_list_array(sums / NGRAM_BYTES)

        return likelihoods(to_valid_utf8(text))


def _hash_trigrams(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte, and each text's start offset."""
    data, offsets = strings_to_buffers(pc.utf8_lower(texts))
    letters = LETTERS.take(np.pad(np.insert(data, offsets[1:], 0), 1))
    packed = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    buckets = (packed * np.uint32(0x9E3779B1)) >> (32 - BUCKET_BITS)
    buckets = np.where(letters[1:-1] == 0, IGNORED_BUCKET, buckets).astype(np.intp)
    return buckets, offsets[:-1] + np.arange(len(texts))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(IGNORED_BUCKET + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for texts in iter_text_slices(language_texts, SLICE_BYTES):
                counts[language] += np.bincount(
                    _hash_trigrams(texts)[0], minlength=IGNORED_BUCKET + 1
                )
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts[:IGNORED_BUCKET])
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"lang": labels, "bucket": buckets, "count": bucket_counts[buckets]}
        )
