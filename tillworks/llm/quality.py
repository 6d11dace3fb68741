"""A byte-level quality classifier, trained on a bounded sample and applied to full texts."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from tillworks.llm.batches import to_list_array, lengths_to_offsets, iter_text_slices
from tillworks.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts, train
from tillworks.llm.columns import to_valid_utf8

SLICE_BYTES = 1 << 21


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier that predicts the probability of label 1 from text alone."""

    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 8000,
        chunks_per_example: int = 8,
        steps: int = 500,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> QualityModel:
        """Train on the documents labelled 0 or 1 in `labels`; other labels are ignored.

        At most `max_examples` documents are sampled by id hash, and each contributes at most
        `chunks_per_example` chunks spread across its text. These limits bound the data collected
        to the driver. The model does not depend on row order. If either class is missing, every
        text scores the smoothed positive rate, which is 0.5 when there are no examples.
        """
        valid_labels = labels.select(
            col(id_column).alias("id"), col(label_column).try_cast("int").alias("label")
        ).filter(col("label").isin(0, 1))
        texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
        sort_keys = [xxhash64(lit(seed), "id"), "id", "label"]
        sampled_labels = valid_labels.join(texts, "id", "left_semi").distinct()
        sampled_labels = sampled_labels.orderBy(*sort_keys).limit(max_examples)

        @arrow_udf("array<smallint>")
        def sample_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for batch_slice in iter_text_slices(batch, SLICE_BYTES):
                    chunks, counts = chunk_texts(batch_slice, chunks_per_example)
                    yield to_list_array(
                        chunks.ravel(), lengths_to_offsets(counts) * CHUNK_BYTES
                    )

        examples = texts.join(broadcast(sampled_labels), "id")
        examples = examples.select(
            "id", "label", sample_chunks(to_valid_utf8("text")).alias("chunks")
        )
        sample = (
            examples.orderBy(*sort_keys, F.hash("chunks")).limit(max_examples).toArrow()
        )
        chunks = pc.list_flatten(sample["chunks"]).to_numpy().reshape(-1, CHUNK_BYTES)
        counts = pc.list_value_length(sample["chunks"]).to_numpy() // CHUNK_BYTES
        return cls(train(chunks, counts, sample["label"].to_numpy(), steps, seed))

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, using the full text without truncation.

        Null text is scored as an empty string, which is a single blank chunk. Scores are rounded
        to five decimal places, beyond which they would depend on the other rows in the batch.
        """
        network = self.network

        @arrow_udf("double")
        def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for batch_slice in iter_text_slices(batch, SLICE_BYTES):
                    yield pa.array(
                        network.probabilities(*chunk_texts(batch_slice)).round(5)
                    )

        return predict_quality(to_valid_utf8(text))

    def keep_good(
        self, docs: DataFrame, min_score: float = 0.3, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows scoring at least `min_score`, unchanged. Each is scored independently."""
        return docs.filter(self.score(text_column) >= min_score)

    def to_json(self) -> str:
        """Serialise the weights to JSON so the model can be reused on other corpora."""
        return json.dumps(
            {name: values.tolist() for name, values in vars(self.network).items()}
        )

    @classmethod
    def from_json(cls, json_str: str) -> QualityModel:
        """Load a model serialised by `to_json`."""
        weights = {
            name: np.array(values, np.float32)
            for name, values in json.loads(json_str).items()
        }
        return cls(ByteNetwork(**weights))
