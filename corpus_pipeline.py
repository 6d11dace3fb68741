"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables. All
stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tillworks.llm import queries
from tillworks.llm.columns import stored
from tillworks.llm.near_duplicates import NearDuplicateDetector
from tillworks.llm.pii.model import SpanModel
from tillworks.llm.pii.redaction import redact


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`.

    Null text is scored as an empty string. If no documents are labelled, all rows are kept.
    """
    return queries.train_quality_model(spark, docs, sf_dir).keep_good(
        docs, queries.MIN_QUALITY_SCORE
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Null, empty and blank texts form one cluster. Duplicate rows are kept once, and rows with a
    null id are always kept.
    """
    return NearDuplicateDetector().drop(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, preserving all rows and null texts."""
    return _update_char_count(redact(docs, SpanModel.starter(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target word share.

    Repeated documents keep their id. The last copy in each source is truncated at a word boundary.
    """
    return _update_char_count(queries.TRAINING_MIX.apply(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing `text` with `ids` and `n_tokens`.

    Existing columns with those names are overwritten. Null or empty text yields only the EOS id.
    """
    encoded_df = docs.withColumn("ids", queries.sentence_pieces().encode("text")).drop(
        "text"
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality", drop_poor_documents),
    ("near_dedup", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input produces an empty result.

    Each stage's output is written as Parquet to the shared directory and read back by the next.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
