"""Queries that run each operator on a directory of Parquet tables, given `(spark, data_dir)`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillworks.llm.embedding_duplicates import cluster_embeddings
from tillworks.llm.language_profiles import LanguageProfiles
from tillworks.llm.languages import identify_languages
from tillworks.llm.licences import scan_licences
from tillworks.llm.mixing import Mixture, cyclic_weights
from tillworks.llm.near_duplicates import NearDuplicateDetector
from tillworks.llm.pii.model import SpanModel
from tillworks.llm.pii.redaction import with_spans
from tillworks.llm.quality import QualityModel
from tillworks.llm.sentence_pieces import SentencePieceTokenizer
from tillworks.llm.token_files import read_tokens, write_tokens
from tillworks.llm.top_k import quantize_vector, top_inner_products
from tillworks.runtime import new_scratch_path

MIN_QUALITY_SCORE = 0.3

# Source weights cycle through 5, 2, 1. The word budget is the corpus size, with up to three epochs.
TRAINING_MIX = Mixture(cyclic_weights([5, 2, 1]), share=1.0, most_epochs=3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def sentence_pieces(tokenizer_dir: str | None = None) -> SentencePieceTokenizer:
    """Load the 32,000-piece SentencePiece tokenizer, which appends its EOS id to each text."""
    return SentencePieceTokenizer.from_file(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% split held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on the labelled documents in `docs` that are not held out."""
    return QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained copy."""
    return (
        NearDuplicateDetector()
        .classes(read_table(spark, data_dir, "documents"))
        .drop("n_rows")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth vector by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", quantize_vector("embedding", scale=256))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for licence phrases and notices."""
    licences_df = scan_licences(read_table(spark, data_dir, "documents")).drop(
        "matches"
    )
    label_columns = {name: array_join(name, ",") for name in ("base_labels", "labels")}
    return licences_df.withColumns(label_columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document."""
    return TRAINING_MIX.plan(read_table(spark, data_dir, "documents"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.9, connected component and keep flag."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a digest of the validated ones."""

    def format_spans(spans_column: str) -> Column:
        formatted = transform(
            spans_column, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_validated(kind: str) -> Column:
        return size(F.filter("proven", lambda span: span.kind == kind)).cast("long")

    spans_df = with_spans(
        read_table(spark, data_dir, "documents"), SpanModel.starter(spark)
    )
    return spans_df.withColumn(
        "proven", F.filter("spans", lambda span: span.proven)
    ).select(
        "doc_id",
        *(
            count_validated(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans("proven"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_model(spark, docs, data_dir).score("text")
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page, using profiles fitted on all documents."""
    profiles = LanguageProfiles.fit(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), profiles)


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back their offsets, lengths and checksums."""
    path = new_scratch_path(spark, "tokens")
    vocab_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_tokens(read_table(spark, data_dir, "documents"), path, vocab_path, end_id=1)
    tokens_df = read_tokens(spark, path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    pieces = sentence_pieces(tokenizer_dir).round_trip("text").alias("pieces")
    tokenized_df = read_table(spark, data_dir, "documents").select("doc_id", pieces)
    ids_text = array_join(col("pieces.ids").cast("array<string>"), " ")
    return tokenized_df.select(
        "doc_id",
        size("pieces.ids").cast("long").alias("n_tokens"),
        sha2(ids_text, 256).alias("ids_sha256"),
        sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )
