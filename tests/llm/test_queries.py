"""Tests for the built-in corpus queries against the sample tables."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, connect_duckdb, values
from tests.llm.test_licences import reference_base_matches
from tests.llm.test_personal_data import STRICT_DETECTORS, find_strict_spans
from tillworks.llm import queries, statements


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return (
        connect_duckdb(folder)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.duplicate_documents, statements.DUPLICATE_DOCUMENTS_SQL),
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
        (queries.duplicate_embeddings, statements.DUPLICATE_EMBEDDINGS_SQL),
    ],
    ids=["documents", "nearest", "embeddings"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_same_rows(
        query(spark, folder), connect_duckdb(folder).sql(statement).to_arrow_table()
    )


def test_document_licences_match_reference(spark, folder, texts):
    licences_df = queries.document_licences(spark, folder)
    expected = [(doc_id, *reference_base_matches(text)) for doc_id, text in texts]
    expected = [
        (*numeric_fields, ",".join(labels)) for *numeric_fields, labels in expected
    ]
    assert values(licences_df.drop("labels", "score")) == expected
    assert {"apache-2.0", "mit", "gpl,gpl-3.0"} <= set(values(licences_df, "labels"))


def test_source_mix_meets_per_source_targets(spark, folder, texts):
    totals_df = (
        queries.source_mix(spark, folder)
        .groupBy("source", "target")
        .agg(F.sum("taken"))
    )
    rows = values(totals_df)
    assert all(abs(target - sampled) <= 0.5 for _, target, sampled in rows)
    assert sum(row[1] for row in rows) == pytest.approx(
        sum(len(text.split()) for _, text in texts)
    )


def test_pii_detection_matches_reference(spark, folder, texts):
    expected = []
    for doc_id, text in texts:
        spans = find_strict_spans(text)
        counts = (
            sum(span[0] == pii_type for span in spans) for pii_type in STRICT_DETECTORS
        )
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    assert values(queries.personal_data(spark, folder).drop("spans")) == expected


def test_quality_classifier_accuracy_on_held_out_labels(spark, folder):
    labels_df = queries.read_table(spark, folder, "labels")
    held_out_df = (
        queries.document_quality(spark, folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    (_, false_positive_rate), (_, recall) = values(
        held_out_df.groupBy("quality").agg(avg("predicted"))
    )
    assert false_positive_rate <= 0.05 and recall >= 0.99


def test_detected_languages_match_url_paths(spark, folder):
    pages_df = queries.read_table(spark, folder, "pages")
    pages_df = pages_df.join(queries.page_languages(spark, folder), "page_id")
    lang_matches_url = col("url").contains(concat(lit("/"), "lang", lit("/")))
    assert pages_df.agg(avg(lang_matches_url.cast("int"))).first()[0] >= 0.99


def test_token_file_contents(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path("word_bpe_49k.json", None)
    )
    expected, offset = [], 0
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert values(queries.token_file_contents(spark, folder)) == expected


def test_sentence_piece_digests(spark, folder, texts):
    processor = SentencePieceProcessor(model_proto=queries.sentence_pieces().model)
    encoded = [(doc_id, processor.encode(text, add_eos=True)) for doc_id, text in texts]
    assert values(queries.sentence_piece_digests(spark, folder)) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(processor.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
