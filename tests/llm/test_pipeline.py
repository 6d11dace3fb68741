"""Test each stage of the corpus pipeline. The low-quality text and email address are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, prose
from tests.llm.test_quality import junk, labels
from tillworks.llm.columns import stored
from tillworks.llm.queries import sentence_pieces
from tillworks.operators.frames import literal_frame

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, sf_dir, doc_rows, label_rows):
    literal_frame(spark, doc_rows, SCHEMA).write.parquet(f"{sf_dir}/documents.parquet")
    labels(spark, label_rows).write.parquet(f"{sf_dir}/labels.parquet")
    return str(sf_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {doc_id: (junk, prose)[doc_id % 2](doc_id, 70) for doc_id in range(80)}
    texts[101] = f"{texts[1]} again"
    texts[3] = f"{prose(3, 69)} jo@mail.example"
    rows = [
        (doc_id, text, "en", "ab"[doc_id > 40], len(text))
        for doc_id, text in texts.items()
    ]
    sf_dir = write_tables(
        spark, tmp_path, rows, [(doc_id, doc_id % 2) for doc_id in range(80)]
    )

    result_df = corpus_pipeline.run(spark, sf_dir).withColumn(
        "text", sentence_pieces().decode("ids")
    )
    actual = values(result_df, "doc_id", "source", "text", "n_chars")
    assert {doc_id for doc_id, source, *_ in actual if source == "a"} == set(
        range(1, 40, 2)
    )
    assert {doc_id for doc_id, *_ in actual} <= set(range(1, 80, 2))
    assert (3, "a", f"{prose(3, 69)} [EMAIL]") in [row[:3] for row in actual]
    word_counts = [
        sum(
            len(text.split())
            for _, doc_source, text, _ in actual
            if doc_source == source
        )
        for source in "ab"
    ]
    assert word_counts == [2000, 800]
    assert all(len(text) == n_chars for *_, text, n_chars in actual)


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [("quality", 12), ("near_dedup", 9), ("personal_data", 12), ("source_mix", 12)],
)
def test_stage_preserves_schema_for_edge_case_rows(spark, tmp_path, name, rows_left):
    pairs = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, "no id"),
        (50, prose(1, 30_000)),
    ]
    sf_dir = write_tables(
        spark, tmp_path, [(*pair, None, None, None) for pair in pairs], []
    )
    docs = with_conflicting_columns(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    result_df = stored(dict(corpus_pipeline.STAGES)[name](spark, docs, sf_dir), name)
    assert (result_df.dtypes, result_df.count()) == (docs.dtypes, rows_left)
    assert (
        min(values(corpus_pipeline.encode_pieces(spark, result_df, sf_dir), "n_tokens"))
        == 1
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
