"""Test source mixing against hand-computed targets, including truncation to exact word budgets."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit

from tests.comparing import get_physical_plan, values
from tests.conftest import settings_changed
from tests.llm.corpora import with_conflicting_columns, prose
from tillworks.llm.mixing import Mixture, named_weights, cyclic_weights
from tillworks.operators.frames import literal_frame

# In code point order, the sources have weights 5, 2, 1, 5 and 100, 300, 3,000 and 1,000 words.
SOURCE_WORD_COUNTS = {"Z": 100, "a": 300, "é": 3000, None: 1000}
ROWS = [
    (source, 100 * source_index + i, prose(i, (3, 37, 20, 9, 31)[i % 5]))
    for source_index, (source, word_count) in enumerate(SOURCE_WORD_COUNTS.items())
    for i in range(word_count // 20)
]
MIXTURE = Mixture(cyclic_weights([5, 2, 1]))


def make_corpus(spark, rows):
    return with_conflicting_columns(
        literal_frame(spark, rows, "source string, doc_id long, text string")
    )


def count_words_by_source(df):
    counts = Counter()
    for source, text in values(df, "source", "text"):
        counts[source] += len((text or "").encode().split())
    return dict(counts)


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    plan_df = MIXTURE.plan(make_corpus(spark, ROWS))
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    assert values(totals_df) == [
        (None, 1000, pytest.approx(3200 * 5 / 6), 2667),
        ("Z", 100, 300, 300),
        ("a", 300, 900, 900),
        ("é", 3000, pytest.approx(3200 / 6), 533),
    ]
    assert plan_df.filter(
        "taken > 3 * size OR (source IS NULL AND copies < 2)"
    ).isEmpty()
    assert not any(
        node in get_physical_plan(plan_df)
        for node in ("Python", "Arrow", "SinglePartition")
    )


def test_plan_depends_on_seed_but_not_on_partitioning(spark):
    docs = make_corpus(spark, ROWS)
    baseline = values(MIXTURE.plan(docs))
    partition_settings = {
        "spark.sql.shuffle.partitions": 9,
        "spark.sql.adaptive.enabled": False,
    }
    with settings_changed(spark, partition_settings):
        assert values(MIXTURE.plan(make_corpus(spark, ROWS[::-1]))) == baseline
    assert values(replace(MIXTURE, seed=1).plan(docs)) != baseline


def test_mix_meets_word_budgets_exactly(spark, either_size):
    extra_columns = dict.fromkeys(
        ["row", "cut", "copies", "a.b"], create_map(lit("a"), "doc_id")
    )
    docs = make_corpus(spark, ROWS).withColumns(extra_columns)
    mixed_df = MIXTURE.apply(docs)
    assert mixed_df.dtypes == docs.dtypes
    assert count_words_by_source(mixed_df) == {None: 2667, "Z": 300, "a": 900, "é": 533}


def test_mix_matches_plan_without_shuffling_text(spark):
    blank_rows = [
        (source, -i, " " * i) for source in SOURCE_WORD_COUNTS for i in range(1, 9)
    ]
    docs = make_corpus(
        spark, [*ROWS, *blank_rows, ("é", None, "no id"), (None, None, None)]
    )
    mixed_df = MIXTURE.apply(docs)
    assert not any(
        node in get_physical_plan(mixed_df)
        for node in ("Python", "Arrow", "hashpartitioning")
    )
    expected = Counter()
    for row in MIXTURE.plan(docs).collect():
        sizes = [row.size] * row.copies + [row.cut_words] * (row.cut_words > 0)
        expected.update((row.source, row.doc_id, size) for size in sizes)
    rows = values(mixed_df, "source", "doc_id", "text")
    assert Counter((*key, len((text or "").split())) for *key, text in rows) == expected


def test_handles_edge_case_rows(spark):
    rows = [("copies", 1, "a\x0bb\xa0c  d")] * 10 + [
        ("long", None, " " + prose(1, 50_000))
    ]
    rows += [("empty", 2, None), ("empty", 3, " "), ("unwanted", 4, "a b")]
    mixture = Mixture(named_weights({"copies": 40, "long": 49_992, "empty": 7}))
    docs = make_corpus(spark, rows)
    assert count_words_by_source(mixture.apply(docs)) == {"copies": 40, "long": 49_992}
    assert values(mixture.plan(docs), "taken") == [
        0,
        0,
        0,
        *[3] * 6,
        4,
        6,
        6,
        6,
        49_992,
    ]


def test_all_sources_reach_their_cap_when_budget_exceeds_capacity(spark):
    plan_df = Mixture(named_weights({}, others=1), share=9).plan(
        make_corpus(spark, ROWS)
    )
    assert plan_df.filter("taken != 3 * size").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert MIXTURE.plan(make_corpus(spark, [])).isEmpty()
    assert MIXTURE.apply(make_corpus(spark, [])).isEmpty()
