"""Test PII detection and redaction. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.comparing import get_physical_plan, values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tillworks.llm.columns import literal_table
from tillworks.llm.pii.boosting import fit_trees, tree_to_sql, predict_tree
from tillworks.llm.pii.model import EXAMPLE_SCHEMA, SpanModel
from tillworks.llm.pii.redaction import redact, with_spans
from tillworks.llm.pii.starter_examples import generate_seed_examples


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


# Reference implementation of the strict detectors: a regex and a validator for each PII type.
STRICT_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_strict_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in STRICT_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return SpanModel.starter(spark)


def test_validated_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        *"a.@_+- (é🧪",
        "1",
        "25",
        "256",
        "007",
        "a@b.c",
        "1.2.3",
        "4111 1111 1111 1111",
    ]
    fragments += ["+49 30 5550123", "99999999999"]
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "é 1.2.3.4 " * 200]
    texts += ["".join(rng.choices(fragments, k=14)) for _ in range(500)]
    spans_df = with_spans(documents(spark, enumerate(texts)), model)
    for row in spans_df.select("text", "spans").collect():
        assert [span[:3] for span in row.spans if span.proven] == find_strict_spans(
            row.text
        )
    assert not any(
        node in get_physical_plan(spans_df)
        for node in ("Python", "Arrow", "hashpartitioning")
    )


def test_model_is_accurate_on_held_out_examples(spark, model):
    holdout_df = literal_table(
        spark, generate_seed_examples(20, seed=99), EXAMPLE_SCHEMA
    )
    rows = with_spans(holdout_df, model, into="found").collect()
    false_negatives = [
        row
        for row in rows
        if {*map(tuple, row.spans)} - {span[:3] for span in row.found}
    ]
    false_positives = [
        row
        for row in rows
        if not row.spans and not all(span.proven for span in row.found)
    ]
    assert max(len(false_negatives), len(false_positives)) <= 0.01 * len(rows)


def test_redaction_uses_context_and_merges_overlapping_spans(spark, model):
    cases = {
        "Please call 555-0142 soon": "Please call [PHONE] soon",
        "Your order 555-0142 has left": None,
        'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"': 'token = "[SECRET]"',
        "see commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b": None,
        "She was born on 12.03.1984.": "She was born on [BIRTH_DATE].",
        "It was published 12.03.1984, version 2.0.": None,
        "🧪 jo [at] mail [dot] example, 10.0.0.1": "🧪 [EMAIL], [IP]",
        "x 4111111111111111@pay.example y": "x [EMAIL] y",
        "Pay DE89 3704 0044 0532 0130 00 now": "Pay [IBAN] now",
    }
    redacted_df = redact(documents(spark, enumerate(cases)), model)
    expected = [redacted or original for original, redacted in cases.items()]
    assert values(redacted_df, "doc_id", "text") == list(enumerate(expected))


def test_clean_and_edge_case_rows_are_unchanged(spark, model):
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "x"), (99, prose(1, 50_000))],
    )
    assert values(redact(docs, model)) == values(docs)
    assert redact(documents(spark, []), model).isEmpty()


def test_long_inputs_and_many_spans_do_not_overflow_or_hang(spark, model):
    long_texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 100_000,
    ]
    redacted_df = redact(
        documents(spark, enumerate([*long_texts, "é a@b.example " * 20_000])), model
    )
    expected = [*long_texts[:3], "[EMAIL]", "é [EMAIL] " * 20_000]
    assert values(redacted_df, "doc_id", "text") == list(enumerate(expected))


def test_trees_learn_feature_interaction_and_sql_matches_predictions(spark):
    features = np.random.default_rng(1).integers(0, 9, (400, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 5)
    trees = fit_trees(features, labels, count=10, depth=3)
    margins = sum(predict_tree(tree, features) for tree in trees)
    assert ((margins > 0) == labels).all()
    features_df = literal_table(
        spark, ({"x": row} for row in features.tolist()), "x array<int>"
    )
    sql_margins = features_df.select(
        expr(" + ".join(tree_to_sql(tree, "x") for tree in trees))
    ).collect()
    assert [row[0] for row in sql_margins] == pytest.approx(margins.tolist())


def test_fit_requires_positive_and_negative_examples(spark):
    with pytest.raises(ValueError, match="too few"):
        SpanModel.fit(literal_table(spark, [], EXAMPLE_SCHEMA))
