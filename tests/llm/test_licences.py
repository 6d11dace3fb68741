"""Test licence scanning: base phrases against a naive search, and notices against known results."""

from __future__ import annotations

import random

import pytest

from tests.comparing import get_physical_plan, values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tillworks.llm.licence_templates import BASE_PHRASES, common_templates
from tillworks.llm.licences import scan_licences, words_of

MIT_LICENCE_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software without '
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software"
)


def reference_base_matches(text):
    words = words_of(text or "")
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    start_bounds = (min(starts, default=None), max(starts, default=None))
    return (
        len(words),
        len(matches),
        *start_bounds,
        sorted({label for _, label in matches}),
    )


def test_base_phrase_scan_matches_reference(spark):
    rng = random.Random(1)
    fragments = [
        *" ".join(BASE_PHRASES).split(),
        *BASE_PHRASES,
        "CC-BY",
        "éCC",
        "byé",
        "x",
        "_",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(fragments, k=12)) for _ in range(60)),
    ]
    texts += [prose(1, 50_000) + " All\nRIGHTS reserved", "cc by " * 3000]
    rows = [*enumerate(texts), (None, "cc by"), (1, "")]
    scanned_df = scan_licences(documents(spark, rows))
    expected = [(doc_id, *reference_base_matches(text)) for doc_id, text in rows]
    expected.sort(key=lambda row: -1 if row[0] is None else row[0])
    assert values(scanned_df.drop("labels", "score", "matches")) == expected
    assert not any(
        node in get_physical_plan(scanned_df)
        for node in ("Python", "Arrow", "Cartesian")
    )


def test_every_template_matches_its_own_notice(spark):
    templates = common_templates()
    texts = [
        f"{prose(i, 40)}\n{notice}\n{prose(i, 9)}"
        for i, (_, notice) in enumerate(templates)
    ]
    results = (
        scan_licences(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    for row, (label, _) in zip(results, templates, strict=True):
        assert (label, 1.0, 40) in [tuple(match) for match in row.matches]


def test_match_requires_word_order_and_key_phrases_but_tolerates_small_edits(spark):
    texts = [
        MIT_LICENCE_TEXT.replace("any person", "any natural or legal person").replace(
            "merge, ", ""
        ),
        MIT_LICENCE_TEXT.replace("free of charge", "for a fee"),
        " ".join(sorted(MIT_LICENCE_TEXT.split())),
        f"Permission is hereby granted, free of charge {prose(1, 200)} without restriction",
        "Licensed under CC BY-NC-SA 4.0",
        "The Apache people. Mit dem Zug. A license to drive.",
    ]
    results = values(
        scan_licences(documents(spark, enumerate(texts))), "doc_id", "labels", "score"
    )
    assert [row[1] for row in results] == [
        ["mit"],
        [],
        [],
        [],
        ["cc-by", "cc-by-nc-sa-4.0"],
        [],
    ]
    assert [row[2] for row in results] == [pytest.approx(0.95, abs=0.04), 0, 0, 0, 1, 0]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).isEmpty()
