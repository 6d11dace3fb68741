"""Test language identification, including fallback to weaker signals when others are missing."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tillworks.llm.language_profiles import LanguageProfiles
from tillworks.llm.languages import identify_languages
from tillworks.llm.web_pages import (
    extract_registered_domain,
    extract_host,
    extract_visible_text,
)
from tillworks.operators.frames import literal_frame

SAMPLES = {
    "en": "The weather was fine and the children went to play in the garden with their friends. ",
    "de": "Das Wetter war schön und die Kinder gingen mit ihren Freunden zum Spielen hinaus. ",
    "fr": "Il faisait beau et les enfants sont allés jouer dans le jardin avec leurs amis. ",
}


def pages(spark, rows):
    return with_conflicting_columns(
        literal_frame(spark, list(rows), "page_id long, url string, html string")
    )


def fit(spark, rows, **kwargs):
    return LanguageProfiles.fit(
        literal_frame(spark, rows, "lang string, text string"), **kwargs
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return fit(
        spark, [*SAMPLES.items(), (None, "ignored"), ("en", None), ("zz", "123")]
    )


@pytest.mark.usefixtures("either_size")
def test_combines_text_markup_and_url_signals(spark, profiles):
    sites = {
        "big.example.com": ("en", 30),
        "de.example.com": ("de", 12),
        "a.ami.co.uk": ("fr", 12),
    }
    crawl_rows = [
        (99, f"https://{host}/", f"<html lang='{language}'>{SAMPLES[language]}")
        for host, (language, count) in sites.items()
        for _ in range(count)
    ]
    cases = [
        ("https://big.example.com/", f'<html lang="en"><p>{SAMPLES["fr"]}', "fr"),
        (
            "https://new.test/",
            '<meta http-equiv="Content-Language" content="DE-at">42',
            "de",
        ),
        ("https://DE.example.com:8080/x", "<p>42", "de"),
        ("https://b.ami.co.uk/", "<p>42", "fr"),
        ("https://unseen.de/", "<p>42", "de"),
        ("https://unseen.org/", '<html lang="tlh">', "en"),
    ]
    rows = [(i, url, html) for i, (url, html, _) in enumerate(cases)]
    result_df = identify_languages(pages(spark, crawl_rows + rows), profiles).filter(
        "page_id < 99"
    )
    assert values(result_df, "page_id", "lang") == [
        (i, case[2]) for i, case in enumerate(cases)
    ]


def test_assigns_language_to_every_edge_case_row(spark, profiles):
    markup = [
        *EDGE_CASE_TEXTS,
        "<script>" * 30_000,
        "<" * 200_000,
        "<!--" * 9,
        "<html " * 30_000,
    ]
    rows = [
        (i, url, html)
        for i, html in enumerate(markup)
        for url in (None, "//1.2.3.4", "?")
    ]
    rows += [(None, "", SAMPLES["en"] * 100 + SAMPLES["de"] * 9000)] * 2
    result_df = identify_languages(pages(spark, rows), profiles)
    predictions = values(result_df, "page_id", "lang", "probability")
    assert (len(predictions), predictions[:2]) == (len(rows), [(None, "de", 1.0)] * 2)
    assert all(
        language in SAMPLES and 0.33 < probability <= 1
        for _, language, probability in predictions
    )


def test_handles_ties_empty_inputs_and_language_limit(spark, profiles):
    blank_df = pages(spark, [(1, None, None)])
    assert values(identify_languages(blank_df, profiles), "lang") == ["de"]
    assert values(identify_languages(blank_df, fit(spark, [])), "lang") == ["und"]
    assert identify_languages(pages(spark, []), profiles).isEmpty()
    with pytest.raises(ValueError, match="more than 2"):
        fit(spark, list(SAMPLES.items()), most_languages=2)


def test_extracts_visible_text_host_and_registered_domain(spark):
    html = "<style>p{}</style><NAV>menu</NAV><!-- <b> -->caf&eacute;&nbsp;f&#252;r A&B"
    host = extract_host(lit("HTTP://me@WWW.Shop.co.uk.:80/a?b=//c"))
    row = (
        spark.range(1)
        .select(extract_visible_text(lit(html)), host, extract_registered_domain(host))
        .first()
    )
    assert (row[0].split(), *row[1:]) == (
        ["café", "für", "A&B"],
        "www.shop.co.uk",
        "shop.co.uk",
    )
