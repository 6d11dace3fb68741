"""Language identification of web pages by Bayesian fusion of four kinds of evidence:

    P(language | page) ~ P(text | language) P(declared tag | language) P(language | URL)

The URL prior is smoothed hierarchically: whole crawl, TLD, domain, then host. Its counts and the
reliability of declared tags are estimated by aggregating text-only predictions. Each level excludes
the pages of the level below it, so no page is counted twice or used as evidence for itself.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    exists,
    exp,
    greatest,
    lit,
    log,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tillworks.llm.columns import array_sum, constant, let, to_valid_utf8
from tillworks.llm.language_profiles import LanguageProfiles
from tillworks.llm.web_pages import (
    extract_declared_language,
    extract_registered_domain,
    extract_host,
    extract_tld,
    extract_visible_text,
)
from tillworks.operators.skew import HotKeys
from tillworks.runtime import checkpoint_frame

UNDETERMINED = "und"

# Country-code TLDs where each language is predominant.
TLDS_BY_LANGUAGE = {
    "ar": "ae eg sa",
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

# Assumed accuracy of a country-code TLD or declared tag before any pages are observed.
PRIOR_TAG_ACCURACY = 0.8
# Strength of that prior for tags, as a pseudo-count of pages per language.
PRIOR_PAGE_COUNT = 10


def identify_languages(
    pages: DataFrame,
    profiles: LanguageProfiles,
    *,
    smoothing: float = 5.0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's id, most likely `lang`, its `probability` and the supporting evidence.

    The evidence columns are `host` and the single-signal predictions `text_lang`, `declared_lang`
    and `address_lang`. Each URL level weights its parent's prior as `smoothing` pages of its own.

    Null, empty or unparseable evidence is ignored, so a page with none falls back to the crawl's
    most common language. Ties are broken alphabetically, and without profiles every page is `und`.
    Pages are never truncated. Duplicate rows are preserved and each one is counted, empty input
    gives empty output, and other columns are ignored.
    """
    languages = profiles.languages or [UNDETERMINED]
    html, host = col("html"), col("host")
    text_scores = lit([0.0])
    if profiles.languages:
        text_scores = profiles.log_likelihoods(extract_visible_text(html))
    raw_df = pages.select(
        col(id_column).alias("id"),
        to_valid_utf8(html_column).alias("html"),
        extract_host(to_valid_utf8(url_column)).alias("host"),
    )
    declared_lang = extract_declared_language(html).alias("declared_lang")
    evidence_df = checkpoint_frame(
        raw_df.select("id", host, declared_lang, text_scores.alias("by_text"))
    )
    has_text = exists("by_text", lambda score: score != 0)
    votes = when(has_text, _softmax(col("by_text"))).otherwise(col("by_text"))
    evidence_df = evidence_df.withColumn("votes", votes)

    tag = coalesce(array_position(lit(languages), col("declared_lang")), lit(-1))
    global_prior, tag_scores = _tag_likelihoods(
        _aggregate_votes(evidence_df, [tag.alias("tag")], languages), languages
    )
    hosts_df = checkpoint_frame(_aggregate_votes(evidence_df, ["host"], languages))
    priors_df = _hierarchical_priors(hosts_df, global_prior, languages, smoothing)
    joined_df = HotKeys.weigh(hosts_df, ["host"], col("members")).join(
        evidence_df, priors_df, "inner"
    )
    joined_df = joined_df.withColumn(
        "prior",
        _leave_one_out_posterior("host_votes", "votes", col("prior"), smoothing),
    )

    log_joint = zip_with("by_text", "prior", lambda score, prior: score + log(prior))
    log_joint = zip_with(
        log_joint,
        tag_scores[(tag + 1).cast("int")],
        lambda score, tag_score: score + tag_score,
    )
    posterior_df = joined_df.withColumn("posterior", let(log_joint, _softmax))
    return posterior_df.select(
        col("id").alias(id_column),
        _most_likely_language("posterior", languages).alias("lang"),
        array_max("posterior").alias("probability"),
        "host",
        when(has_text, _most_likely_language("by_text", languages)).alias("text_lang"),
        "declared_lang",
        _most_likely_language("prior", languages).alias("address_lang"),
    )


def _aggregate_votes(
    df: DataFrame, keys: Sequence[Column | str], languages: Sequence[str]
) -> DataFrame:
    """Group by `keys`, summing `votes` element-wise and counting rows as `members`."""
    sums = (F.sum(col("votes")[i]) for i in range(len(languages)))
    return df.groupBy(*keys).agg(
        array(*sums).alias("votes"), count("*").alias("members")
    )


def _tag_likelihoods(
    tag_votes_df: DataFrame, languages: Sequence[str]
) -> tuple[np.ndarray, Column]:
    """Return the crawl-wide language distribution and log P(tag | language), indexed by tag.

    The collect is bounded: one row per language, one for missing tags and one for languages
    without a profile.
    """
    num_languages = len(languages)
    votes = np.zeros((num_languages + 2, num_languages))
    for row in tag_votes_df.collect():
        votes[row.tag + 1] = row.votes
    global_prior = (votes.sum(axis=0) + 1) / (votes.sum() + num_languages)
    tag_prior = np.where(
        np.eye(num_languages + 1, num_languages, -1),
        PRIOR_TAG_ACCURACY,
        (1 - PRIOR_TAG_ACCURACY) / num_languages,
    )
    tag_counts = votes[1:] + PRIOR_PAGE_COUNT * tag_prior
    log_probs = np.vstack(
        [np.zeros(num_languages), np.log(tag_counts / tag_counts.sum(axis=0))]
    )
    return global_prior, constant(log_probs.tolist(), "array<array<double>>")


def _hierarchical_priors(
    hosts_df: DataFrame,
    global_prior: np.ndarray,
    languages: Sequence[str],
    smoothing: float,
) -> DataFrame:
    """Return each `host` with its `host_votes` and a `prior` estimated from other hosts' pages."""

    def propagate_prior(
        child_df: DataFrame, parent_df: DataFrame, join_key: str
    ) -> DataFrame:
        lookup_df = parent_df.select(join_key, col("votes").alias("all_votes"), "prior")
        joined_df = HotKeys.weigh(parent_df, [join_key], col("members")).join(
            child_df, lookup_df, "inner"
        )
        prior = _leave_one_out_posterior("all_votes", "votes", col("prior"), smoothing)
        return joined_df.withColumn("prior", prior)

    priors_by_tld = {
        tld: (
            (1 - PRIOR_TAG_ACCURACY) * global_prior + PRIOR_TAG_ACCURACY * one_hot
        ).tolist()
        for language, one_hot in zip(languages, np.eye(len(languages)), strict=True)
        for tld in TLDS_BY_LANGUAGE.get(language, "").split()
    }
    tld_prior = try_element_at(
        constant(priors_by_tld, "map<string, array<double>>"), col("suffix")
    )
    hosts_df = hosts_df.withColumn("domain", extract_registered_domain(col("host")))
    domains_df = _aggregate_votes(hosts_df, ["domain"], languages).withColumn(
        "suffix", extract_tld(col("domain"))
    )
    tlds_df = _aggregate_votes(domains_df, ["suffix"], languages)
    tlds_df = tlds_df.withColumn(
        "prior", coalesce(tld_prior, lit(global_prior.tolist()))
    )
    domains_df = checkpoint_frame(
        propagate_prior(domains_df, checkpoint_frame(tlds_df), "suffix")
    )
    return propagate_prior(hosts_df, domains_df, "domain").selectExpr(
        "host", "votes AS host_votes", "prior"
    )


def _leave_one_out_posterior(
    all_votes: str, own_votes: str, prior: Column, smoothing: float
) -> Column:
    """Return the Dirichlet posterior mean given `all_votes` minus `own_votes`."""
    other_votes = zip_with(
        all_votes, own_votes, lambda total, own: greatest(total - own, lit(0))
    )
    return let(
        zip_with(other_votes, prior, lambda votes, prob: votes + smoothing * prob),
        _shares,
    )


def _softmax(logarithms: Column) -> Column:
    def exp_shifted(max_logit: Column) -> Column:
        return transform(logarithms, lambda x: exp(x - max_logit))

    return let(let(array_max(logarithms), exp_shifted), _shares)


def _shares(amounts: Column) -> Column:
    return let(
        array_sum(amounts), lambda total: transform(amounts, lambda x: x / total)
    )


def _most_likely_language(scores: str, languages: Sequence[str]) -> Column:
    best_position = array_position(scores, array_max(scores)).cast("int")
    return element_at(lit(list(languages)), best_position)
