"""Column expressions for parsing HTML and URLs. All regex patterns run in linear time."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    instr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tillworks.llm.columns import constant

# Matches comments, entire code and boilerplate elements, and any remaining tags.
NON_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|template|nav|footer|aside)\b.*?(?:</\1\s*+>|\z)"
    r"|[^<>]*+>)"
)
LANGUAGE_DECLARATION_PATTERNS = [
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?(?:content-language|og:locale))"""
    r"""[^<>]*?\scontent\s*+=\s*+["']?([a-z]{2,3})(?![a-z])""",
]
# Second-level labels that form a public suffix with a country-code TLD, as in `co.uk`.
SECOND_LEVEL_LABELS = "ac|co|com|edu|gob|gouv|gov|net|org"


def extract_visible_text(html: Column) -> Column:
    """Strip markup and boilerplate. Letter entities are decoded; other entities become spaces."""
    letter_entities = {
        name: chr(code) for name, code in name2codepoint.items() if chr(code).isalpha()
    }
    letter_entities |= {
        f"#{ord(letter)}": letter for letter in letter_entities.values()
    }
    entity_map = constant(letter_entities, "map<string, string>")

    def decode_entity(segment: Column) -> Column:
        letter = try_element_at(entity_map, substring_index(segment, ";", 1))
        return concat(
            coalesce(letter, lit(" ")), substr(segment, instr(segment, ";") + 1)
        )

    segments = split(regexp_replace(html, NON_CONTENT_PATTERN, " "), r"&(?=#?\w{1,8};)")
    decoded = transform(
        segments,
        lambda segment, i: when(i > 0, decode_entity(segment)).otherwise(segment),
    )
    return array_join(decoded, "")


def extract_declared_language(html: Column) -> Column:
    """Return the lowercase primary language subtag declared in the HTML, or null if absent."""
    matches = (
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in LANGUAGE_DECLARATION_PATTERNS
    )
    return lower(coalesce(*matches))


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without userinfo, port or trailing dot; empty if absent."""
    host = regexp_extract(
        url, r"^\s*+(?:[\w+.-]++:)?//(?:[^/?#@]*+@)?([^/?#:\[\s]*+)", 1
    )
    return regexp_replace(lower(host), r"\.$", "")


def extract_registered_domain(host: Column) -> Column:
    """Return the host's registered domain. IP addresses are returned unchanged."""
    pattern = (
        rf"(?:^|\.)([^.]++(?:\.(?:{SECOND_LEVEL_LABELS})\.[a-z]{{2}}|\.[^.0-9][^.]*+))$"
    )
    return coalesce(nullif(regexp_extract(host, pattern, 1), lit("")), host)


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, or an empty string for an IP address or single-label host."""
    return regexp_extract(host, r"\.([^.0-9][^.]*+)$", 1)
