"""Licence detection with a positional index of rare words, using only DataFrame functions.

Each text is read once and reduced to the positions of the words in the licence vocabulary. IDF is
computed over all files, and a file's highest-IDF words select its candidate templates. Their
postings are aligned with the file by relative position. A template matches when enough of its IDF
weight aligns and all of its key phrases appear verbatim.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sign,
    size,
    sort_array,
    struct,
    transform,
    translate,
)

from tillworks.llm.columns import (
    array_sum,
    constant,
    literal_table,
    stored,
    to_valid_utf8,
)
from tillworks.llm.licence_templates import BASE_PHRASES, common_templates

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> list[str]:
    """Tokenize a phrase or template with the same rule used for files."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(WORD_PATTERN, text.translate(lowercase_table))


@dataclass(frozen=True)
class Template:
    """A tokenized licence notice with the word offsets of each key phrase."""

    label: str
    words: list[str]
    key_phrases: list[list[int]]

    @classmethod
    def parse(cls, label: str, notice: str) -> Template:
        """Parse a notice whose key phrases are enclosed in braces."""
        words, key_phrases = [], []
        for i, segment in enumerate(map(words_of, re.split("[{}]", notice))):
            if i % 2:
                key_phrases.append(list(range(len(words), len(words) + len(segment))))
            words += segment
        if not words:
            raise ValueError(f"the template of {label} has no words")
        return cls(label, words, key_phrases)

    def rare_words(self, idf: Mapping[str, float], min_score: float) -> set[str]:
        """Return the highest-IDF words, of which a file needs at least one to reach `min_score`."""
        remaining = total = sum(idf[word] for word in self.words)
        selected = set()
        for word in sorted(self.words, key=lambda word: (-idf[word], word)):
            if remaining / total < min_score - 1e-9:
                break
            selected.add(word)
            remaining -= idf[word]
        return selected


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    *,
    min_score: float = 0.5,
    max_drift: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_words`, and the licences detected anywhere in its text.

    `n_base`, `first_word`, `last_word` and `base_labels` give the count, positions and labels of
    `base_phrases` occurrences. `matches` has the `label`, `score` and `first_word` of each label's
    best template match, with ties going to the earliest. A match's score is the fraction of the
    template's IDF weight that aligns, allowing for `max_drift` inserted or missing words. `labels`
    is the sorted union of phrase and template labels, and `score` is the best score: 1 with a base
    phrase, 0 with no label.

    Null text is treated as empty. Rows are scored independently, even with null or duplicate ids.
    Empty input gives empty output, and other columns are ignored.
    """
    notices = common_templates() if templates is None else templates
    parsed_templates = [Template.parse(*notice) for notice in notices]
    phrases = [(words_of(phrase), label) for phrase, label in base_phrases.items()]
    vocabulary = {word for template in parsed_templates for word in template.words}
    vocabulary = sorted(vocabulary.union(*(words for words, _ in phrases)))

    texts = docs.select(
        col(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
    )
    files = stored(_extract_licence_words(texts, vocabulary), "licence-words")
    idf = _compute_idf(files, vocabulary)
    matches = _score_alignments(
        _align_templates(files, parsed_templates, idf, min_score),
        parsed_templates,
        idf,
        max_drift,
    )
    best = matches.filter(col("score") >= min_score).groupBy("file", "label")
    rank_key = struct("score", (-col("first_word")).alias("earliness"))
    best = best.agg(F.max(rank_key).alias("top"))
    match = struct("label", "top.score", (-col("top.earliness")).alias("first_word"))
    file_matches = best.groupBy("file").agg(
        sort_array(collect_list(match)).alias("matches")
    )

    phrase_structs = [
        struct(lit(label).alias("label"), _find_phrase_starts(words).alias("starts"))
        for words, label in phrases
    ]
    phrase_array = array(*phrase_structs).cast(
        "array<struct<label string, starts array<long>>>"
    )
    base_matches = F.filter(phrase_array, lambda phrase: size(phrase.starts) > 0).alias(
        "base"
    )
    scanned = files.select("file", "id", "n_words", base_matches).join(
        file_matches, "file", "left"
    )
    scanned = scanned.withColumn("matches", coalesce("matches", array()))
    starts = flatten("base.starts")
    return scanned.select(
        col("id").alias(id_column),
        "n_words",
        size(starts).cast("long").alias("n_base"),
        array_min(starts).alias("first_word"),
        array_max(starts).alias("last_word"),
        sort_array(array_distinct("base.label")).alias("base_labels"),
        sort_array(array_union("base.label", "matches.label")).alias("labels"),
        greatest(array_max("matches.score"), sign(size("base"))).alias("score"),
        "matches",
    )


def _extract_licence_words(texts: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Extract each text's in-vocabulary `words` and their positions (`places`)."""
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokens = texts.select(
        "id", regexp_extract_all(lowered, lit(WORD_PATTERN), 0).alias("all")
    )
    all_positions = sequence(lit(0), size("all"))
    positions = F.filter(
        all_positions, lambda pos: get("all", pos).isin(list(vocabulary))
    )
    return tokens.withColumn("places", positions).select(
        monotonically_increasing_id().alias("file"),
        "id",
        size("all").cast("long").alias("n_words"),
        "places",
        transform("places", lambda pos: get("all", pos)).alias("words"),
    )


def _find_phrase_starts(phrase: Sequence[str]) -> Column:
    def is_phrase_start(pos: Column, index: Column) -> Column:
        is_match = get("places", index + len(phrase) - 1) == pos + len(phrase) - 1
        for offset, word in enumerate(phrase):
            is_match &= get("words", index + offset) == word
        return is_match

    return F.filter("places", is_phrase_start)


def _compute_idf(files: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute each licence word's IDF over all files. Collects one row per word to the driver."""
    by_word = files.select(explode(array_distinct("words")).alias("word")).groupBy(
        "word"
    )
    doc_freq = dict(by_word.count().collect())
    num_files = files.count()
    return {
        word: math.log(1 + (num_files + 1) / (doc_freq.get(word, 0) + 1))
        for word in vocabulary
    }


def _align_templates(
    files: DataFrame,
    templates: Sequence[Template],
    idf: Mapping[str, float],
    min_score: float,
) -> DataFrame:
    """Return the matching word `offsets` for each file, template and relative `shift`."""
    index = defaultdict(list)
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        for word in sorted(template.rare_words(idf, min_score)):
            index[word].append(template_id)
        for offset, word in enumerate(template.words):
            postings[word].append({"template": template_id, "offset": offset})
    # The size of the index and the postings depends only on the templates, not on the corpus.
    index_column = constant(index, "map<string, array<int>>")
    posting_lists = literal_table(
        files.sparkSession,
        ({"word": word, "postings": entries} for word, entries in postings.items()),
        "word string, postings array<struct<template int, offset int>>",
    )

    rare_words = array_distinct(F.filter("words", lambda word: word.isin(list(index))))
    template_ids = array_distinct(
        flatten(transform(rare_words, lambda w: index_column[w]))
    )
    candidate_files = files.withColumn("named", template_ids).filter(size("named") > 0)
    hits = candidate_files.select(
        "file", "named", inline(arrays_zip("places", "words"))
    )
    hits = hits.toDF("file", "named", "place", "word").join(
        broadcast(posting_lists), "word"
    )
    candidate_postings = F.filter(
        "postings", lambda p: array_contains("named", p.template)
    )
    votes = hits.select("file", "place", inline(candidate_postings))
    shift = (col("place") - col("offset")).alias("shift")
    return votes.groupBy("file", "template", shift).agg(
        collect_list("offset").alias("offsets")
    )


def _score_alignments(
    alignments: DataFrame,
    templates: Sequence[Template],
    idf: Mapping[str, float],
    max_drift: int,
) -> DataFrame:
    """Score each window of nearby shifts that contains all of the template's key phrases."""
    template_metadata = literal_table(
        alignments.sparkSession,
        (
            vars(template)
            | {"template": i, "weights": [idf[word] for word in template.words]}
            for i, template in enumerate(templates)
        ),
        "template int, label string, key_phrases array<array<int>>, weights array<double>",
    )
    matched_phrases = F.filter(
        "key_phrases", lambda p: size(array_except(p, "offsets")) == 0
    )
    # Windows overlap by half, so any shifts at most `max_drift` apart share a window.
    window_id = floor(col("shift") / max(max_drift, 1))
    windows = alignments.join(broadcast(template_metadata), "template").withColumn(
        "whole", matched_phrases
    )
    windows = windows.withColumn("stretch", explode(array(window_id, window_id + 1)))
    start = (col("shift") + array_min("offsets")).cast("long").alias("start")
    merged = windows.groupBy("file", "template", "stretch").agg(
        sort_array(array_distinct(flatten(collect_list("offsets")))).alias("found"),
        array_distinct(flatten(collect_list("whole"))).alias("found_phrases"),
        F.min(struct(-size("offsets"), start)).start.alias("first_word"),
    )
    verified = merged.join(broadcast(template_metadata), "template")
    verified = verified.filter(size("found_phrases") == size("key_phrases"))
    matched_weight = array_sum(
        transform("found", lambda offset: get("weights", offset))
    )
    score = (matched_weight / array_sum(col("weights"))).alias("score")
    return verified.select("file", "label", score, "first_word")
