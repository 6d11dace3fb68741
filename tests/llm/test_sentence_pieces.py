"""Tests that encoding and decoding match the sentencepiece library."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tillworks.llm.batches import WordCache
from tillworks.llm.merge_agenda import BpeMergeEncoder
from tillworks.llm.queries import sentence_pieces
from tillworks.llm.sentence_pieces import Vocabulary


@pytest.fixture(scope="module")
def pieces():
    return sentence_pieces()


@pytest.fixture(scope="module")
def library(pieces):
    return SentencePieceProcessor(model_proto=pieces.model)


@pytest.fixture(scope="module")
def vocabulary(pieces):
    return Vocabulary(pieces.model, check_every=10**9)


def test_encoding_random_texts_matches_library(vocabulary, library):
    rng = random.Random(1)
    alphabets = ["a", "ab ", "etaoinsh", "eT.-=\n\r 1é▁", " ▁", "漢字のは🧪\x00\ufffd "]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets * 20
        for length in range(70)
    ]
    texts += [
        f"{chr(codepoint)}a{chr(codepoint)}" for codepoint in range(0, 0xD800, 11)
    ]
    texts += [library.id_to_piece(token_id) for token_id in range(len(library))]
    ids = vocabulary.encode(pa.array(texts, pa.large_string()))
    assert ids.to_pylist() == library.encode(texts)
    assert vocabulary.decode(ids).to_pylist() == [
        library.decode(row_ids) for row_ids in ids.to_pylist()
    ]


def test_decoding_random_ids_matches_library(vocabulary, library):
    rng = random.Random(2)
    tokens = ["<unk>", "<s>", "</s>", "▁", "▁▁", "▁the", "e", "é"]
    tokens += [f"<0x{byte:02X}>" for byte in b" A\xc3\xa9\xe2\x96\x81\xff"]
    rows = [library.piece_to_id(rng.choices(tokens, k=1 + i % 5)) for i in range(5000)]
    decoded = vocabulary.decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(row) for row in rows]


def test_column_encode_and_decode_handle_edge_cases(spark, pieces, library):
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, prose(1, 50_000)), (51, "ab" * 100_000)]
    encoded_df = documents(spark, rows).withColumn("ids", pieces.encode("text"))
    decoded_df = encoded_df.select(
        "doc_id", "ids", pieces.decode("ids").alias("decoded")
    )
    expected_ids = [library.encode(text or "", add_eos=True) for _, text in rows]
    expected = [
        (doc_id, ids, library.decode(ids))
        for (doc_id, _), ids in zip(rows, expected_ids, strict=True)
    ]
    assert values(decoded_df) == expected
    round_trip_df = encoded_df.select("doc_id", pieces.round_trip("text").alias("both"))
    assert values(round_trip_df.select("doc_id", "both.*")) == expected


def test_handles_null_ids_and_empty_input(spark, pieces):
    missing_ids_df = spark.sql(
        "SELECT explode(array(NULL, array(), array(NULL, 2))) AS ids"
    )
    assert values(missing_ids_df.select(pieces.decode("ids"))) == [("",)] * 3
    assert values(documents(spark, []).select(pieces.encode("text"))) == []


def test_encode_raises_on_library_mismatch(pieces, monkeypatch):
    monkeypatch.setattr(BpeMergeEncoder, "encode_word", lambda *_: [5])
    with pytest.raises(ValueError, match="differ from the library"):
        Vocabulary(pieces.model, check_every=1).encode(
            pa.array(["🧪"], pa.large_string())
        )


def test_full_cache_reencodes_uncached_words():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_as_lengths, capacity=2)
    for _ in range(2):
        encoded = cache.encode(pa.array([["a", "bb", "a"], [], ["ccc"]]))
        assert encoded.to_pylist() == [[1, 2, 1], [], [3]]
    assert (sorted(cache_misses[:3]), cache_misses[3:]) == (
        ["a", "bb", "ccc"],
        cache_misses[2:3],
    )
