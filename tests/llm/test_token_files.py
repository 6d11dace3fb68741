"""Tests that token files round-trip the exact ids produced by the tokenizers library."""

from __future__ import annotations

import random
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tillworks.llm.queries import resolve_tokenizer_path
from tillworks.llm.range_coder import ID_LIMIT, compress, decompress
from tillworks.llm.token_files import (
    CorruptBlockError,
    pack_block,
    read_tokens,
    unpack_block,
    write_tokens,
)
from tillworks.llm.word_encoder import WordEncoder


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=40, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, ID_LIMIT - 1), max_size=60))
def test_range_coder_round_trips_arbitrary_ids(ids):
    assert decompress(compress(np.array(ids, np.int32))).tolist() == ids


@pytest.mark.parametrize(
    ("ids", "most_bits"),
    [
        (np.random.default_rng(1).integers(0, 50_000, 100_001), 17),
        (np.random.default_rng(2).geometric(0.5, 100_000), 2.2),
        (np.full(100_000, 7), 0.1),
        (np.tile(np.random.default_rng(3).permutation(500), 200), 0.5),
        (np.tile(np.ravel(list(product(range(20), range(20, 40)))), 99), 3),
    ],
    ids=["noise", "order 0", "constant", "order 1", "order 2"],
)
def test_bits_per_token_within_limit_for_each_context_order(ids, most_bits):
    block = compress(ids)
    assert np.array_equal(decompress(block), ids)
    assert 8 * len(block) / len(ids) < most_bits


def test_unpack_block_detects_corruption_at_any_offset():
    block = pack_block([7, None], pa.array([[5, 6, 1], [1]], pa.list_(pa.int32())))
    assert unpack_block(block)[1].to_pylist() == [[5, 6, 1], [1]]
    for i in range(len(block)):
        # Simulate corruption by flipping one bit or truncating the block.
        for corrupted in (
            block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :],
            block[:i],
        ):
            with pytest.raises(CorruptBlockError):
                unpack_block(corrupted)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_matches_library(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name, None))
    rng = random.Random(1)
    fragments = [
        *"aAsStJÉßΣİǅ漢 \n\t.,'!<|>1²",
        "\u030c",
        "\u00a0",
        "\x85",
        "\x1f",
        "<|endoftext|>",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    texts += [
        f"A{chr(codepoint)}b {chr(codepoint)}." for codepoint in range(1, 0xD800, 7)
    ]
    encoder = WordEncoder(tokenizer)
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    for _ in range(2):
        assert (
            encoder.encode(pa.array(texts, pa.large_string())).to_pylist() == expected
        )


def test_token_files_contain_all_documents_in_id_order(spark, tmp_path, either_size):
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", None)
    output_path = str(tmp_path / "tokens")
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 30) for seed in range(60)),
        prose(1, 30_000),
    ]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    write_tokens(
        documents(spark, rows[::-1]),
        output_path,
        tokenizer_path,
        end_id=1,
        block_ids=300,
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected_ids = [[*reference_token_ids(tokenizer, text), 1] for _, text in rows]
    offsets = accumulate(map(len, expected_ids), initial=0)
    expected = [
        (row[0], next(offsets), len(ids), ids)
        for row, ids in zip(rows, expected_ids, strict=True)
    ]
    assert values(read_tokens(spark, output_path)) == expected
    packed_rows = values(read_tokens(spark, output_path, packed=True), "start", "ids")
    assert [
        np.frombuffer(data, "<u4").tolist() for _, data in packed_rows
    ] == expected_ids


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    output_path = str(tmp_path / "tokens")
    write_tokens(
        documents(spark, []),
        output_path,
        resolve_tokenizer_path("word_bpe_49k.json", None),
        end_id=1,
    )
    assert read_tokens(spark, output_path).isEmpty()
