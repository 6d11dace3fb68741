"""Read and write token ids as compressed binary blocks, sorted by ascending document id.

A corpus is a directory of shards, and each shard is a sequence of blocks of whole documents:

    magic "TWB1" | u32 index size | index | range-coded ids | u32 CRC-32 of all preceding bytes

The index is compressed JSON holding the document ids, their lengths and a CRC-32 of the raw token
ids. Blocks are stored as rows of uncompressed Parquet files, so Spark commits them atomically on
any file system, even when tasks are retried, and can read them in parallel.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from tillworks.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    iter_text_slices,
    append_to_lists,
)
from tillworks.llm.columns import to_valid_utf8
from tillworks.llm.range_coder import compress, decompress
from tillworks.llm.word_encoder import WordEncoder
from tillworks.operators.lookup import Lookup

MAGIC = b"TWB1"
UINT32_BYTES = 4
BLOCK_FIELDS = "ids_before long, n_ids long, block binary"

SLICE_BYTES = 1 << 22
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class CorruptBlockError(ValueError):
    """Raised when a block fails its magic number or checksum validation."""


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    docs_per_shard: int = 100_000,
    block_ids: int = 3_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each document, append `end_id`, and write the token ids to the new directory `path`.

    Null text is treated as empty and yields only `end_id`. Null ids sort first, and rows with
    duplicate ids are all written, ordered by a hash of their text. A block is flushed once it holds
    at least `block_ids` tokens. Documents are never split or truncated, so a very long one produces
    a larger block. Empty input produces a corpus with no blocks. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for documents in _group_into_blocks(
            _tokenize_batches(batches, tokenizer_json, end_id), block_ids
        ):
            token_ids = documents["ids"].combine_chunks()
            block = pack_block(documents["id"].to_pylist(), token_ids)
            num_tokens = len(token_ids.flatten())
            yield pa.record_batch(
                {"ids_before": [token_offset], "n_ids": [num_tokens], "block": [block]}
            )
            token_offset += num_tokens
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, math.ceil(texts.count() / docs_per_shard))
    sort_keys = ["id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        num_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    blocks = sorted_texts.withColumn("text", to_valid_utf8("text")).mapInArrow(
        write_shard, BLOCK_FIELDS
    )
    # Each row is several megabytes, so the Parquet writer must check its buffer size on every row.
    parquet_options = {
        "parquet.page.size.row.check.min": 1,
        "parquet.block.size": 1 << 24,
    }
    writer = blocks.withColumn("shard", spark_partition_id()).write.options(
        **parquet_options
    )
    with _limit_arrow_batch_size(docs.sparkSession):
        writer.parquet(path, compression="none")


def read_tokens(spark: SparkSession, path: str, *, packed: bool = False) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is an array, or a binary column of little-endian uint32 values if `packed` is set.
    A corrupt block fails the job with a `CorruptBlockError`.
    """

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_start, block in zip(
                batch["start"].to_pylist(), batch["block"], strict=True
            ):
                doc_ids, token_ids = unpack_block(block.as_py())
                offsets = token_ids.offsets.to_numpy().astype(np.int64)
                columns = [
                    pa.array(doc_ids, pa.int64()),
                    block_start + offsets[:-1],
                    np.diff(offsets),
                ]
                columns.append(_to_binary_array(token_ids) if packed else token_ids)
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(f"shard int, {BLOCK_FIELDS}").parquet(path)
    # One row per shard (one per write task), so the unpartitioned window stays small.
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    offset_lookup = Lookup.computed(
        shard_sizes.select("shard", shard_offset.alias("earlier")), ["shard"]
    )
    with_offsets = blocks.join(offset_lookup.side, "shard")
    with_offsets = with_offsets.select(
        (col("earlier") + col("ids_before")).alias("start"), "block"
    )
    ids_type = "binary" if packed else "array<int>"
    return with_offsets.mapInArrow(
        read_blocks, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def pack_block(doc_ids: list[int | None], token_ids: pa.ListArray) -> bytes:
    """Serialize the given documents into a single block."""
    flat_ids = token_ids.flatten().to_numpy().astype("<i4", copy=False)
    lengths = pc.list_value_length(token_ids).to_numpy().tolist()
    index = {"doc_ids": doc_ids, "lengths": lengths, "crc32": zlib.crc32(flat_ids)}
    index = zlib.compress(json.dumps(index).encode())
    body = b"".join([MAGIC, _encode_uint32(len(index)), index, compress(flat_ids)])
    return body + _encode_uint32(zlib.crc32(body))


def unpack_block(block: bytes) -> tuple[list[int | None], pa.ListArray]:
    """Deserialize `pack_block` output, verifying checksums of the stored bytes and decoded ids."""
    body = memoryview(block)[:-UINT32_BYTES]
    checksum = block[-UINT32_BYTES:]
    if not block.startswith(MAGIC) or _encode_uint32(zlib.crc32(body)) != checksum:
        raise CorruptBlockError("a block's bytes don't match its checksum")
    index_start = len(MAGIC) + UINT32_BYTES
    index_end = index_start + int.from_bytes(body[len(MAGIC) : index_start], "little")
    index = json.loads(zlib.decompress(body[index_start:index_end]))
    flat_ids = decompress(body[index_end:])
    if zlib.crc32(flat_ids.astype("<i4", copy=False)) != index["crc32"]:
        raise CorruptBlockError("a block's decoded ids don't match its checksum")
    return index["doc_ids"], to_list_array(
        flat_ids, lengths_to_offsets(np.array(index["lengths"], np.int64))
    )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at one text slice to limit how much Spark buffers."""
    previous_limit = spark.conf.get(BATCH_BYTES_SETTING)
    spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES * 7 // 8)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, previous_limit)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[pa.Table]:
    # Each task has a single core, so tokenizer threads would only add contention.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encode = WordEncoder(Tokenizer.from_str(tokenizer_json)).encode
    for batch in batches:
        row_offset = 0
        for texts in iter_text_slices(batch["text"], SLICE_BYTES):
            doc_ids = batch["id"].slice(row_offset, len(texts))
            yield pa.table(
                {"id": doc_ids, "ids": append_to_lists(encode(texts), end_id)}
            )
            row_offset += len(texts)


def _group_into_blocks(
    tables: Iterable[pa.Table], block_ids: int
) -> Iterator[pa.Table]:
    buffer, remaining_capacity = [], block_ids
    for table in tables:
        while table.num_rows:
            end_offsets = np.cumsum(pc.list_value_length(table["ids"]).to_numpy())
            num_rows = min(
                np.searchsorted(end_offsets, remaining_capacity) + 1, table.num_rows
            )
            buffer.append(table[:num_rows])
            table = table[num_rows:]
            remaining_capacity = remaining_capacity - end_offsets[num_rows - 1]
            if remaining_capacity <= 0:
                yield pa.concat_tables(buffer)
                buffer, remaining_capacity = [], block_ids
    if buffer:
        yield pa.concat_tables(buffer)


def _encode_uint32(value: int) -> bytes:
    return value.to_bytes(UINT32_BYTES, "little")


def _to_binary_array(token_ids: pa.ListArray) -> pa.BinaryArray:
    offsets = 4 * token_ids.offsets.to_numpy()
    data = token_ids.values.to_numpy().astype("<i4", copy=False)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(token_ids), buffers)
