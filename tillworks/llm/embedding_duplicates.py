"""Near-duplicate embedding detection by cosine similarity, with a tiled int8 prefilter.

Each unit vector is quantised to int8 and the norm of its quantisation error is recorded. These
norms bound the gap between the quantised dot product and the true cosine, so only pairs that could
reach the threshold are verified in double precision, with no false negatives.

Identical vectors are deduplicated before the search. Each task compares two tiles and emits one
link count and one link per vector, however many pairs match. All tile pairs are compared, so the
search is exact and its cost is quadratic in the number of distinct vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    lit,
    sha2,
    unhex,
    when,
)

from tillworks.llm.columns import assign_tile, tile_pairs
from tillworks.llm.vectors import as_matrix, is_finite_vector
from tillworks.operators.components import find_component_roots
from tillworks.operators.skew import salted_join
from tillworks.runtime import checkpoint_frame, get_shuffle_partitions

INT8_LIMIT = 127

# Tile rows per matrix multiplication, and candidate pairs per verification batch.
BLOCK_ROWS = 128
PAIR_BATCH_SIZE = 4096

# Safety margin that exceeds the prefilter's own single-precision rounding error.
ROUNDING_TOLERANCE = 1e-5


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_rows: int = 8192,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's id, `n_links`, `component_id` and `kept`.

    Two rows are linked if their cosine similarity is at least `threshold`. `component_id` is the
    minimum id in the connected component, and the row with that id is kept. Vectors that are null,
    empty or zero, or contain a null or non-finite element, have no links. Rows with a null id also
    have no links and are kept. Shorter vectors are zero-padded. Duplicate rows count as ordinary
    copies and are preserved in the output. Empty input gives empty output, and other columns are
    ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")

    def compare(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, threshold)

    vectors_df = embeddings.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    is_valid_vector = is_finite_vector("vector") & exists("vector", lambda x: x != 0)
    digest = unhex(sha2(col("vector").cast("string"), 256))
    vectors_df = vectors_df.withColumn(
        "digest", when(col("id").isNotNull() & is_valid_vector, digest)
    )
    vectors_df = checkpoint_frame(vectors_df)
    valid_df = vectors_df.filter(col("digest").isNotNull())
    distinct_df = checkpoint_frame(
        valid_df.groupBy("digest").agg(
            F.min("id").alias("node"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )

    # Use enough tiles to limit the tile size and give every shuffle partition a tile pair.
    num_partitions = get_shuffle_partitions(embeddings.sparkSession)
    num_tiles = max(
        math.ceil(distinct_df.count() / tile_rows), math.isqrt(2 * num_partitions)
    )
    tiled_df = distinct_df.withColumn("tile", assign_tile("digest", num_tiles))
    by_tile_pair = tiled_df.select("*", tile_pairs(col("tile"), num_tiles)).groupBy(
        "low_tile", "high_tile"
    )
    matches_df = by_tile_pair.applyInArrow(
        compare, "digest binary, node long, partners long, leader long"
    )
    matches_df = checkpoint_frame(matches_df)

    link_counts_df = matches_df.groupBy("digest").agg(
        F.sum("partners").alias("partners")
    )
    components_df = (
        distinct_df.join(link_counts_df, "digest", "left")
        .join(find_component_roots(matches_df, "node", "leader"), "node", "left")
        .select(
            "digest",
            (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
            coalesce("root", "node").alias("component_id"),
        )
    )
    clustered_df = salted_join(
        valid_df.select("id", "digest"), components_df, ["digest"], "inner"
    )
    invalid_df = vectors_df.filter(col("digest").isNull()).select(
        "id", lit(0).cast("long").alias("n_links"), col("id").alias("component_id")
    )
    return invalid_df.unionByName(clustered_df.drop("digest")).select(
        col("id").alias(id_column),
        "n_links",
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as `codes * steps`, with quantisation error norms in `errors`."""

    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray


def quantise(unit_vectors: np.ndarray) -> QuantisedVectors:
    """Quantise unit vectors to int8 with a per-vector scale."""
    steps = np.abs(unit_vectors).max(axis=1) / INT8_LIMIT
    codes = np.rint(unit_vectors / steps[:, None]).astype(np.int8)
    return QuantisedVectors(
        codes, steps, np.linalg.norm(unit_vectors - codes * steps[:, None], axis=1)
    )


def iter_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all pairs whose cosine could reach `threshold`, block by block.

    By Cauchy-Schwarz, error norms e and f change a unit-vector dot product by at most e + f + ef.
    """
    # At these dimensions, floats represent int8 dot products exactly and multiply much faster.
    dtype = np.float32 if left.codes.shape[1] * INT8_LIMIT**2 < 2**24 else np.float64
    right_codes = right.codes.T.astype(dtype)
    right_steps = right.steps.astype(dtype)
    right_margins = (right.errors * (1 + left.errors.max(initial=0))).astype(dtype)
    cutoffs = (threshold - left.errors - ROUNDING_TOLERANCE).astype(dtype)
    for start in range(0, len(left.codes), BLOCK_ROWS):
        block = slice(start, start + BLOCK_ROWS)
        bounds = left.codes[block].astype(dtype) @ right_codes
        bounds *= left.steps[block, None].astype(dtype)
        bounds *= right_steps
        bounds += right_margins
        left_idx, right_idx = np.divmod(
            np.flatnonzero(bounds >= cutoffs[block, None]), len(right.codes)
        )
        yield left_idx + start, right_idx


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each pair's components in place. `roots` is fully path-compressed before and after."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _compare_tiles(tile_pair: pa.Table, threshold: float) -> pa.Table:
    tile_pair = tile_pair.sort_by("node")
    nodes, copies, tile = (
        tile_pair[name].to_numpy() for name in ("node", "copies", "tile")
    )
    low = tile_pair["low_tile"][0].as_py()
    high = tile_pair["high_tile"][0].as_py()
    vectors = as_matrix(tile_pair["vector"], np.float64)
    # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    left = np.flatnonzero(tile == low)
    right = np.flatnonzero(tile == high)
    quantised = (
        quantise(vectors[side] / np.sqrt(squared_norms[side, None]))
        for side in (left, right)
    )

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left_idx, right_idx in iter_candidate_pairs(*quantised, threshold):
        pairs = np.stack([left[left_idx], right[right_idx]])[
            :, (low != high) | (left_idx < right_idx)
        ]
        for start in range(0, pairs.shape[1], PAIR_BATCH_SIZE):
            src, dst = pairs[:, start : start + PAIR_BATCH_SIZE]
            dot_products = np.einsum("ij,ij->i", vectors[src], vectors[dst])
            is_match = (
                dot_products / np.sqrt(squared_norms[src] * squared_norms[dst])
                >= threshold
            )
            src, dst = src[is_match], dst[is_match]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            _union_components(roots, src, dst)
    columns = {"digest": tile_pair["digest"], "node": nodes, "partners": link_counts}
    return pa.table(columns | {"leader": nodes[roots]}).filter(link_counts > 0)
