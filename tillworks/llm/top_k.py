"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001).
Candidates are partitioned into shards and queries into blocks, and each task searches one shard
for one block. Tasks emit only the top k rows per query and shard, which Spark then merges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    transform,
    when,
)

from tillworks.llm.columns import assign_tile
from tillworks.llm.vectors import as_matrix, is_finite_vector

# Number of queries whose bounds are in memory at once; each has one per candidate in the shard.
QUERY_BATCH_SIZE = 128

INT64_INFO = np.iinfo(np.int64)
LEAST_SCORE = int(INT64_INFO.min)
GREATEST_SCORE = int(INT64_INFO.max)
MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Return null unless all are finite."""
    scaled = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite_vector(vector), scaled)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both DataFrames must contain integer vectors. Ties are broken by ascending id. A query with
    fewer than `k` candidates returns all of them, or no rows if there are none. Rows with a null
    id, vector or component are dropped, and shorter vectors are zero-padded. Duplicate ids are
    deduplicated by keeping the highest score. Scores are clamped to the int64 range.
    Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        vector = col(vector_column).cast("array<long>")
        projected = df.select(
            col(id_column).cast("long").alias("id"), vector.alias("vector")
        )
        return projected.filter(
            col("id").isNotNull() & is_finite_vector("vector")
        ).distinct()

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def search_group(group: pa.Table) -> pa.Table:
        return _search_shard(group, k, exclude_self)

    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    replicated_queries = select_valid_vectors(queries).withColumns(
        {
            "is_query": lit(True),
            "block": assign_tile("id", num_blocks),
            "shard": explode_range(num_shards),
        }
    )
    replicated_candidates = select_valid_vectors(candidates).withColumns(
        {
            "is_query": lit(False),
            "block": explode_range(num_blocks),
            "shard": assign_tile("id", num_shards),
        }
    )
    grouped = replicated_queries.unionByName(replicated_candidates).groupBy(
        "block", "shard"
    )
    matches = grouped.applyInArrow(
        search_group, "query_id long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class ComponentBounds(NamedTuple):
    """Bounds at a given scan depth: each component lies within `radius` of `middle`."""

    depth: int
    middle: np.ndarray
    radius: np.ndarray


def scan_sorted_lists(
    vectors: np.ndarray, sorted_indices: np.ndarray
) -> Iterator[ComponentBounds]:
    """Scan each dimension's sorted list, yielding bounds after each half of the unread entries.

    Weights can be positive or negative, so lists are scanned inwards from both ends. An unseen
    component is bounded by the values at its list's two cursors.
    """
    num_vectors, num_dimensions = vectors.shape
    dimensions = np.arange(num_dimensions)
    values = np.zeros(vectors.shape)
    seen = np.zeros(vectors.shape, bool)
    depth = 0
    while 2 * depth < num_vectors:
        next_depth = depth + max(1, (num_vectors - 2 * depth) // 4)
        entries = np.concatenate(
            [
                sorted_indices[depth:next_depth],
                sorted_indices[num_vectors - next_depth : num_vectors - depth],
            ]
        )
        values[entries, dimensions] = vectors[entries, dimensions]
        seen[entries, dimensions] = True
        depth = next_depth
        low = values[sorted_indices[depth - 1], dimensions]
        high = values[sorted_indices[num_vectors - depth], dimensions]
        midpoint = np.where(seen, values, (low + high) / 2)
        yield ComponentBounds(depth, midpoint, np.where(seen, 0.0, (high - low) / 2))


def search_top_k(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield each query's row index, the indices of its top `k` vectors, and the final scan depth.

    A vector is pruned once its upper bound falls below the k-th largest lower bound, and a query
    terminates when only `k` vectors remain. All vectors tied at rank `k` are returned.
    """
    weights = queries.astype(np.float64)
    # Bounds are computed in floating point, so widen them by the worst-case rounding error.
    max_abs_score = np.abs(weights) @ np.abs(vectors.astype(np.float64)).max(axis=0)
    tolerance = max_abs_score * (vectors.shape[1] + 8) * 2.0**-51
    k = min(k, len(vectors))
    query_batches = np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) / QUERY_BATCH_SIZE)
    )
    pending = [(batch, np.arange(len(vectors))) for batch in query_batches]
    for depth, midpoint, radius in scan_sorted_lists(
        vectors, np.argsort(vectors, axis=0)
    ):
        next_pending = []
        for batch, candidates in pending:
            estimate = weights[batch] @ midpoint[candidates].T
            error_bound = (
                np.abs(weights[batch]) @ radius[candidates].T + tolerance[batch, None]
            )
            threshold = np.partition(estimate - error_bound, -k, axis=1)[:, -k]
            threshold = np.where(
                threshold <= LEAST_SCORE, -np.inf, np.minimum(threshold, GREATEST_SCORE)
            )
            may_qualify = estimate + error_bound >= threshold[:, None]
            done = (may_qualify.sum(axis=1) == k) | (2 * depth >= len(vectors))
            for row, top_mask in zip(batch[done], may_qualify[done], strict=True):
                yield row, candidates[top_mask], depth
            if not done.all():
                next_pending.append(
                    (batch[~done], candidates[may_qualify[~done].any(axis=0)])
                )
        if not (pending := next_pending):
            return


def _exact_scores(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    if (np.abs(vectors.astype(float)) @ np.abs(query.astype(float))).max() < 2.0**62:
        return vectors @ query
    unclamped_scores = vectors.astype(object) @ query.astype(object)
    return np.clip(unclamped_scores, LEAST_SCORE, GREATEST_SCORE).astype(np.int64)


def _search_shard(group: pa.Table, k: int, exclude_self: bool) -> pa.Table:
    is_query = group["is_query"].to_numpy()
    if is_query.all() or not is_query.any():
        return MATCH_SCHEMA.empty_table()
    all_ids = group["id"].to_numpy()
    matrix = as_matrix(group["vector"], np.int64)
    query_ids = all_ids[is_query]
    queries = matrix[is_query]
    vector_ids = all_ids[~is_query]
    vectors = matrix[~is_query]
    # Over-fetch to allow for self-matches and duplicate ids, which are removed below.
    fetch_limit = k + exclude_self + len(vector_ids) - len(np.unique(vector_ids))
    results = []
    for row, top_indices, _ in search_top_k(queries, vectors, fetch_limit):
        scores = _exact_scores(queries[row], vectors[top_indices])
        order = np.lexsort((vector_ids[top_indices], ~scores))[:fetch_limit]
        if exclude_self:
            order = order[vector_ids[top_indices[order]] != query_ids[row]]
        results.append(
            [
                np.full(len(order), query_ids[row]),
                vector_ids[top_indices[order]],
                scores[order],
            ]
        )
    matches = pa.table(list(np.concatenate(results, axis=1)), schema=MATCH_SCHEMA)
    deduplicated = matches.group_by(
        ["query_id", "vec_id"], use_threads=False
    ).aggregate([("score", "max")])
    return deduplicated.rename_columns({"score_max": "score"})
