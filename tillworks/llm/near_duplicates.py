"""Near-duplicate detection with BagMinHash LSH banding and verification of multiset overlap.

Produces the same clusters as verifying every pair in each bucket, with far less work:

1. Texts with identical shingle multisets are deduplicated before the search.
2. Texts that share a bucket with the same anchor (its shortest text) are compared within tiles.
   This connects most groups of duplicates.
3. If a bucket still has several clusters, tiles outside the largest are paired with all others.
   Texts are fetched only if they pass a small sketch filter that has no false negatives.

Pairs exist only within a task, whose tiles have bounded weight. A task emits one edge per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    first,
    greatest,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.bag_minhash import PARITY_WORDS, MultisetBatch, band_keys
from tillworks.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    matrix_to_list_array,
    iter_text_slices,
)
from tillworks.llm.columns import stored, assign_tile, tile_pairs, to_valid_utf8
from tillworks.operators.components import find_component_roots
from tillworks.operators.lookup import Lookup
from tillworks.operators.skew import HotKeys
from tillworks.runtime import checkpoint_frame

SLICE_BYTES = 1 << 19

# Each text counts as at least this many shingles, which also bounds the number of pairs per tile.
MIN_LOAD = 512

EDGE_SCHEMA = "node long, root long"


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds texts whose word shingles have a weighted Jaccard similarity of at least `threshold`.

    Text is lower-cased and split on whitespace. A text shorter than a shingle is one shingle, so
    null, empty and blank texts are all duplicates of each other. Texts are never truncated.
    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands: by
    default one in 20,000 at 0.8, and one in five billion at 0.9. Pairs below the threshold are
    never linked directly.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    tile_shingles: int = 1 << 18
    id_column: str = "doc_id"
    text_column: str = "text"

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each id's cluster (`class_id`), `kept` flag and row count (`n_rows`).

        A cluster is a connected component; its smallest id is the cluster id and is kept. An id
        with several texts gets the smallest of their cluster ids. Rows with a null id are skipped,
        empty input gives empty output, and other columns are ignored.
        """
        texts = docs.filter(col(self.id_column).isNotNull()).select(
            col(self.id_column).cast("long").alias("node"),
            to_valid_utf8(self.text_column).alias("text"),
        )
        sketch_udf = _make_sketch_udf(self.shingle_words, self.bands, self.band_rows)
        sketches = texts.select("node", sketch_udf("text").alias("sketch"))
        sketches = checkpoint_frame(
            sketches.select(col("node").alias("id"), "sketch.*")
        )
        multisets = checkpoint_frame(
            sketches.groupBy("digest", "weight").agg(
                F.min("id").alias("node"),
                count("*").alias("copies"),
                first("buckets").alias("buckets"),
            )
        )
        clusters = multisets.join(self._roots(multisets, texts), "node", "left")
        clusters = clusters.select("digest", coalesce("root", "node").alias("class_id"))
        hot_digests = HotKeys.weigh(multisets, ["digest"], col("copies"))
        assignments = hot_digests.join(
            sketches.select("id", "digest"), clusters, "inner"
        )
        return assignments.groupBy(col("id").alias(self.id_column)).agg(
            F.min("class_id").alias("class_id"),
            every(col("class_id") == col("id")).alias("kept"),
            count("*").alias("n_rows"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping one row per cluster and all rows with a null id."""
        key = self.id_column
        duplicates = checkpoint_frame(
            self.classes(docs).filter(~col("kept") | (col("n_rows") > 1))
        )
        deduped = docs.join(
            Lookup(duplicates.select(key), [key]).side, key, "left_anti"
        )
        repeated = Lookup(duplicates.filter("kept").select(key), [key])
        if repeated.count:
            deduped = deduped.union(
                docs.join(repeated.side, key, "left_semi").dropDuplicates([key])
            )
        return deduped.select(*(f"`{name}`" for name in docs.columns))

    def _roots(self, multisets: DataFrame, texts: DataFrame) -> DataFrame:
        """Map each non-root `node` to `root`, the smallest node in its connected component."""
        entries = multisets.select("node", "weight", explode("buckets").alias("bucket"))
        buckets = entries.groupBy("bucket").agg(
            count("*").alias("size"),
            _load().alias("load"),
            F.min(struct("weight", "node")).alias("anchor"),
        )
        buckets = checkpoint_frame(buckets.filter("size > 1"))
        hot_buckets = HotKeys.weigh(buckets, ["bucket"], col("size"))
        members = checkpoint_frame(
            hot_buckets.join(entries, buckets.drop("size"), "inner")
        )

        candidate_nodes = Lookup.computed(members.select("node").distinct(), ["node"])
        candidates = texts.join(candidate_nodes.side, "node", "left_semi").distinct()
        parity = _make_parity_udf(self.shingle_words)("text")
        candidates = stored(candidates.withColumn("parity", parity), "near-duplicates")

        non_anchors = members.filter(col("node") != col("anchor.node"))
        edges = self._links_within(self._around_anchors(non_anchors), candidates)
        roots = find_component_roots(edges, "node", "root")
        clustered = non_anchors.join(roots, "node", "left")
        clustered = clustered.withColumn("root", coalesce("root", "node"))
        edges = self._links_within(
            self._across_classes(clustered, candidates, hot_buckets), candidates
        )
        return find_component_roots(edges.union(roots), "node", "root")

    def _around_anchors(self, non_anchors: DataFrame) -> DataFrame:
        """Group each text with its buckets' anchors, skipping anchors too short to match."""
        pairs = non_anchors.filter(
            col("anchor.weight") / col("weight") >= self.threshold
        )
        pairs = pairs.select(
            col("anchor.node").alias("anchor"), "node", "weight"
        ).distinct()
        anchors = pairs.groupBy("anchor").agg(
            self._tiles(_load()).alias("tiles"), count("node")
        )
        anchors = checkpoint_frame(anchors.toDF("anchor", "tiles", "size"))
        pairs = HotKeys.weigh(anchors, ["anchor"], col("size")).join(
            pairs, anchors, "inner"
        )
        group = xxhash64("anchor", "tiles", assign_tile("node", col("tiles"))).alias(
            "group"
        )
        grouped = pairs.select(
            group, explode(array("anchor", "node")).alias("node")
        ).distinct()
        return grouped.withColumn("root", col("node"))

    def _across_classes(
        self, clustered: DataFrame, candidates: DataFrame, hot: HotKeys
    ) -> DataFrame:
        """Build groups that cover every cross-cluster candidate pair within a bucket."""
        loads = clustered.groupBy("bucket", "root").agg(_load().alias("load"))
        tile_counts = loads.groupBy("bucket").agg(
            max_by("root", "load").alias("largest"),
            self._tiles(F.max("load")).alias("inner"),
            self._tiles(F.sum("load") - F.max("load")).alias("outer"),
        )
        entries = hot.join(
            clustered, checkpoint_frame(tile_counts.filter("outer > 0")), "inner"
        )
        entries = entries.join(candidates.select("node", "parity"), "node")

        inner = col("inner")
        outer = col("outer")
        in_largest = col("root") == col("largest")
        tile = when(in_largest, outer + assign_tile("node", inner)).otherwise(
            assign_tile("node", outer)
        )
        num_paired_tiles = when(in_largest, outer).otherwise(outer + inner)
        tiled = entries.select("*", tile_pairs(tile, num_paired_tiles))
        cells = tiled.groupBy("bucket", "low_tile", "high_tile").agg(
            sort_array(collect_list(struct("node", "root", "weight", "parity"))).alias(
                "cell"
            )
        )
        # Deduplicate, since several bands often produce the same group of texts.
        groups = cells.select(
            _make_candidate_filter(self.threshold)("cell").alias("hopefuls")
        ).distinct()
        return groups.select(xxhash64("hopefuls").alias("group"), inline("hopefuls"))

    def _links_within(self, groups: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return edges that connect the clusters of verified duplicates within each `group`."""
        merge = partial(
            _merge_clusters, shingle_words=self.shingle_words, threshold=self.threshold
        )
        with_texts = groups.join(candidates.select("node", "text"), "node")
        return with_texts.groupBy("group").applyInArrow(
            lambda table: merge(table), EDGE_SCHEMA
        )

    def _tiles(self, load: Column) -> Column:
        return ceil(load / self.tile_shingles).cast("int")


def _load() -> Column:
    return F.sum(greatest("weight", lit(MIN_LOAD)))


def _make_sketch_udf(shingle_words: int, bands: int, band_rows: int):
    @arrow_udf("digest binary, weight long, buckets array<long>")
    def compute_sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch, SLICE_BYTES):
                multisets = MultisetBatch.of_shingles(texts, shingle_words)
                keys = matrix_to_list_array(
                    band_keys(multisets.signatures(bands * band_rows), bands)
                )
                yield pa.StructArray.from_arrays(
                    [multisets.digests(), multisets.totals(), keys],
                    ["digest", "weight", "buckets"],
                )

    return compute_sketch


def _make_parity_udf(shingle_words: int):
    @arrow_udf("array<long>")
    def compute_parity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch, SLICE_BYTES):
                yield matrix_to_list_array(
                    MultisetBatch.of_shingles(texts, shingle_words).parities()
                )

    return compute_parity


def _rank_candidates(
    query: int,
    candidates: np.ndarray,
    weights: np.ndarray,
    parities: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return the `candidates` whose weight and parities allow a match with `query`, best first."""
    ratio = np.minimum(weights[candidates], weights[query]) / np.maximum(
        weights[candidates], weights[query]
    )
    candidates = candidates[ratio >= threshold]
    hamming = np.bitwise_count(
        (parities[candidates] ^ parities[query]).view(np.uint64)
    ).sum(axis=1)
    total_weight = weights[candidates] + weights[query]
    upper_bounds = (total_weight - hamming) / (total_weight + hamming)
    return candidates[
        np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds >= threshold)]
    ]


def _make_candidate_filter(threshold: float):
    @arrow_udf(f"array<struct<{EDGE_SCHEMA}>>")
    def filter_candidates(cells: pa.Array) -> pa.Array:
        *scalar_columns, parities = cells.flatten().flatten()
        nodes, roots, weights = (column.to_numpy() for column in scalar_columns)
        parities = parities.flatten().to_numpy().reshape(-1, PARITY_WORDS)
        offsets = lengths_to_offsets(cells.value_lengths().to_numpy())
        is_candidate = np.zeros(len(nodes), bool)
        for cell in starmap(np.arange, pairwise(offsets)):
            clusters, sizes = np.unique(roots[cell], return_counts=True)
            for i in cell[roots[cell] != clusters[sizes.argmax()]]:
                other_cluster_rows = cell[roots[cell] != roots[i]]
                candidates = _rank_candidates(
                    i, other_cluster_rows, weights, parities, threshold
                )
                is_candidate[candidates], is_candidate[i] = True, len(candidates) > 0
        filtered = pa.StructArray.from_arrays(
            [nodes[is_candidate], roots[is_candidate]], ["node", "root"]
        )
        return to_list_array(filtered, lengths_to_offsets(is_candidate)[offsets])

    return filter_candidates


def _merge_clusters(group: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    """Map each merged cluster to its new, smaller root. Same-cluster pairs skip verification."""
    multisets = MultisetBatch.of_shingles(group["text"].combine_chunks(), shingle_words)
    weights = multisets.totals()
    parities = multisets.parities()
    original_roots = group["root"].to_numpy()
    roots = original_roots.copy()
    for i in range(len(multisets)):
        other_cluster_rows = np.flatnonzero(roots[:i] != roots[i])
        candidates = _rank_candidates(
            i, other_cluster_rows, weights, parities, threshold
        )
        while len(candidates):
            if multisets.similarity(i, candidates[0]) >= threshold:
                min_root, max_root = sorted(roots[[i, candidates[0]]])
                roots[roots == max_root] = min_root
            candidates = candidates[1:][roots[candidates[1:]] != roots[i]]
    return pa.table({"node": original_roots, "root": roots}).filter(
        original_roots != roots
    )
