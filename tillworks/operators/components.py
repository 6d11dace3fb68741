"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a chain of n nodes converges in roughly log(n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillworks.operators.skew import HotKeys
from tillworks.runtime import checkpoint_frame


def find_component_roots(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component."""
    oriented_edges = edges.select(
        greatest(src_column, dst_column).alias("node"),
        least(src_column, dst_column).alias("lower"),
    )
    oriented_edges = checkpoint_frame(oriented_edges.filter("node != lower").distinct())
    while not _is_star_forest(oriented_edges):
        hot = HotKeys.find(_explode_endpoints(oriented_edges), ["node"])
        oriented_edges = checkpoint_frame(
            _small_star(_large_star(oriented_edges, hot), hot)
        )
    return oriented_edges.select("node", col("lower").alias("root"))


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(posexplode(array("lower", "node")).alias("is_upper", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = _explode_endpoints(edges).groupBy("node")
    degrees = degrees.agg(
        F.max("is_upper").alias("has_lower"), count("*").alias("degree")
    )
    return degrees.filter("has_lower = 1 AND degree > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("least"))


def _large_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.select(
        col("lower").alias("node"), col("node").alias("higher")
    )
    joined = hot.join(reversed_edges, _min_neighbours(edges), "left")
    return joined.select(
        col("higher").alias("node"), coalesce("least", "node").alias("lower")
    )


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = hot.join(edges, _min_neighbours(edges), "inner")
    child_node = when(col("lower") == col("least"), col("node")).otherwise(col("lower"))
    return joined.select(
        child_node.alias("node"), col("least").alias("lower")
    ).distinct()
