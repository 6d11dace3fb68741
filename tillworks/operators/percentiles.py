"""Exact percentiles for groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    log2,
    signum,
    when,
)

from tillworks.operators.lookup import Lookup
from tillworks.operators.ordered import OrderedGroups, RunningTotal
from tillworks.runtime import checkpoint_frame

# Histogram buckets per power of two. This limits 64-bit values to 16,000 buckets per group.
BUCKETS_PER_DOUBLING = 125


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a linearly interpolated percentile for each named fraction.

    A histogram locates the few buckets that contain the target ranks, and only their values are
    ranked. `df` is read twice. `keys` and the integer column `value_col` must not contain nulls.
    """
    bucket_keys = [*keys, "_bucket"]
    bucketed_df = df.select(*keys, value_col, _bucket(col(value_col)).alias("_bucket"))
    target_buckets = Lookup.computed(
        _find_target_buckets(bucketed_df, keys, list(fractions.values())), bucket_keys
    )
    value_counts_df = (
        target_buckets.join(bucketed_df, "inner", matches="count")
        .groupBy(*bucket_keys, "_below", "_size", value_col)
        .agg(count("*").alias("_copies"))
    )
    ranked = OrderedGroups.of(
        checkpoint_frame(value_counts_df), bucket_keys, [value_col]
    ).scan(_through=RunningTotal(col("_copies")))

    def get_value_at_rank(rank: Column) -> Column:
        end = col("_below") + col("_through")
        return F.max(
            when((end - col("_copies") <= rank) & (rank < end), col(value_col))
        )

    def interpolate_percentile(fraction: float) -> Column:
        position = _percentile_position(fraction)
        lower = get_value_at_rank(floor(position))
        upper = get_value_at_rank(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    aggs = (
        interpolate_percentile(fraction).alias(name)
        for name, fraction in fractions.items()
    )
    return ranked.rows.groupBy(*keys, "_size").agg(*aggs).drop("_size")


def _bucket(value: Column) -> Column:
    """Return a logarithmic bucket index that is monotonically non-decreasing in `value`."""
    magnitude = log2(F.abs(value.cast("double")) + 1) * BUCKETS_PER_DOUBLING
    return (signum(value) * magnitude).cast("int")


def _percentile_position(fraction: float) -> Column:
    return (col("_size") - 1) * float(fraction)


def _find_target_buckets(
    bucketed_df: DataFrame, keys: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Return the buckets containing a target rank, with the group size and preceding row count."""
    window = Window.partitionBy(*keys)
    histogram_df = bucketed_df.groupBy(*keys, "_bucket").count()
    cumulative_df = histogram_df.withColumns(
        {
            "_size": F.sum("count").over(window),
            "_below": F.sum("count").over(window.orderBy("_bucket")) - col("count"),
        }
    )
    first_rank = col("_below")
    last_rank = col("_below") + col("count") - 1
    contains_target_rank = exists(
        array(*map(_percentile_position, fractions)),
        lambda position: (first_rank <= ceil(position))
        & (floor(position) <= last_rank),
    )
    return cumulative_df.filter(contains_target_rank)
