"""Upsert logic: insert new keys and update a stored row only if the incoming row is not older."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tillworks.names import require_safe_columns


def _ordering_key(order: Sequence[str]) -> Column:
    """Build the expression that a merge compares to decide which row is newer.

    With one column, a null on either side prevents the update. With several, nulls sort lowest.
    """
    return struct(*order) if len(order) > 1 else col(order[0])


def find_merge_matches(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the matched keys with an `incoming_wins` flag and `extra_cols` from the stored row.

    Both sides must have one row per key. Only the columns needed for the comparison are read.
    """
    if not keys or not order:
        raise ValueError("a merge needs a key and a column that orders its rows")
    require_safe_columns(*keys, *order)
    extra_cols = extra_cols or {}
    target_df = stored.withColumns(
        {"_held": _ordering_key(order), **extra_cols}
    ).select(*keys, "_held", *extra_cols)
    source_df = incoming.select(*keys, _ordering_key(order).alias("_offered"))
    should_update = coalesce(col("_offered") >= col("_held"), lit(False))
    return target_df.join(source_df, list(keys)).select(
        *keys, should_update.alias("incoming_wins"), *extra_cols
    )


def get_rows_to_upsert(
    incoming: DataFrame, contested: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that insert a new key or update a stored row."""
    return incoming.join(contested.filter("NOT incoming_wins"), list(keys), "left_anti")


def survivors(
    stored: DataFrame, contested: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows that are not replaced by an incoming row."""
    return stored.join(contested.filter("incoming_wins"), list(keys), "left_anti")


def upsert(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the result of upserting `incoming` into `stored`."""
    matches_df = find_merge_matches(stored, incoming, keys, order)
    merged_df = survivors(stored, matches_df, keys).unionByName(
        get_rows_to_upsert(incoming, matches_df, keys)
    )
    return merged_df.select(*stored.columns)
