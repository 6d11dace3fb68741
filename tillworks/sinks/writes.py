"""Key-based write strategies. Each rewrites only the affected files or partitions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillworks.operators.frames import balanced, union_by_name
from tillworks.operators.lookup import Lookup
from tillworks.operators.upsert import (
    find_merge_matches,
    survivors,
    upsert,
    get_rows_to_upsert,
)
from tillworks.runtime import cached, get_int_setting
from tillworks.sinks.keys import KeyIndex
from tillworks.sinks.table import (
    FILE_COLUMN,
    PreCommitCheck,
    Properties,
    TableVersion,
    VersionedTable,
    get_distinct_partitions,
    retried,
)

# Session setting for the minimum size at which an affected file is rewritten without a shuffle.
DIRECT_REWRITE_BYTES_SETTING = "spark.tillworks.directRewriteBytes"
DEFAULT_DIRECT_REWRITE_BYTES = 1024**2


@retried
def merge(
    table: VersionedTable,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    properties: Properties | None = None,
    gate: PreCommitCheck | None = None,
) -> TableVersion:
    """Upsert `incoming`, replacing matched rows unless they are greater by `order`.

    `incoming` must have one row per key. The table is created if needed. Existing rows are matched
    through the key index, without shuffling the table. Only files with rows that may be replaced
    are read and rewritten, so one late correction rewrites one file regardless of partition size.
    """
    base = table.create_if_absent(incoming.schema).noting(properties)
    if not base.paths:
        return table.write(base, incoming, "merge", gate)
    base.require_columns_of(incoming)
    key_index = KeyIndex(table, keys, order[0])
    with cached(incoming), key_index.entries(base) as index_df:
        aligned_df = key_index.aligned(incoming)
        file_columns = {FILE_COLUMN: col(FILE_COLUMN)}
        with cached(
            find_merge_matches(index_df, aligned_df, keys, order[:1], file_columns)
        ) as matches_df:
            affected, untouched = table.split_at(
                base, matches_df.filter("incoming_wins")
            )
            upserts_df = get_rows_to_upsert(incoming, matches_df, keys)
            if not affected.paths:
                return table.write(untouched, upserts_df, "merge", gate)
            if len(order) > 1:
                merged_df = upsert(table.read(affected), upserts_df, keys, order)
                return table.write(untouched, merged_df, "merge", gate)
            replaced_keys = Lookup(
                matches_df.filter("incoming_wins").drop(FILE_COLUMN), keys
            )
            filter_retained = partial(
                survivors, contested=replaced_keys.side, keys=keys
            )
            merged_df = _prepare_rewrite(
                table, affected, filter_retained, replaced_keys.is_small, upserts_df
            )
            return table.write(untouched, merged_df, "merge", gate, True)


def _prepare_rewrite(
    table: VersionedTable,
    affected: TableVersion,
    filter_retained: Callable[[DataFrame], DataFrame],
    is_shuffle_free: bool,
    new_df: DataFrame,
) -> DataFrame:
    """Union the retained rows of the `affected` files with `new_df`, partitioned for writing.

    Existing files are already partitioned, so the task that reads one also rewrites it, provided
    `filter_retained` needs no shuffle. Small files are compacted by rebalancing with the new rows.
    """
    existing_df = table.read(affected)
    if not (affected.paths and is_shuffle_free):
        return balanced(
            union_by_name([filter_retained(existing_df), new_df]), affected.partition_by
        )
    min_bytes = get_int_setting(
        table.spark, DIRECT_REWRITE_BYTES_SETTING, DEFAULT_DIRECT_REWRITE_BYTES
    )
    is_small_file = col("_metadata.file_size") < min_bytes
    rebalanced_df = balanced(
        union_by_name([filter_retained(existing_df.filter(is_small_file)), new_df]),
        affected.partition_by,
    )
    return union_by_name(
        [filter_retained(existing_df.filter(~is_small_file)), rebalanced_df]
    )


@retried
def delete_insert(
    table: VersionedTable,
    rows: DataFrame,
    keys: Sequence[str],
    deleted: DataFrame | None = None,
) -> TableVersion:
    """Replace all existing rows for each key in `rows`, leaving other keys unchanged.

    To also delete keys that have no new rows, pass every key to delete or replace as `deleted`.
    New columns are appended to the table's schema and are null in the retained rows.
    """
    base = table.current()
    if base is None:
        return table.write(table.blank(rows.schema), rows, "replace")
    new_fields = [
        field
        for field in rows.schema.toNullable()
        if field.name not in base.schema.names
    ]
    base = replace(base, schema=StructType([*base.schema, *new_fields]))
    deleted = rows if deleted is None else deleted
    with cached(rows):
        if set(base.partition_by) <= set(keys):
            partitions = get_distinct_partitions(deleted, base.partition_by)
            untouched = base.without(partitions)
            retained_df = table.read(base.only(partitions)).join(
                deleted, list(keys), "left_anti"
            )
            return table.write(
                untouched, union_by_name([retained_df, rows]), "delete_insert"
            )
        delete_keys = Lookup.computed(deleted.select(*keys).distinct(), keys)
        matches_df = delete_keys.join(table.read_with_files(base), "left_semi")
        affected, untouched = table.split_at(base, matches_df)
        filter_retained = partial(delete_keys.join, how="left_anti")
        output_df = _prepare_rewrite(
            table, affected, filter_retained, delete_keys.is_small, rows
        )
        return table.write(untouched, output_df, "delete_insert", None, True)


def fold_in(
    table: VersionedTable,
    changes_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    properties: Properties | None = None,
) -> TableVersion:
    """Update small aggregates by applying `combine` to `changes_df` and the partitions it affects.

    `changes_df` is read twice. For large partitions, append the changes and `fold` periodically.
    """
    base = table.version()
    partitions = (
        get_distinct_partitions(changes_df, base.partition_by) if base.paths else set()
    )
    combined_df = combine(
        union_by_name([table.read(base.only(partitions)), changes_df])
    )
    return table.write(
        base.without(partitions).noting(properties), combined_df, "fold_in"
    )


@retried
def fold(
    table: VersionedTable, combine: Callable[[DataFrame], DataFrame]
) -> TableVersion:
    """Compact partitions that span multiple writes by re-aggregating them with `combine`."""
    base = table.version()
    fragmented = {
        partition
        for partition, count in Counter(base.folders.values()).items()
        if count > 1
    }
    if not fragmented:
        return base
    return table.write(
        base.without(fragmented), combine(table.read(base.only(fragmented))), "fold"
    )
