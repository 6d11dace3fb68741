"""Table maintenance: small-file compaction, rollback and version expiration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    isnull,
    pmod,
    regexp_extract,
    regexp_replace,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from tillworks.files import Folder
from tillworks.functions.times import timestamp_literal
from tillworks.operators.frames import literal_frame, union_by_name
from tillworks.operators.parity import compute_fingerprint
from tillworks.reports.files import SMALL_FILE_BYTES, TARGET_FILE_BYTES, compaction_plan
from tillworks.sinks.keys import KEYS_FOLDER
from tillworks.sinks.table import (
    Partition,
    TableVersion,
    VersionedTable,
    partition_values_column,
    retried,
)

# Schema of Spark's `binaryFile` source.
LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class CompactionError(RuntimeError):
    """The compacted rows do not match the original rows, so the new files were not committed."""


def list_data_files(table: VersionedTable, version: TableVersion) -> DataFrame:
    """List a version's files with their partition columns and `size_bytes`. Reads only metadata."""
    partition_fields = (version.schema[name] for name in version.partition_by)
    schema = StructType([*StructType.fromDDL(LISTING_SCHEMA), *partition_fields])
    paths = [table.data.child(path) for path in version.paths]
    if paths:
        files_df = table.spark.read.load(
            paths, "binaryFile", schema, basePath=table.data.path
        )
    else:
        files_df = literal_frame(table.spark, [], schema)
    return files_df.select(
        *version.partition_by, col("length").alias("size_bytes"), version.file_of_row()
    )


@retried
def compact(
    table: VersionedTable,
    most_small_files: int = 1,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> TableVersion:
    """Compact small files to about `target_bytes` in partitions that have too many of them.

    Large files and other partitions are not rewritten, so the cost depends only on the size of
    the small files. The compacted data is verified against the original before it is committed.
    """
    base = table.version()
    small_files_df = list_data_files(table, base).filter(
        col("size_bytes") < small_bytes
    )
    small_files_df = small_files_df.withColumn(
        "_partition", partition_values_column(base.partition_by)
    )
    plan_df = compaction_plan(
        small_files_df, ["_partition"], most_small_files, small_bytes, target_bytes
    )
    targets = (
        plan_df.filter("needs_compaction")
        .select("_partition", "target_files")
        .collect()
    )
    file_counts = {tuple(partition): count for partition, count in targets}
    if not file_counts:
        return base

    task_ranges_df = _assign_task_ranges(table.spark, file_counts)
    to_compact, unchanged = table.split_at(
        base, small_files_df.join(task_ranges_df, "_partition", "left_semi")
    )
    old_df = table.read(to_compact)
    repartitioned_df = _one_task_per_file(
        old_df, base, task_ranges_df, sum(file_counts.values())
    )
    staged_paths = table.stage(repartitioned_df, base.partition_by)
    new_df = table.read(replace(base, paths=staged_paths))
    old_fingerprint, new_fingerprint = union_by_name(
        [compute_fingerprint(old_df), compute_fingerprint(new_df)]
    ).collect()
    if old_fingerprint != new_fingerprint:
        raise CompactionError(
            f"{table.path}: {old_fingerprint} became {new_fingerprint}"
        )
    return table.commit(unchanged.adding(staged_paths), "compact")


def _assign_task_ranges(
    spark: SparkSession, file_counts: Mapping[Partition, int]
) -> DataFrame:
    """Return one row per partition with the range of task IDs that write its files."""
    offsets = accumulate(file_counts.values(), initial=0)
    task_ranges = [
        (list(partition), n, next(offsets)) for partition, n in file_counts.items()
    ]
    schema = "_partition array<string>, _files int, _first_task int"
    return broadcast(literal_frame(spark, task_ranges, schema))


def _one_task_per_file(
    df: DataFrame, version: TableVersion, task_ranges_df: DataFrame, num_tasks: int
) -> DataFrame:
    """Repartition each table partition's rows evenly, with one task per output file."""
    # Salt with the input partition ID to avoid skew: a quarantine may be mostly identical rows.
    row_hash = F.hash(spark_partition_id(), *df.columns)
    return (
        df.withColumn("_partition", partition_values_column(version.partition_by))
        .join(task_ranges_df, "_partition")
        .withColumn("_task", col("_first_task") + pmod(row_hash, col("_files")))
        .repartitionById(num_tasks, "_task")
        .select(*df.columns)
    )


def roll_back(table: VersionedTable, number: int) -> TableVersion:
    """Restore an earlier version. The rollback is metadata-only and reversible."""
    base = table.version()
    restored = replace(
        table.version(number), number=base.number, oldest_kept=base.oldest_kept
    )
    return table.commit(restored, "rollback")


def expire_versions(table: VersionedTable, keep_last: int) -> list[TableVersion]:
    """Expire all but the last `keep_last` data snapshots, and return the expired versions.

    Versions that change no files, including expirations, do not count as separate snapshots, so
    this operation is idempotent. No files are deleted; see `unused_files`.
    """
    if keep_last < 1:
        raise ValueError("at least the current version must be kept")
    history = table.history()
    snapshots = [
        next(versions) for _, versions in groupby(history, lambda v: set(v.paths))
    ]
    oldest_kept = snapshots[-keep_last:][0].number
    expired = [version for version in history if version.number < oldest_kept]
    if expired:
        table.commit(replace(history[-1], oldest_kept=oldest_kept), "expire")
    return expired


def list_stored_files(
    table: VersionedTable, versions: Sequence[TableVersion]
) -> DataFrame:
    """List data and key files with their `path`, `size_bytes`, `written_at` and `last_version`,
    the last of `versions` that references the file. File contents are not read.
    """
    last_refs = {f"/_data/{path}": v.number for v in versions for path in v.paths}
    last_refs |= {
        f"/{KEYS_FOLDER}/{write_dir}": v.number
        for v in versions
        for write_dir in v.writes
    }
    refs_df = literal_frame(
        table.spark, list(last_refs.items()), "holder string, version int"
    )
    root = Folder(table.spark, table.path)
    folders = [root.child(name) for name in ("_data", KEYS_FOLDER) if root.exists(name)]
    reader = table.spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    files_df = reader.load(folders, "binaryFile", LISTING_SCHEMA)
    rel_path = regexp_extract("path", rf".*(/(?:_data|{KEYS_FOLDER})/.*)", 1)
    suffix_pattern = when(rel_path.startswith("/_data/"), "/[^/]*$").otherwise(
        "(/[^/]*){2}$"
    )
    candidate_paths = array(rel_path, regexp_replace(rel_path, suffix_pattern, ""))
    candidates_df = files_df.withColumn("holder", explode(candidate_paths))
    return (
        candidates_df.join(refs_df, "holder", "left")
        .groupBy("path", "length", "modificationTime")
        .agg(F.max("version"))
        .toDF("path", "size_bytes", "written_at", "last_version")
    )


def unused_files(table: VersionedTable, written_before: datetime) -> DataFrame:
    """Return the `path` and `size_bytes` of orphan files left by expired versions or failed jobs.

    Uncommitted files also look orphaned, so `written_before` must predate any running job.
    """
    is_old = col("written_at") < timestamp_literal(written_before)
    files_df = list_stored_files(table, table.history())
    return files_df.filter(isnull("last_version") & is_old).select("path", "size_bytes")


def remove_owned_files(table: VersionedTable, unused_df: DataFrame) -> int:
    """Delete the files in `unused_df` that were written by this `table` instance.

    Returns the number of bytes freed. Files from other runs are left to storage-level cleanup.
    """
    bytes_freed = 0
    for path, size in unused_df.select("path", "size_bytes").toLocalIterator():
        if table.data.owns(rel_path := path.rpartition("/_data/")[2]):
            table.data.remove(rel_path)
            bytes_freed += size
    return bytes_freed
