"""Bronze reports on completeness, manifest reconciliation and file sizes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    every,
    isnull,
    lit,
    trunc,
    when,
)

from tillworks.contracts import Contract, Datasets
from tillworks.functions.rules import is_valid
from tillworks.functions.times import timestamp_at_offset, date_range, utc_date
from tillworks.functions.totals import total
from tillworks.operators.frames import literal_frame, union_by_name
from tillworks.plans.current_state import dataset_name
from tillworks.sources.bronze import READY_MARKER_SCHEMA, BronzeFolders

# Data files should be between 256 and 512 MiB.
SMALL_FILE_BYTES = 256 * 1024**2
TARGET_FILE_BYTES = 512 * 1024**2

# Each daily batch must be published by 03:00 UTC the next day.
PUBLICATION_DEADLINE = timedelta(days=1, hours=3)

# Availability SLO: the fraction of days per month that must meet the publication deadline.
AVAILABILITY_OBJECTIVE = 0.999

BATCH_KEYS = ["dataset", "batch_date"]


def compaction_plan(
    files: DataFrame,
    partition_cols: Sequence[str],
    max_small_files: int,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Return each partition's target file count and whether it needs compaction.

    A null or negative `size_bytes` is treated as unknown and excluded from both the small file
    count and the total size.
    """
    size = when(col("size_bytes") >= 0, col("size_bytes"))
    partition_stats = files.groupBy(*partition_cols).agg(
        count("*").alias("file_count"),
        count_if(size.isNull()).alias("unknown_size_files"),
        total(size).alias("total_bytes"),
        count_if(size < small_bytes).alias("small_files"),
    )
    target_files = call_function("div", col("total_bytes") - 1, lit(target_bytes)) + 1
    needs_compaction = (col("small_files") > max_small_files) & (
        target_files < col("file_count")
    )
    return partition_stats.withColumns(
        {"target_files": target_files, "needs_compaction": needs_compaction}
    )


def _landed_rows(bronze: Datasets) -> DataFrame:
    return union_by_name(
        df.select(dataset_name(contract), "batch_date", "file_id")
        for contract, df in bronze.items()
    )


def _expected_batches(
    bronze: Datasets, markers: DataFrame, start: date, end: date
) -> DataFrame:
    """Return one row per dataset and date in the range, with its `ready_at` if available."""
    calendar = literal_frame(
        markers.sparkSession,
        [
            (contract.dataset, day)
            for contract in bronze
            for day in date_range(start, end)
        ],
        "dataset string, batch_date date",
    )
    return calendar.join(markers, "batch_date", "left")


def _missed_deadline() -> Column:
    return col("ready_at") > timestamp_at_offset("batch_date", PUBLICATION_DEADLINE)


def check_manifest(bronze: Datasets, manifest: DataFrame) -> DataFrame:
    """Reconcile each batch with its manifest per file, so errors cannot cancel out in totals."""
    file_keys = [*BATCH_KEYS, "file_id"]
    landed = (
        _landed_rows(bronze).groupBy(*file_keys).agg(count("*").alias("landed_rows"))
    )
    files = manifest.withColumn("listed", lit(True)).join(landed, file_keys, "full")
    is_missing = isnull("landed_rows")
    is_unlisted = isnull("listed")
    counts_match = coalesce(col("declared_rows") == col("landed_rows"), lit(False))
    return files.groupBy(*BATCH_KEYS).agg(
        count("listed").alias("listed_files"),
        total("declared_rows").alias("declared_rows"),
        total("landed_rows").alias("landed_rows"),
        count_if(is_missing).alias("missing_files"),
        count_if(is_unlisted).alias("unlisted_files"),
        count_if(~(is_missing | is_unlisted | counts_match)).alias("miscounted_files"),
        every(counts_match).alias("matches"),
    )


def find_missing_batches(
    bronze: Datasets, markers: DataFrame, manifest: DataFrame, start: date, end: date
) -> DataFrame:
    """Return batches from `start` through `end` that lack data, a ready marker, or both."""
    in_range = col("batch_date").between(start, end)
    landed_rows = _landed_rows(bronze).filter(in_range)
    landed = landed_rows.groupBy(*BATCH_KEYS).agg(count("*").alias("landed_rows"))
    listed = (
        manifest.filter(in_range)
        .groupBy(*BATCH_KEYS)
        .agg(count("*").alias("listed_files"))
    )
    problem = concat_ws(
        "_",
        when(isnull("landed_rows"), "NO_DATA"),
        when(isnull("ready_at"), "NO_MARKER"),
    )
    return (
        _expected_batches(bronze, markers, start, end)
        .join(landed, BATCH_KEYS, "left")
        .join(listed, BATCH_KEYS, "left")
        .select(*BATCH_KEYS, problem.alias("problem"), "landed_rows", "listed_files")
        .filter(col("problem") != "")
        .fillna(0)
    )


def availability(
    bronze: Datasets, markers: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute monthly publication availability per dataset from `start` through `end`.

    A day is `missing` if it has no ready marker or no valid rows. Otherwise, it is `late` if its
    marker arrived after the deadline.
    """
    valid_rows = union_by_name(
        df.filter(col("batch_date").between(start, end) & is_valid(contract)).select(
            dataset_name(contract), "batch_date", lit(True).alias("has_rows")
        )
        for contract, df in bronze.items()
    )
    batches = _expected_batches(bronze, markers, start, end).join(
        valid_rows.distinct(), BATCH_KEYS, "left"
    )
    is_missing = isnull("has_rows") | isnull("ready_at")
    on_time_rate = count_if(~is_missing & ~_missed_deadline()) / count("*")
    return batches.groupBy("dataset", trunc("batch_date", "month").alias("month")).agg(
        count("*").alias("scheduled_days"),
        count_if(is_missing).alias("missing_days"),
        count_if(~is_missing & _missed_deadline()).alias("late_days"),
        on_time_rate.alias("availability"),
        (on_time_rate >= AVAILABILITY_OBJECTIVE).alias("objective_met"),
    )


def ready_batches(bronze: BronzeFolders, contracts: Sequence[Contract]) -> DataFrame:
    """Summarize batches marked ready and flag those that missed the publication deadline.

    The contracts must declare `file_id`. Partitions without a ready marker are not read.
    """
    ready_times = bronze.ready_times()
    rows = union_by_name(
        bronze.batches(contract, list(ready_times)).select(
            dataset_name(contract),
            "batch_date",
            "file_id",
            utc_date(contract.event_time).alias("day"),
        )
        for contract in contracts
    )
    batches = rows.groupBy(*BATCH_KEYS).agg(
        count("*").alias("row_count"),
        count_distinct("file_id").alias("file_count"),
        count_if(col("day") < col("batch_date")).alias("earlier_day_rows"),
    )
    markers = literal_frame(
        bronze.spark, list(ready_times.items()), READY_MARKER_SCHEMA
    )
    return batches.join(markers, "batch_date").select(
        *batches.columns, "ready_at", _missed_deadline().alias("missed_deadline")
    )
