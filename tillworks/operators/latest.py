"""Deduplication that keeps the latest row per key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    pmod,
    row_number,
    xxhash64,
)

from tillworks.operators.frames import literal_frame, union_by_name
from tillworks.operators.lookup import Lookup
from tillworks.operators.skew import get_hot_key_threshold
from tillworks.runtime import get_int_setting

# Session config key for the number of rows each task deduplicates and writes as one file.
ROWS_PER_FILE_SETTING = "spark.tillworks.rowsPerFile"
DEFAULT_ROWS_PER_FILE = 500_000


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ranked by `order` descending with nulls last.

    Spark plans this pattern with a partial `WindowGroupLimit`: each task keeps only its top row
    per key before the shuffle, so even a key with billions of duplicates shuffles one row per task.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    ranked_df = df.withColumn("_place", row_number().over(window))
    return ranked_df.filter("_place = 1").drop("_place")


def keep_latest_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    partition_by: Sequence[Column],
) -> DataFrame:
    """Deduplicate like `keep_latest`, leaving each task with one file of one output partition.

    Deduplicating and then rebalancing would shuffle full rows twice, so each key is deduplicated
    in the task that writes it. Keys that are hot or span several partitions are detected by
    shuffling hashes and deduplicated first; if they are too many to broadcast, all keys are.
    Hashes only affect row placement, so collisions are harmless. `df` is scanned several times.
    """
    spark = df.sparkSession
    hashed_df = df.withColumns(
        {"_key": xxhash64(*keys), "_home": F.hash(*partition_by)}
    )
    needs_prededup = (F.min("_home") != F.max("_home")) | (
        count("*") >= get_hot_key_threshold(spark)
    )
    key_flags_df = hashed_df.groupBy("_key").agg(needs_prededup.alias("_unusual"))
    prededup_keys = Lookup.computed(
        key_flags_df.filter("_unusual").select("_key"), ["_key"]
    )
    candidates_df = keep_latest(prededup_keys.sift(hashed_df), keys, order)
    if prededup_keys.is_small:
        candidates_df = union_by_name(
            [candidates_df, prededup_keys.join(hashed_df, "left_anti")]
        )

    rows_per_file = get_int_setting(spark, ROWS_PER_FILE_SETTING, DEFAULT_ROWS_PER_FILE)
    task_ranges, num_tasks = [], 0
    for partition_hash, row_count in sorted(
        hashed_df.groupBy("_home").count().collect()
    ):
        num_files = math.ceil(row_count / rows_per_file)
        task_ranges.append((partition_hash, num_tasks, num_files))
        num_tasks += num_files
    ranges_df = broadcast(
        literal_frame(spark, task_ranges, "_home int, _first int, _files int")
    )
    task_id = (col("_first") + pmod("_key", "_files")).cast("int").alias("_task")
    assigned_df = candidates_df.join(ranges_df, "_home").select(*df.columns, task_id)
    repartitioned_df = assigned_df.repartitionById(max(num_tasks, 1), "_task")
    return keep_latest(repartitioned_df, ["_task", *keys], order).drop("_task")
