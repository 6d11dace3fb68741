"""Replay stored Parquet data as a stream, for catch-up or reprocessing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.runtime import new_scratch_path, get_shuffle_partitions

# Limits a micro-batch to a few waves of tasks, so little work is repeated after a failure.
FILES_PER_TASK = 4

# Target rows per file (and task) when splitting input, up to one file per core per micro-batch.
ROWS_PER_TASK = 25_000


def replay_as_stream(
    spark: SparkSession, path: str, schema: StructType | str, min_batches: int = 3
) -> DataFrame:
    """Stream all rows under `path` in at least `min_batches` micro-batches, given enough rows.

    A folder with enough files is streamed in place. Otherwise the data is first copied into
    smaller files, because a file cannot be split across micro-batches.
    """
    df = spark.read.schema(schema).parquet(path)
    num_files = len(df.inputFiles())
    if num_files < min_batches:
        path = new_scratch_path(spark, "replay")
        rows_per_batch = max(1, math.ceil(df.count() / min_batches))
        num_tasks = min(
            math.ceil(rows_per_batch / ROWS_PER_TASK), get_shuffle_partitions(spark)
        )
        rows_per_file = math.ceil(rows_per_batch / num_tasks)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    files_per_batch = min(
        math.ceil(num_files / min_batches),
        (num_files - 1) // max(1, min_batches - 1),
        FILES_PER_TASK * get_shuffle_partitions(spark),
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max(1, files_per_batch)
    )
    return reader.parquet(path)
