"""Helpers for creating, unioning and rebalancing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.runtime import get_shuffle_partitions

# With fewer shuffle partitions, dates hash to the same one and some writers get twice the rows.
MIN_WRITE_BUCKETS = 256


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance `df` for writing: large partitions span many tasks, small ones get one file."""
    if not partition_by:
        return df.hint("rebalance")
    num_partitions = max(MIN_WRITE_BUCKETS, get_shuffle_partitions(df.sparkSession))
    return df.hint("rebalance", num_partitions, *partition_by)


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as settings or counts, as a local relation in the plan.

    Using Arrow gives the optimizer size statistics and avoids a Python worker on read.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
