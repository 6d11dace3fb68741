"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A
lookup side that was just aggregated by the join key does not, so these joins salt hot keys instead.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    grouping_id,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from tillworks.operators.frames import literal_frame
from tillworks.runtime import get_int_setting, get_shuffle_partitions

# Session config key for the minimum row count at which a key is worth splitting.
HOT_KEY_ROWS_SETTING = "spark.tillworks.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Expected number of sampled rows for a key at the hot key threshold.
MIN_HOT_KEY_SAMPLES = 100

# Hot key splits are sized so that this many add up to an average task.
SPLITS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """Key values that would overload one task, each with a salt count (`_salts`) based on its size.

    `values` is None if there are no hot keys. They only affect partitioning, so results are the
    same whichever keys are chosen.
    """

    columns: tuple[str, ...]
    values: DataFrame | None = None

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], distinct: bool = False
    ) -> HotKeys:
        """Estimate the hot keys of `df` from a sample. With `distinct`, duplicates count once."""
        fraction = min(
            1.0, MIN_HOT_KEY_SAMPLES / get_hot_key_threshold(df.sparkSession)
        )
        sample_df = (df if distinct else df.select(*keys)).sample(
            fraction=fraction, seed=0
        )
        return cls.weigh(
            sample_df.distinct() if distinct else sample_df, keys, lit(1 / fraction)
        )

    @classmethod
    def weigh(cls, df: DataFrame, keys: Sequence[str], weight: Column) -> HotKeys:
        """Find the hot keys of `df`, counting each row as `weight` rows.

        A key is hot if it reaches both the configured threshold and half an average task's rows.
        There can be at most two such keys per task, which bounds what is collected and broadcast.
        """
        spark = df.sparkSession
        num_tasks = get_shuffle_partitions(spark)
        max_keys = 2 * num_tasks
        sizes_df = df.groupingSets([list(keys), []], *keys).agg(
            grouping_id().alias("_overall"), F.sum(weight).alias("_size")
        )
        top_rows = sizes_df.orderBy(desc("_overall"), desc("_size")).take(max_keys + 1)
        if not top_rows:
            return cls(tuple(keys))
        total_row, *key_rows = top_rows
        threshold = max(get_hot_key_threshold(spark), total_row["_size"] / max_keys)
        split_size = total_row["_size"] / (num_tasks * SPLITS_PER_TASK)
        hot_keys = [
            (*key, math.ceil(size / split_size))
            for *key, _, size in key_rows
            if size >= threshold
        ]
        schema = StructType([df.schema[name] for name in keys]).add("_salts", "integer")
        return cls(
            tuple(keys), literal_frame(spark, hot_keys, schema) if hot_keys else None
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with a hot key and all other rows."""
        hot_keys_df = broadcast(self.values)
        keys = list(self.columns)
        return df.join(hot_keys_df, keys, "left_semi"), df.join(
            hot_keys_df, keys, "left_anti"
        )

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join `df` to `lookup_df` (inner, left, semi or anti). Lookup keys must be unique.

        Hot key rows are salted by a hash of their content and input partition ID. This spreads
        even exact duplicates, and a retried task produces the same salts. Only the lookup rows of
        hot keys are replicated, once per salt, which adds a few rows per task.
        """
        keys = list(self.columns)
        if self.values is None:
            return df.join(lookup_df, keys, how)
        hot_keys_df = broadcast(self.values)
        num_salts = coalesce("_salts", lit(1))
        hashable_cols = (name for name, dtype in df.dtypes if "map<" not in dtype)
        row_hash = F.hash(spark_partition_id(), *hashable_cols)
        # Null join keys never match, so their rows can go to any partition.
        salt = when(reduce(operator.or_, map(isnull, keys)), row_hash)
        salt = salt.otherwise(pmod(row_hash, num_salts))
        salted_df = df.join(hot_keys_df, keys, "left").select(
            *df.columns, salt.alias("_salt")
        )
        replicated_df = lookup_df.join(hot_keys_df, keys, "left").select(
            *lookup_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
        )
        return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `df` to a lookup with unique keys, detecting the keys to salt unless `hot` is given."""
    return (hot or HotKeys.find(df, keys)).join(df, lookup_df, how)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot."""
    return get_int_setting(spark, HOT_KEY_ROWS_SETTING, DEFAULT_HOT_KEY_ROWS)
