"""Column expressions and DataFrame helpers shared by operators. None runs Python on executors."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    from_json,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tillworks.runtime import new_scratch_path


def to_valid_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, and null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Sum the elements of an array as `data_type`."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def constant(value: object, data_type: str) -> Column:
    """Build a constant column of `data_type` from nested lists and dictionaries."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame whose rows are embedded in the query plan."""
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        inline(constant(list(rows), f"array<struct<{schema}>>"))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` as Parquet in the shared scratch directory so readers can prune columns."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def assign_tile(key: Column | str, num_tiles: Column | int) -> Column:
    """Hash `key` uniformly into one of `num_tiles` tiles. Deterministic across task retries."""
    return pmod(xxhash64(key), lit(num_tiles)).cast("int")


def tile_pairs(tile: Column, num_tiles: Column | int) -> Column:
    """Emit a `(low_tile, high_tile)` row pairing `tile` with each tile in `[0, num_tiles)`."""

    def make_pair(other_tile: Column) -> Column:
        low = least(tile, other_tile)
        high = greatest(tile, other_tile)
        return struct(low.alias("low_tile"), high.alias("high_tile"))

    return inline(
        transform(sequence(lit(0), lit(num_tiles).cast("int") - 1), make_pair)
    )
