"""Capacity reports: stream shard throughput and hot keys that cause data skew."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    octet_length,
    struct,
    unix_seconds,
    when,
)

from tillworks.contracts import Contract, Datasets
from tillworks.functions.times import DAY, utc_date
from tillworks.functions.totals import total
from tillworks.operators.frames import union_by_name
from tillworks.plans.current_state import dataset_name

# Fields used as shuffle keys by loads and marts.
SHUFFLE_KEYS = ("event_id", "order_id", "customer_id", "store_id", "sku", "location_id")

# Per-second write capacity of a single stream shard.
SHARD_BYTES = 1024**2
SHARD_RECORDS = 1000

# Sketch counters per top-k value. Keeps the error below a tenth of the target share.
COUNTERS_PER_VALUE = 15


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records. Duplicates match on every column, so payloads need not be shuffled."""
    return records.select(
        "record_id",
        "shard",
        "shard_key",
        utc_date("arrived_at").alias("arrival_date"),
        unix_seconds("arrived_at").alias("second"),
        octet_length("payload").alias("bytes"),
    ).distinct()


def shard_load(records: DataFrame) -> DataFrame:
    """Compute each shard's daily volume, per-second peak, hottest key and share of records."""
    group_cols = ["shard", "arrival_date"]
    counts = (
        _deduplicate_records(records)
        .groupingSets(
            [[*group_cols, "second"], [*group_cols, "shard_key"]],
            *group_cols,
            "second",
            "shard_key",
        )
        .agg(count("*").alias("count"), F.sum("bytes").alias("bytes"))
    )
    is_per_second = isnotnull("second")
    top_key = F.min(when(~is_per_second, struct(-col("count"), "shard_key", "count")))
    shard_stats = counts.groupBy(*group_cols).agg(
        total("count", is_per_second).alias("records"),
        total("bytes", is_per_second).alias("payload_bytes"),
        F.max(when(is_per_second, col("count"))).alias("peak_second_records"),
        F.max(when(is_per_second, col("bytes"))).alias("peak_second_bytes"),
        top_key["shard_key"].alias("top_key"),
        top_key["count"].alias("top_key_records"),
    )
    day_window = Window.partitionBy("arrival_date")
    return shard_stats.withColumn(
        "day_share", col("records") / F.sum("records").over(day_window)
    )


def shards_needed(records: DataFrame, headroom: float = 0.25) -> DataFrame:
    """Compute the shard count needed for each day's peak per-second throughput, plus `headroom`.

    A key's records all go to one shard, so `key_exceeds_shard` means that adding shards won't help.
    """
    key_throughput = (
        _deduplicate_records(records)
        .groupBy("arrival_date", "second", "shard_key")
        .agg(count("*").alias("records"), F.sum("bytes").alias("bytes"))
    )
    required_shards = greatest(
        col("bytes") / SHARD_BYTES, col("records") / SHARD_RECORDS
    )
    total_throughput = key_throughput.groupBy("arrival_date", "second").agg(
        F.sum("records").alias("records"),
        F.sum("bytes").alias("bytes"),
        F.max(required_shards).alias("hottest_key_shards"),
    )
    return total_throughput.groupBy("arrival_date").agg(
        (F.sum("bytes") / DAY.total_seconds()).alias("mean_bytes_per_second"),
        F.max("bytes").alias("peak_second_bytes"),
        F.max("records").alias("peak_second_records"),
        ceil(F.max(required_shards) * (1 + headroom)).alias("shards_needed"),
        (F.max("hottest_key_shards") > 1).alias("key_exceeds_shard"),
    )


def frequent_values(
    bronze: Datasets, fields: Collection[str] = SHUFFLE_KEYS, min_share: float = 0.01
) -> DataFrame:
    """Find values in at least `min_share` of a field's non-null rows, with estimated counts.

    Each table is scanned once into fixed-size frequent-items sketches; no key is shuffled. The
    threshold is 75% of `min_share`, so that estimation error does not cause false negatives.
    """
    threshold = 0.75 * min_share
    # Upper bound on the number of values that can reach the threshold.
    top_k = int(2 / min_share)
    max_items_tracked = COUNTERS_PER_VALUE * top_k

    def build_sketch(name: str) -> Column:
        return struct(
            lit(name).alias("field_name"),
            count(name).alias("non_null_rows"),
            expr(
                f"approx_top_k(CAST({name} AS string), {top_k}, {max_items_tracked}) "
                f"FILTER (WHERE {name} IS NOT NULL)"
            ).alias("frequent"),
        )

    def get_key_columns(contract: Contract) -> list[str]:
        return [
            f.source_name
            for f in contract.fields
            if f.name in fields and not f.pii_action
        ]

    sketches = union_by_name(
        df.agg(
            dataset_name(contract),
            array(*map(build_sketch, get_key_columns(contract))).alias("fields"),
        )
        for contract, df in bronze.items()
        if get_key_columns(contract)
    )
    return (
        sketches.select("dataset", inline("fields"))
        .select("*", inline("frequent").alias("key_value", "estimated_rows"))
        .filter(col("estimated_rows") >= col("non_null_rows") * threshold)
        .select("dataset", "field_name", "key_value", "non_null_rows", "estimated_rows")
    )
