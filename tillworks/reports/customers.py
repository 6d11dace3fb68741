"""Customer identity resolution and distinct buyer counts, without using raw email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    nullif,
    when,
    xxhash64,
)

from tillworks.contracts.shop import SOLD_STATUSES
from tillworks.functions.privacy import hash_normalised
from tillworks.functions.times import week_start
from tillworks.operators.components import find_component_roots
from tillworks.operators.frames import union_by_name
from tillworks.operators.skew import salted_join
from tillworks.runtime import checkpoint_frame

# A sketch has at most 2^14 registers, about 8 KB, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def identity_clusters(orders: DataFrame) -> DataFrame:
    """Cluster customer IDs into connected components linked by shared email hashes."""
    blank_hash = hash_normalised(lit(""))
    email = nullif(col("customer_email"), blank_hash).alias("email")
    accounts = checkpoint_frame(orders.select("customer_id", email).distinct())
    with_email = accounts.filter(isnotnull("email"))

    # Linking accounts to each email's minimum customer ID gives the same components as all pairs.
    owners = with_email.groupBy("email").agg(F.min("customer_id").alias("owner"))
    edges = salted_join(with_email, owners, ["email"], "inner")
    roots = find_component_roots(edges, "customer_id", "owner")

    # Each email has one owner, so summing owned emails gives a cluster's distinct email count.
    customer_attributes = union_by_name(
        [
            accounts.select("customer_id"),
            roots.withColumnRenamed("node", "customer_id"),
            owners.select(col("owner").alias("customer_id"), lit(1).alias("owned")),
        ]
    )
    members = customer_attributes.groupBy("customer_id").agg(
        coalesce(F.min("root"), "customer_id").alias("cluster_id"),
        count("owned").alias("emails"),
    )
    members = checkpoint_frame(members)
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), F.sum("emails").alias("cluster_emails")
    )
    return salted_join(members, clusters, ["cluster_id"], "inner").select(
        "customer_id", "cluster_id", "cluster_size", "cluster_emails"
    )


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Count sale events and build a HyperLogLog sketch of buyers per store and day."""
    # Hash IDs to integers because the sketch would ignore empty strings.
    buyer_sketch = hll_sketch_agg(xxhash64("customer_id"), SKETCH_PRECISION)
    return (
        orders.filter(col("order_status").isin(*SOLD_STATUSES))
        .groupBy("store_id", "event_date")
        .agg(count("*").alias("event_count"), buyer_sketch.alias("buyers"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct buyers per store-week, per store and overall."""
    level = (
        when(grouping("store_id") == 1, "all")
        .when(grouping("week_start") == 1, "store")
        .otherwise("store_week")
    )
    return (
        sketches.withColumn("week_start", week_start("event_date"))
        .rollup("store_id", "week_start")
        .agg(
            level.alias("level"),
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"),
        )
        .select("level", "store_id", "week_start", "event_count", "customers")
    )
