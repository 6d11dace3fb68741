"""Regional sales rollups and daily sales trends."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    grouping,
    lag,
    map_from_entries,
    struct,
    when,
)

from tillworks.functions.times import explode_date_range
from tillworks.functions.totals import money_total, zero_if_null
from tillworks.operators.lookup import Lookup
from tillworks.plans.current_state import net_amount, get_sold_orders

UNKNOWN = "UNKNOWN"


def regional_sales(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up sold orders per currency by store format within region, by region, and in total."""
    # Pre-aggregate by store to keep the join small, however many orders a store has.
    per_store = (
        get_sold_orders(orders)
        .groupBy("store_id", "currency")
        .agg(count("*").alias("orders"), money_total(net_amount()).alias("net"))
    )
    enriched = Lookup(stores, ["store_id"]).join(per_store, "left")
    level = (
        when(grouping("region") == 1, "total")
        .when(grouping("store_format") == 1, "region")
        .otherwise("format")
    )
    group_cols = ["currency", "region", "store_format"]
    return (
        enriched.fillna(UNKNOWN, ["region", "store_format"])
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            count("*").alias("store_count"),
            F.sum("orders").alias("order_count"),
            money_total("net").alias("net_sales"),
        )
        .select("level", *group_cols, "store_count", "order_count", "net_sales")
    )


def sales_trend(daily_sales: DataFrame, start: date, end: date) -> DataFrame:
    """Return gap-filled daily sales per store, with a 7-day rolling sum and a 7-day lag."""
    series_keys = ["store_id", "currency"]
    lookback_start = start - timedelta(days=7)
    in_range = col("order_date").between(lookback_start, end)
    # Each collected list has at most one entry per day in the range.
    daily_entries = collect_list(when(in_range, struct("order_date", "net_sales")))
    net_sales = zero_if_null(col("by_day")[col("order_date")]).alias("net_sales")
    gap_filled = (
        daily_sales.groupBy(*series_keys)
        .agg(map_from_entries(daily_entries).alias("by_day"))
        .withColumn("order_date", explode_date_range(lookback_start, end))
        .select(*series_keys, "order_date", net_sales)
    )
    window = Window.partitionBy(*series_keys).orderBy("order_date")
    return gap_filled.withColumns(
        {
            "net_sales_7d": F.sum("net_sales").over(window.rowsBetween(-6, 0)),
            "net_sales_week_before": lag("net_sales", 7).over(window),
        }
    ).filter(col("order_date") >= start)
