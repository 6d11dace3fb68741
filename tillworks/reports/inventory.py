"""Inventory reports on stock levels, best sellers, stock reconciliation and return rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lead,
    row_number,
    struct,
    when,
)

from tillworks.functions.times import week_start
from tillworks.functions.totals import zero_if_null, total
from tillworks.operators.frames import union_by_name
from tillworks.operators.ordered import OrderedGroups, RunningTotal
from tillworks.operators.skew import HotKeys
from tillworks.plans.current_state import (
    EVENT_ORDER,
    get_current_rows,
    get_received_returns,
)

STOCK_KEY = ["location_id", "sku"]


def units_sold(movements: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `units_sold` per group as the negated sum of its SALE quantity deltas."""
    sales = movements.filter(col("movement_type") == "SALE")
    return sales.groupBy(*group_cols).agg(
        (-F.sum("quantity_delta")).alias("units_sold")
    )


def running_balance(daily_position: DataFrame) -> DataFrame:
    """Compute opening and closing stock for each inventory mart row, starting from zero."""
    # The mart has one row per day, so window partitions stay small even for the busiest SKU.
    window = Window.partitionBy(*STOCK_KEY).orderBy("movement_date")
    change = col("net_quantity_change")
    closing = F.sum(change).over(window.rowsBetween(Window.unboundedPreceding, 0))
    return daily_position.select(
        *STOCK_KEY,
        "movement_date",
        (closing - change).alias("opening_quantity"),
        change,
        closing.alias("closing_quantity"),
        lead("movement_date").over(window).alias("next_movement_date"),
    )


def negative_stock_periods(
    movements: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return the periods in which a SKU's recorded stock at a location was negative.

    `hot` optionally supplies the skewed (location, SKU) keys.
    """
    is_negative = col("balance") < 0
    was_negative = col("balance") - col("quantity_delta") < 0
    changes = movements.select(*STOCK_KEY, *EVENT_ORDER, "quantity_delta")
    numbered = (
        OrderedGroups.of(changes, STOCK_KEY, EVENT_ORDER, hot)
        .scan(balance=RunningTotal(col("quantity_delta")))
        .scan(spell_no=RunningTotal((is_negative & ~was_negative).cast("int")))
    )
    return (
        numbered.rows.filter(is_negative | was_negative)
        .groupBy(*STOCK_KEY, "spell_no")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max(when(~is_negative, col("event_time"))).alias("ended_at"),
            F.min("balance").alias("lowest_balance"),
            count_if(is_negative).alias("movement_count"),
        )
    )


def best_sellers(movements: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` best-selling SKUs per location and week, with their share of units."""
    group_cols = ["location_id", "week_start"]
    weekly = movements.withColumn("week_start", week_start("event_date"))
    sku_sales = units_sold(weekly, *group_cols, "sku").filter("units_sold > 0")
    # Rank separately from the totals so Spark can apply the top-N limit early in each task.
    window = Window.partitionBy(*group_cols).orderBy(desc("units_sold"), "sku")
    ranked = sku_sales.withColumn("sales_rank", row_number().over(window))
    totals = sku_sales.groupBy(*group_cols).agg(F.sum("units_sold").alias("all_units"))
    share = (col("units_sold") / col("all_units")).alias("unit_share")
    top = ranked.filter(col("sales_rank") <= top_n)
    return top.join(totals, group_cols).select(
        *group_cols, "sales_rank", "sku", "units_sold", share
    )


def reconcile_stock_flows(returns: DataFrame, movements: DataFrame) -> DataFrame:
    """Reconcile returned with restocked units, and outbound with inbound transfers, per SKU."""
    aliases = {
        "RETURN": "restocked_units",
        "TRANSFER_OUT": "transfer_out_units",
        "TRANSFER_IN": "transfer_in_units",
    }
    type_col = col("movement_type")
    moved = movements.filter(type_col.isin(*aliases)).select(
        "sku", "movement_type", "quantity_delta"
    )
    returned = get_received_returns(returns).select("sku", "quantity")
    per_sku = (
        union_by_name([returned, moved])
        .groupBy("sku")
        .agg(
            total("quantity").alias("returned_units"),
            *(
                total("quantity_delta", type_col == code).alias(name)
                for code, name in aliases.items()
            ),
        )
    )
    restock_gap = col("returned_units") - col("restocked_units")
    transfer_gap = col("transfer_out_units") + col("transfer_in_units")
    return per_sku.withColumns(
        {
            "restock_gap": restock_gap,
            "transfer_gap": transfer_gap,
            "balanced": (restock_gap == 0) & (transfer_gap == 0),
        }
    )


def return_rates(returns: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute the unit return rate and most common return reason for each returned SKU."""
    per_reason = (
        get_current_rows(returns, ["return_id"])
        .filter(col("return_status") != "REJECTED")
        .groupBy("sku", "reason_code")
        .agg(count("*").alias("returns"), F.sum("quantity").alias("units"))
    )
    per_sku = per_reason.groupBy("sku").agg(
        F.sum("returns").alias("return_count"),
        F.sum("units").alias("returned_units"),
        F.min(struct(-col("returns"), "reason_code"))["reason_code"].alias(
            "top_reason"
        ),
        F.max("returns").alias("top_reason_returns"),
    )
    sold_quantity = col("units_sold")
    return per_sku.join(units_sold(movements, "sku"), "sku", "left").select(
        "sku",
        "return_count",
        "returned_units",
        zero_if_null(sold_quantity).alias("units_sold"),
        when(sold_quantity > 0, col("returned_units") / sold_quantity).alias(
            "return_rate"
        ),
        "top_reason",
        "top_reason_returns",
    )
