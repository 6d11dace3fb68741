"""Mart definitions: transformations, keys, partitioning, incremental filters and data tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from tillworks.contracts import Contract
from tillworks.contracts.shop import (
    RETURN_RECEIVED_STATUSES,
    INVENTORY_MOVEMENTS,
    ORDER_CHILDREN,
    ORDERS,
    SOLD_STATUSES,
)
from tillworks.functions.times import (
    as_utc,
    timestamp_literal,
    count_minute_boundaries,
    week_start,
)
from tillworks.functions.totals import money_total, zero_if_null
from tillworks.operators.data_tests import ModelTests
from tillworks.operators.frames import union_by_name
from tillworks.operators.lookup import Lookup
from tillworks.operators.skew import HotKeys, salted_join
from tillworks.plans.staging import Staging

# Lookback window in which an incremental refresh picks up late-arriving and corrected events.
LOOK_BACK = timedelta(days=3)

SHIPMENT_COLUMNS = ("carrier", "shipment_status", "promised_date", "delivered_at")
ORDER_VIEWS = ("stg_orders", "stg_payments", "stg_shipments", "stg_returns")


@dataclass(frozen=True)
class Mart:
    """A materialized model built from the staging views of its `sources`.

    An incremental refresh filters the views with `recent`, runs `compute`, and replaces the stored
    rows for the resulting keys. `layout_only` columns partition the table but are hidden on read.
    `control_total` is the measure that is summed as a quick check for changes to the mart.
    """

    name: str
    sources: tuple[Contract, ...]
    compute: Callable[[Staging], DataFrame]
    recent: Callable[[Staging, datetime], Staging]
    key: tuple[str, ...]
    partition_by: str
    not_null: tuple[str, ...]
    control_total: str
    layout_only: tuple[str, ...] = ()

    @property
    def is_daily(self) -> bool:
        """Whether the mart has a daily grain, so that days can be restated independently."""
        return self.partition_by in self.key

    @property
    def unit(self) -> str:
        """The key column, shared with the staging views, that scopes a partial recompute."""
        return self.key[0]

    @property
    def tests(self) -> ModelTests:
        """The mart's data tests."""
        return ModelTests(self.name, self.key, self.not_null)

    def can_be_built_from(self, contracts: Iterable[Contract]) -> bool:
        """Return whether `contracts` cover all source datasets, regardless of contract version."""
        return {source.dataset for source in self.sources} <= {
            c.dataset for c in contracts
        }


def sales_amounts() -> list[Column]:
    """Return aggregate expressions for gross sales, discounts and net sales."""
    gross = money_total("gross_amount")
    discount = money_total("discount_amount")
    return [
        gross.alias("gross_sales"),
        discount.alias("discount_amount"),
        (gross - discount).alias("net_sales"),
    ]


def daily_sales(staging: Staging, more_measures: Sequence[Column] = ()) -> DataFrame:
    """Aggregate sales by day, store and currency, summing events and counting distinct orders."""
    return (
        staging["stg_orders"]
        .filter(col("order_status").isin(*SOLD_STATUSES))
        .groupBy("order_date", "store_id", "currency")
        .agg(
            count_distinct("order_id").alias("order_count"),
            *sales_amounts(),
            *more_measures,
        )
    )


def inventory_position(staging: Staging) -> DataFrame:
    """Aggregate net stock change by day, location and SKU."""
    return (
        staging["stg_inventory_movements"]
        .groupBy("movement_date", "location_id", "sku")
        .agg(
            F.sum("quantity_delta").alias("net_quantity_change"),
            count("*").alias("movement_count"),
        )
    )


def aggregate_order_activity(
    payments: DataFrame,
    shipments: DataFrame,
    returns: DataFrame,
    shipment_sort_cols: Sequence[str],
) -> DataFrame:
    """Return each order's captured amount, refund due and latest shipment by `shipment_sort_cols`.

    The three inputs are unioned and aggregated together, so orders need only one join.
    """
    captured_payments = payments.filter(col("payment_status") == "CAPTURED")
    received_returns = returns.filter(
        col("return_status").isin(*RETURN_RECEIVED_STATUSES)
    )
    shipment = struct(*shipment_sort_cols, *SHIPMENT_COLUMNS).alias("shipment")
    events = union_by_name(
        [
            captured_payments.select("order_id", "amount"),
            received_returns.select("order_id", "refund_amount"),
            shipments.select("order_id", shipment),
        ]
    )
    return events.groupBy("order_id").agg(
        money_total("amount").alias("captured_amount"),
        money_total("refund_amount").alias("refund_amount"),
        *(F.max("shipment")[name].alias(name) for name in SHIPMENT_COLUMNS),
    )


def fulfillment_columns(placed_at_col: str) -> list[Column | str]:
    """Return the fulfillment columns for orders joined to `aggregate_order_activity`."""
    return [
        "order_id",
        "store_id",
        "order_status",
        "net_amount",
        zero_if_null("captured_amount").alias("captured_amount"),
        zero_if_null("refund_amount").alias("refund_amount"),
        *SHIPMENT_COLUMNS,
        count_minute_boundaries(placed_at_col, "delivered_at").alias(
            "fulfillment_minutes"
        ),
    ]


def order_fulfillment(staging: Staging, hot: HotKeys | None = None) -> DataFrame:
    """Enrich each order event with the order's payments, refunds and latest shipment.

    `hot` holds the skewed order IDs (those with very many order events), if already known.
    """
    orders, payments, shipments, returns = (staging[view] for view in ORDER_VIEWS)
    # Rows from the same load share processed_at, so the other columns break ties deterministically.
    sort_cols = (
        "processed_at",
        "shipment_created_at",
        "shipment_id",
        "shipment_event_id",
    )
    activity = aggregate_order_activity(payments, shipments, returns, sort_cols)
    return salted_join(orders, activity, ["order_id"], "left", hot).select(
        *fulfillment_columns("order_timestamp"),
        week_start("order_date").alias("order_week"),
    )


def find_changed_orders(
    staging: Staging, run_time: datetime, views: Sequence[str] = ORDER_VIEWS
) -> DataFrame:
    """Return the distinct order IDs processed within the lookback window in any of `views`."""
    is_recent = col("processed_at") >= timestamp_literal(run_time - LOOK_BACK)
    return union_by_name(
        staging[v].filter(is_recent).select("order_id") for v in views
    ).distinct()


def changed_order_histories(
    staging: Staging, run_time: datetime, views: Sequence[str] = ORDER_VIEWS
) -> Staging:
    """Filter each of `views` to the full history of the orders from `find_changed_orders`."""
    changed_orders = Lookup.computed(
        find_changed_orders(staging, run_time, views), ["order_id"]
    )
    return {view: changed_orders.join(staging[view], "left_semi") for view in views}


def _filter_recent_days(
    view: str, day: str, staging: Staging, run_time: datetime
) -> Staging:
    return {view: staging[view].filter(col(day) >= as_utc(run_time).date() - LOOK_BACK)}


DAILY_SALES = Mart(
    "fct_daily_sales",
    sources=(ORDERS,),
    compute=daily_sales,
    recent=partial(_filter_recent_days, "stg_orders", "order_date"),
    key=("order_date", "store_id", "currency"),
    partition_by="order_date",
    not_null=("net_sales",),
    control_total="net_sales",
)

INVENTORY_POSITION = Mart(
    "fct_inventory_position",
    sources=(INVENTORY_MOVEMENTS,),
    compute=inventory_position,
    recent=partial(_filter_recent_days, "stg_inventory_movements", "movement_date"),
    key=("movement_date", "location_id", "sku"),
    partition_by="movement_date",
    not_null=("net_quantity_change",),
    control_total="net_quantity_change",
)

# Most changed orders are recent, so a refresh avoids rewriting older weekly partitions.
ORDER_FULFILLMENT = Mart(
    "fct_order_fulfillment",
    sources=(ORDERS, *ORDER_CHILDREN),
    compute=order_fulfillment,
    recent=changed_order_histories,
    key=("order_id",),
    partition_by="order_week",
    not_null=("order_id",),
    control_total="captured_amount",
    layout_only=("order_week",),
)

MARTS = (DAILY_SALES, INVENTORY_POSITION, ORDER_FULFILLMENT)
