"""Business queries over silver: orders, finance, inventory and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.contracts.shop import (
    INVENTORY_MOVEMENTS,
    ORDER_CHILDREN,
    ORDERS,
    PAYMENTS,
    RETURNS,
    SHIPMENTS,
)
from tillworks.operators.frames import union_by_name
from tillworks.operators.standardize import quarantine_rows
from tillworks.plans import current_state
from tillworks.plans.marts import daily_sales, inventory_position
from tillworks.plans.staging import stage
from tillworks.queries.schedule import CHECK_TIME, FIRST_BATCH, LAST_BATCH
from tillworks.reports import customers, finance, inventory, orders, sales, shipping
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.extracts import ExtractSource


def current_state_by_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every order, payment, movement, shipment and return."""
    return current_state.get_current_states(ExtractSource(spark, data_dir).all_silver())


def daily_sales_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales, counting each order once based on its current state."""
    return current_state.current_daily_sales(
        ExtractSource(spark, data_dir).silver(ORDERS)
    )


def order_fulfillment_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fulfillment facts with exactly one row per order."""
    silver = ExtractSource(spark, data_dir).all_silver(
        [ORDERS, PAYMENTS, SHIPMENTS, RETURNS]
    )
    return current_state.current_fulfillment(*silver.values())


def order_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered timeline of order, payment, shipment and return events for each order."""
    extracts = ExtractSource(spark, data_dir)
    contracts = [ORDERS, *ORDER_CHILDREN]
    hot_keys = extracts.hot_keys(contracts, ["order_id"])
    return orders.order_timeline(extracts.all_silver(contracts), hot_keys)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history with validity intervals."""
    extracts = ExtractSource(spark, data_dir)
    return orders.status_history(
        extracts.silver(ORDERS), extracts.hot_keys([ORDERS], ["order_id"])
    )


def payment_order_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each payment event to its order's state to detect unexpected captures."""
    extracts = ExtractSource(spark, data_dir)
    hot_keys = extracts.hot_keys([PAYMENTS, ORDERS], ["order_id"])
    return orders.order_status_at_payment(
        extracts.silver(PAYMENTS), extracts.silver(ORDERS), hot_keys
    )


def stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid orders still undelivered after three days, with their shipment status."""
    silver = ExtractSource(spark, data_dir).all_silver([ORDERS, SHIPMENTS])
    return orders.undelivered_orders(silver[ORDERS], silver[SHIPMENTS], CHECK_TIME)


def orphan_child_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned payments, shipments and returns, flagging those whose order is quarantined."""
    extracts = ExtractSource(spark, data_dir)
    return orders.orphan_events(
        children=extracts.all_silver(ORDER_CHILDREN),
        orders=union_by_name([extracts.silver(ORDERS), extracts.stored_orders()]),
        rejected_orders=quarantine_rows(extracts.bronze(ORDERS), ORDERS),
        hot=extracts.hot_keys(ORDER_CHILDREN, ["order_id"]),
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sold order's value against its captured payments."""
    extracts = ExtractSource(spark, data_dir)
    return finance.reconcile_payments(
        extracts.silver(ORDERS), extracts.silver(PAYMENTS)
    )


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile refunds due for received returns against refunds paid."""
    extracts = ExtractSource(spark, data_dir)
    return finance.reconcile_refunds(
        extracts.silver(RETURNS), extracts.silver(PAYMENTS)
    )


def payment_method_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each payment method fails and how often the order is subsequently paid."""
    extracts = ExtractSource(spark, data_dir)
    hot_keys = extracts.hot_keys([PAYMENTS], ["order_id"])
    return finance.method_outcomes(extracts.silver(PAYMENTS), hot_keys)


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by region and store format, with subtotals."""
    extracts = ExtractSource(spark, data_dir)
    return sales.regional_sales(extracts.silver(ORDERS), extracts.stores())


def store_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales per store, with trailing-week and prior-week figures."""
    sales_df = daily_sales(stage(ExtractSource(spark, data_dir).all_silver([ORDERS])))
    return sales.sales_trend(sales_df, FIRST_BATCH, LAST_BATCH)


def inventory_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opening and closing stock per location, SKU and day."""
    position_df = inventory_position(
        stage(ExtractSource(spark, data_dir).all_silver([INVENTORY_MOVEMENTS]))
    )
    return inventory.running_balance(position_df)


def negative_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with a negative stock balance, a sign of missing or late receipts."""
    extracts = ExtractSource(spark, data_dir)
    hot_keys = extracts.hot_keys([INVENTORY_MOVEMENTS], inventory.STOCK_KEY)
    return inventory.negative_stock_periods(
        extracts.silver(INVENTORY_MOVEMENTS), hot_keys
    )


def top_skus_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling SKUs per location and week."""
    return inventory.best_sellers(
        ExtractSource(spark, data_dir).silver(INVENTORY_MOVEMENTS)
    )


def stock_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile returns against restocks, and outbound against inbound transfers, per SKU."""
    extracts = ExtractSource(spark, data_dir)
    return inventory.reconcile_stock_flows(
        extracts.silver(RETURNS), extracts.silver(INVENTORY_MOVEMENTS)
    )


def sku_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units returned to units sold per returned SKU, with the most common return reason."""
    extracts = ExtractSource(spark, data_dir)
    return inventory.return_rates(
        extracts.silver(RETURNS), extracts.silver(INVENTORY_MOVEMENTS)
    )


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost shipments, on-time deliveries and delivery time per carrier and week."""
    return shipping.carrier_scorecard(ExtractSource(spark, data_dir).silver(SHIPMENTS))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer accounts linked by shared email hashes."""
    return customers.identity_clusters(ExtractSource(spark, data_dir).silver(ORDERS))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cardinality sketches per store and day, then estimate distinct buyers at each level."""
    sketch_table = Warehouse.scratch(spark, "buyers").table(
        "marts.daily_buyer_sketches"
    )
    sketch_table.replace(
        customers.daily_buyer_sketches(ExtractSource(spark, data_dir).silver(ORDERS))
    )
    return customers.estimate_distinct_buyers(sketch_table.read())
