"""Staging views and marts: full builds, incremental refreshes, restatements and data tests."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tillworks.contracts import Contract
from tillworks.contracts.shop import (
    INVENTORY_MOVEMENTS,
    ORDERS,
    PAYMENTS,
    RETURNS,
    SHIPMENTS,
    SHOP_CONTRACTS,
)
from tillworks.functions.totals import MONEY_TOTAL_TYPE, money_total
from tillworks.jobs.marts import MaterializedMart, publish_marts
from tillworks.operators.frames import literal_frame, union_by_name
from tillworks.operators.parity import find_drift_by_key
from tillworks.plans.marts import (
    DAILY_SALES,
    INVENTORY_POSITION,
    MARTS,
    ORDER_FULFILLMENT,
    Mart,
    find_changed_orders,
    daily_sales,
    order_fulfillment,
)
from tillworks.plans.staging import Staging, publish_views, stage
from tillworks.queries.loads import store_silver
from tillworks.queries.schedule import (
    BUILD_TIME,
    BUILT_THROUGH,
    LAST_BATCH,
    REFRESH_TIME,
)
from tillworks.runtime import run_concurrently
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.extracts import ExtractSource

# Control total column per dataset, summed as a quick check for changes. Shipments have none.
DATASET_TOTALS = {
    "orders": "gross_amount",
    "payments": "amount",
    "inventory_movements": "quantity_delta",
    "shipments": None,
    "returns": "refund_amount",
}


def _build_staging_view(
    spark: SparkSession, data_dir: str, contract: Contract
) -> DataFrame:
    views = publish_views(ExtractSource(spark, data_dir).all_silver([contract]))
    return views[f"stg_{contract.dataset}"]


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders staging view, with net amount, order date and the email only as a hash."""
    return _build_staging_view(spark, data_dir, ORDERS)


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments staging view."""
    return _build_staging_view(spark, data_dir, PAYMENTS)


def stg_inventory_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory movements staging view."""
    return _build_staging_view(spark, data_dir, INVENTORY_MOVEMENTS)


def stg_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipments staging view."""
    return _build_staging_view(spark, data_dir, SHIPMENTS)


def stg_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the returns staging view."""
    return _build_staging_view(spark, data_dir, RETURNS)


def _build_staging(
    spark: SparkSession, data_dir: str, mart: Mart, through: date | None = None
) -> Staging:
    batch_filter = col("batch_date") <= through if through else None
    return stage(ExtractSource(spark, data_dir).all_silver(mart.sources, batch_filter))


def _fulfillment_mart(spark: SparkSession, data_dir: str) -> Mart:
    """Return the fulfillment mart with hot keys detected in bronze, before deduplication."""
    hot_keys = ExtractSource(spark, data_dir).hot_keys([ORDERS], ["order_id"])
    return replace(ORDER_FULFILLMENT, compute=partial(order_fulfillment, hot=hot_keys))


def _build_current_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    mart_table = MaterializedMart(Warehouse.scratch(spark, mart.name), mart)
    mart_table.rebuild(_build_staging(spark, data_dir, mart), REFRESH_TIME)
    return mart_table.read()


def _build_stale_mart(
    spark: SparkSession, data_dir: str, mart: Mart
) -> MaterializedMart:
    mart_table = MaterializedMart(Warehouse.scratch(spark, mart.name), mart)
    mart_table.refresh(_build_staging(spark, data_dir, mart, BUILT_THROUGH), BUILD_TIME)
    return mart_table


def _refresh_stale_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    mart_table = _build_stale_mart(spark, data_dir, mart)
    mart_table.refresh(_build_staging(spark, data_dir, mart), REFRESH_TIME)
    return mart_table.read()


def fct_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of sales by day, store and currency."""
    return _build_current_mart(spark, data_dir, DAILY_SALES)


def fct_inventory_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of net stock change by day, location and SKU."""
    return _build_current_mart(spark, data_dir, INVENTORY_POSITION)


def fct_order_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of order events with their payments, refunds and latest shipment."""
    return _build_current_mart(spark, data_dir, _fulfillment_mart(spark, data_dir))


def fct_daily_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a two-day-old sales mart by recomputing its last three days."""
    return _refresh_stale_mart(spark, data_dir, DAILY_SALES)


def fct_inventory_position_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a two-day-old inventory mart by recomputing its last three days."""
    return _refresh_stale_mart(spark, data_dir, INVENTORY_POSITION)


def fct_order_fulfillment_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a two-day-old fulfillment mart for the orders changed in the last three days."""
    return _refresh_stale_mart(spark, data_dir, _fulfillment_mart(spark, data_dir))


def recently_changed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order IDs that the next fulfillment refresh will recompute."""
    return find_changed_orders(
        _build_staging(spark, data_dir, ORDER_FULFILLMENT), REFRESH_TIME
    )


def mart_append_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `customer_count` to the sales mart via schema evolution; unrefreshed rows get null."""
    warehouse = _build_stale_mart(spark, data_dir, DAILY_SALES).warehouse
    customer_count = count_distinct("customer_id").alias("customer_count")
    extended_mart = replace(
        DAILY_SALES, compute=partial(daily_sales, more_measures=[customer_count])
    )
    mart_table = MaterializedMart(warehouse, extended_mart)
    mart_table.refresh(_build_staging(spark, data_dir, extended_mart), REFRESH_TIME)
    return mart_table.read()


def daily_sales_restate_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 3, 31),
    last: date = LAST_BATCH,
) -> DataFrame:
    """Restate a date range of the sales mart to add late-arriving events and remove stale keys."""
    mart_table = _build_stale_mart(spark, data_dir, DAILY_SALES)
    mart_table.restate(
        _build_staging(spark, data_dir, DAILY_SALES), first, last, REFRESH_TIME
    )
    return mart_table.read()


def daily_sales_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a two-day-old sales mart fully up to date by recomputing only the days that changed."""
    extracts = ExtractSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "catch-up")
    silver = warehouse.silver(ORDERS)
    mart_table = MaterializedMart(warehouse, DAILY_SALES)
    in_initial_load = col("batch_date") <= BUILT_THROUGH
    for batch_filter, run_time in (
        (in_initial_load, BUILD_TIME),
        (~in_initial_load, REFRESH_TIME),
    ):
        silver.merge(extracts.silver(ORDERS, batch_filter).drop("batch_date"))
        mart_table.catch_up(run_time)
    return mart_table.read()


def incremental_mart_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where the incrementally refreshed sales mart differs from a full rebuild."""
    drift_df = find_drift_by_key(
        stored=_refresh_stale_mart(spark, data_dir, DAILY_SALES),
        rebuilt=daily_sales(_build_staging(spark, data_dir, DAILY_SALES)),
        keys=DAILY_SALES.key,
        measures=["order_count", "gross_sales", "discount_amount", "net_sales"],
    )
    measure_cols = (
        f"{side}_{m}"
        for m in ("order_count", "net_sales")
        for side in ("stored", "rebuilt")
    )
    return drift_df.select(*DAILY_SALES.key, "drift", *measure_cols)


def mart_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views and all marts from silver, and return the data test results."""
    warehouse = Warehouse.scratch(spark, "marts")
    store_silver(ExtractSource(spark, data_dir), warehouse)
    return publish_marts(warehouse, warehouse.read_silver(SHOP_CONTRACTS), REFRESH_TIME)


def catalog_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all layers to the catalog and read totals from a second session after each change."""
    extracts = ExtractSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "publication").with_own_schemas()
    measures = {f"silver.{name}": measure for name, measure in DATASET_TOTALS.items()}
    measures |= {
        f"staging.stg_{name}": measure for name, measure in DATASET_TOTALS.items()
    }
    measures |= {f"analytics.{mart.name}": mart.control_total for mart in MARTS}
    reader_session = spark.newSession()
    schema_prefix = warehouse.catalog.removesuffix("silver")

    def collect_catalog_totals(stage_name: str) -> list:
        return union_by_name(
            reader_session.table(schema_prefix + relation).agg(
                lit(stage_name).alias("stage"),
                lit(relation).alias("relation"),
                count("*").alias("row_count"),
                (money_total(measure) if measure else lit(None)).alias("total"),
            )
            for relation, measure in measures.items()
        ).collect()

    in_initial_load = col("batch_date") <= BUILT_THROUGH

    def merge_later_batches(contract: Contract) -> None:
        warehouse.silver(contract).merge(
            extracts.silver(contract, ~in_initial_load).drop("batch_date")
        )

    store_silver(extracts, warehouse, in_initial_load)
    publish_marts(warehouse, warehouse.read_silver(SHOP_CONTRACTS), BUILD_TIME)
    totals = collect_catalog_totals("built")
    run_concurrently(spark, merge_later_batches, SHOP_CONTRACTS)
    totals += collect_catalog_totals("loaded")
    publish_marts(warehouse, warehouse.read_silver(SHOP_CONTRACTS), REFRESH_TIME)
    totals += collect_catalog_totals("refreshed")
    schema = (
        f"stage string, relation string, row_count bigint, total {MONEY_TOTAL_TYPE}"
    )
    return literal_frame(spark, totals, schema)
