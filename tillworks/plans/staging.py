"""Staging views that expose silver data with analyst-facing column names."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame

from tillworks.contracts import Datasets
from tillworks.operators.data_tests import ModelTests

# Select expressions for each dataset's view. Dates come from the silver partition column, so
# that filters on them benefit from partition pruning.
VIEW_COLUMNS = {
    "orders": (
        "order_id",
        "customer_id",
        "customer_email AS customer_email_hash",
        "store_id",
        "order_status",
        "currency",
        "gross_amount",
        "discount_amount",
        "gross_amount - discount_amount AS net_amount",
        "event_time AS order_timestamp",
        "event_date AS order_date",
        "ingested_at",
        "processed_at",
    ),
    "payments": (
        "payment_id",
        "order_id",
        "payment_status",
        "payment_method",
        "currency",
        "amount",
        "event_time AS payment_timestamp",
        "processed_at",
    ),
    "inventory_movements": (
        "movement_id",
        "sku",
        "location_id",
        "movement_type",
        "quantity_delta",
        "event_time AS movement_timestamp",
        "event_date AS movement_date",
        "processed_at",
    ),
    "shipments": (
        "shipment_id",
        "order_id",
        "carrier",
        "shipment_status",
        "promised_date",
        "delivered_at",
        "event_time AS shipment_created_at",
        "processed_at",
        "event_id AS shipment_event_id",
    ),
    "returns": (
        "return_id",
        "order_id",
        "sku",
        "return_status",
        "reason_code",
        "quantity",
        "refund_amount",
        "event_time AS return_timestamp",
        "processed_at",
    ),
}

VIEW_TESTS = (
    ModelTests(
        "stg_orders",
        grain=("order_id",),
        not_null=("order_id", "customer_email_hash", "net_amount"),
    ),
)

# Staging DataFrames keyed by view name.
Staging = dict[str, DataFrame]

# Temp views are session-scoped, so jobs sharing a session must not register them concurrently.
_PUBLISH_LOCK = threading.Lock()


def stage(silver: Datasets) -> Staging:
    """Select the staging columns of each dataset that defines them, keyed by `stg_<dataset>`."""
    return {
        f"stg_{contract.dataset}": df.selectExpr(*VIEW_COLUMNS[contract.dataset])
        for contract, df in silver.items()
        if contract.dataset in VIEW_COLUMNS
    }


def publish_views(silver: Datasets) -> Staging:
    """Register the staging DataFrames as temp views for SQL queries. No data is materialized."""
    views = {}
    for name, df in stage(silver).items():
        with _PUBLISH_LOCK:
            df.createOrReplaceTempView(name)
            views[name] = df.sparkSession.table(name)
    return views
