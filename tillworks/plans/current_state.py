"""Derive current state from silver, which has one row per event and several per order or return."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, when

from tillworks.contracts import Contract, Datasets
from tillworks.contracts.shop import RETURN_RECEIVED_STATUSES, SOLD_STATUSES
from tillworks.operators.frames import union_by_name
from tillworks.operators.latest import keep_latest
from tillworks.plans.marts import (
    fulfillment_columns,
    aggregate_order_activity,
    sales_amounts,
)

# Sort columns that put a business key's events in chronological order.
EVENT_ORDER = ("event_time", "ingested_at", "event_id")


def dataset_name(contract: Contract) -> Column:
    """Return a literal `dataset` column for cross-dataset reports."""
    return lit(contract.dataset).alias("dataset")


def business_key(contract: Contract) -> Column:
    """Return the business key as a string, serializing composite keys as JSON objects."""
    key_cols = contract.business_keys
    key = (
        col(key_cols[0]).cast("string")
        if len(key_cols) == 1
        else to_json(struct(*key_cols))
    )
    return key.alias("business_key")


def event_columns(contract: Contract) -> list[Column]:
    """Return the columns that map a dataset to the common event schema."""
    status = col(contract.status_field) if contract.status_field else lit(None)
    return [
        dataset_name(contract),
        col(contract.event_id).cast("string").alias("event_id"),
        col(contract.event_time).alias("event_time"),
        col(contract.sequence).alias("ingested_at"),
        business_key(contract),
        status.cast("string").alias("status"),
    ]


def union_events(silver: Datasets) -> DataFrame:
    """Union the `event_columns` of the given datasets into one DataFrame."""
    return union_by_name(
        df.select(*event_columns(contract)) for contract, df in silver.items()
    )


def net_amount() -> Column:
    """Return the order's gross amount minus its discount."""
    return (col("gross_amount") - col("discount_amount")).alias("net_amount")


def last_event(*columns: Column | str) -> Column:
    """Aggregate a group to its latest event, as a struct of `EVENT_ORDER` and `columns`."""
    return F.max(struct(*EVENT_ORDER, *columns))


def first_event(*columns: Column | str, where: Column | None = None) -> Column:
    """Like `last_event`, but return the earliest event, optionally among those matching `where`."""
    event = struct(*EVENT_ORDER, *columns)
    return F.min(event if where is None else when(where, event))


def get_current_rows(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest event per key. A late-arriving older event never supersedes a newer one."""
    return keep_latest(events, keys, EVENT_ORDER)


def get_sold_orders(orders: DataFrame) -> DataFrame:
    """Return the latest event of each order whose current status counts as sold."""
    return get_current_rows(orders, ["order_id"]).filter(
        col("order_status").isin(*SOLD_STATUSES)
    )


def get_received_returns(returns: DataFrame) -> DataFrame:
    """Return the latest event of each return whose current status counts as received."""
    current_returns = get_current_rows(returns, ["return_id"])
    return current_returns.filter(col("return_status").isin(*RETURN_RECEIVED_STATUSES))


def get_current_states(silver: Datasets) -> DataFrame:
    """Return the latest event, event count and first event time per dataset and business key."""
    latest_event = last_event("status")
    state_cols = ("event_id", "event_time", "ingested_at", "status")
    return (
        union_events(silver)
        .groupBy("dataset", "business_key")
        .agg(
            *(latest_event[name].alias(name) for name in state_cols),
            count("*").alias("event_count"),
            F.min("event_time").alias("first_event_time"),
        )
    )


def current_daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate daily sales, counting each sold order once on the date of its latest event."""
    return (
        get_sold_orders(orders)
        .groupBy(col("event_date").alias("order_date"), "store_id", "currency")
        .agg(count("*").alias("order_count"), *sales_amounts())
    )


def current_fulfillment(
    orders: DataFrame, payments: DataFrame, shipments: DataFrame, returns: DataFrame
) -> DataFrame:
    """Build one fulfillment row per order, timed from its first event. Each return counts once."""
    latest_event = last_event("store_id", "order_status", net_amount())
    order_states = orders.groupBy("order_id").agg(
        *(
            latest_event[name].alias(name)
            for name in ("store_id", "order_status", "net_amount")
        ),
        F.min("event_time").alias("placed_at"),
    )
    current_returns = get_current_rows(returns, ["return_id"])
    activity = aggregate_order_activity(
        payments, shipments, current_returns, EVENT_ORDER
    )
    return order_states.join(activity, "order_id", "left").select(
        *fulfillment_columns("placed_at")
    )
