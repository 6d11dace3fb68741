"""Order lifecycle reports across the four datasets that reference orders.

Functions that scan an order's events accept optional `hot` (skewed) order ids, for callers that
can find them more cheaply than with another pass over the input.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillworks.contracts import Contract, Datasets
from tillworks.functions.times import HOUR, timestamp_literal, micros_between, to_micros
from tillworks.functions.totals import zero_if_null
from tillworks.operators.frames import union_by_name
from tillworks.operators.ordered import (
    NextValue,
    OrderedGroups,
    PreviousValue,
    RunningTotal,
)
from tillworks.operators.skew import HotKeys, salted_join
from tillworks.operators.temporal import as_of_join
from tillworks.plans.current_state import (
    EVENT_ORDER,
    get_current_rows,
    event_columns,
    last_event,
)

# SQL expression for an event's monetary amount, by dataset.
EVENT_AMOUNTS = {
    "orders": "gross_amount - discount_amount",
    "payments": "amount",
    "returns": "refund_amount",
}

# How long a paid order may stay undelivered.
DELIVERY_TIMEOUT = timedelta(hours=72)


def _amount(contract: Contract) -> Column:
    return (
        expr(EVENT_AMOUNTS.get(contract.dataset, "NULL"))
        .cast("decimal(19,2)")
        .alias("amount")
    )


def order_timeline(silver: Datasets, hot: HotKeys | None = None) -> DataFrame:
    """Union the events of the given datasets and number them chronologically per order."""
    events = union_by_name(
        df.select(*event_columns(contract), "order_id", _amount(contract)).drop(
            "ingested_at"
        )
        for contract, df in silver.items()
    )
    steps = OrderedGroups.of(
        events, ["order_id"], ["event_time", "dataset", "event_id"], hot
    ).scan(
        step_no=RunningTotal(lit(1)),
        previous_event_time=PreviousValue(col("event_time")),
    )
    return steps.rows.select(
        "dataset",
        "event_id",
        "order_id",
        "step_no",
        "event_time",
        "business_key",
        "status",
        "amount",
        "previous_event_time",
    )


def status_history(orders: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Build an SCD Type 2 history with one row per order and period of unchanged status."""
    status = col("order_status")
    events = orders.select("order_id", "order_status", *EVENT_ORDER)
    status_changed = ~status.eqNullSafe(col("status_before"))
    numbered = (
        OrderedGroups.of(events, ["order_id"], EVENT_ORDER, hot)
        .scan(
            status_before=PreviousValue(status), next_time=NextValue(col("event_time"))
        )
        .scan(period_no=RunningTotal(status_changed.cast("int")))
    )
    is_current = bool_or(isnull("next_time"))
    return numbered.rows.groupBy("order_id", "period_no", "order_status").agg(
        F.min("event_time").alias("valid_from"),
        when(~is_current, F.max("next_time")).alias("valid_to"),
        is_current.alias("is_current"),
        count("*").alias("event_count"),
    )


def order_status_at_payment(
    payments: DataFrame, orders: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join each payment event to its order's status as of the event time, if any."""
    payment_events = payments.select(
        "event_id", "order_id", "payment_status", "amount", "event_time"
    )
    sort_cols = [f"order_{name}" for name in EVENT_ORDER]
    order_states = orders.select(
        "order_id",
        *(col(name).alias(f"order_{name}") for name in EVENT_ORDER),
        "order_status",
    )
    joined = as_of_join(
        payment_events, order_states, ["order_id"], "event_time", sort_cols, hot
    )
    return joined.select(
        *payment_events.columns, "order_event_id", "order_event_time", "order_status"
    )


def undelivered_orders(
    orders: DataFrame,
    shipments: DataFrame,
    check_time: datetime,
    timeout: timedelta = DELIVERY_TIMEOUT,
) -> DataFrame:
    """Return orders that have been PAID for longer than `timeout` with no delivered shipment."""
    paid_orders = get_current_rows(orders, ["order_id"]).filter(
        (col("order_status") == "PAID")
        & (col("event_time") < timestamp_literal(check_time - timeout))
    )
    shipment_stats = shipments.groupBy("order_id").agg(
        count_distinct("shipment_id").alias("shipment_count"),
        count_if(col("shipment_status") == "DELIVERED").alias("deliveries"),
        last_event("shipment_status")["shipment_status"].alias("last_shipment_status"),
    )
    age_micros = micros_between("event_time", timestamp_literal(check_time))
    return (
        paid_orders.join(shipment_stats, "order_id", "left")
        .filter(zero_if_null("deliveries") == 0)
        .select(
            "order_id",
            "store_id",
            col("event_time").alias("paid_at"),
            call_function("div", age_micros, lit(to_micros(HOUR))).alias("age_hours"),
            zero_if_null("shipment_count").alias("shipment_count"),
            "last_shipment_status",
        )
    )


def orphan_events(
    children: Datasets,
    orders: DataFrame,
    rejected_orders: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return events with no match in `orders`, flagging those whose order was quarantined."""
    order_ids = union_by_name(
        [
            orders.select("order_id", lit(True).alias("known")),
            rejected_orders.select("order_id", lit(False).alias("known")),
        ]
    )
    order_lookup = order_ids.groupBy("order_id").agg(bool_or("known").alias("known"))
    output_cols = ("dataset", "event_id", "business_key", "order_id", "event_time")
    events = union_by_name(
        df.select(*event_columns(contract), "order_id").select(*output_cols)
        for contract, df in children.items()
    )
    return (
        salted_join(events, order_lookup, ["order_id"], "left", hot)
        .filter("known IS NOT TRUE")
        .select(*output_cols, isnotnull("known").alias("order_in_quarantine"))
    )
