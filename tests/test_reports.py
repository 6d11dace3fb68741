"""Tests for business reports against manually calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.comparing import values
from tests.events import at, day, movement, order, payment, raw, return_, shipment
from tillworks.contracts.shop import (
    INVENTORY_MOVEMENTS,
    ORDERS,
    PAYMENTS,
    RETURNS,
    SHIPMENTS,
)
from tillworks.operators.standardize import silver_rows
from tillworks.plans.marts import daily_sales
from tillworks.plans.staging import stage
from tillworks.reports import customers, finance, inventory, orders, sales, shipping


@pytest.fixture
def silver(spark):
    return lambda contract, *rows: silver_rows(raw(spark, contract, rows), contract)


def test_payment_reconciliation_assigns_first_matching_verdict_per_sold_order(silver):
    order_ids = ("halves", "short", "twice", "foreign", "unpaid")
    sold_orders = [order(order_id, order_id=order_id) for order_id in order_ids]
    paid = [("halves", 45), ("halves", 45), ("short", 89), ("twice", 90), ("twice", 90)]
    captures = [
        *(
            payment(f"p{n}", order_id=order_id, amount=Decimal(amount))
            for n, (order_id, amount) in enumerate(paid)
        ),
        payment("abroad", order_id="foreign", currency="GBP"),
        payment("failed", order_id="unpaid", payment_status="FAILED"),
    ]
    report_df = finance.reconcile_payments(
        silver(ORDERS, *sold_orders, order("open", order_status="CREATED")),
        silver(PAYMENTS, *captures),
    )
    assert values(report_df, "order_id", "difference", "verdict") == [
        ("foreign", -90, "CURRENCY_MISMATCH"),
        ("halves", 0, "MATCHED"),
        ("short", -1, "UNDERPAID"),
        ("twice", 90, "OVERPAID"),
        ("unpaid", -90, "NO_CAPTURE"),
    ]


def test_refund_reconciliation_counts_return_with_multiple_events_once(silver):
    returns_df = silver(
        RETURNS,
        return_("received", return_id="R-1"),
        return_(
            "refunded", return_id="R-1", return_status="REFUNDED", event_time=at(1)
        ),
        return_("waiting", order_id="O-2"),
    )
    refund = {"payment_status": "REFUNDED", "amount": Decimal(20)}
    refunds_df = silver(
        PAYMENTS, payment("a", **refund), payment("b", order_id="O-3", **refund)
    )
    report_df = finance.reconcile_refunds(returns_df, refunds_df)
    assert values(report_df, "order_id", "owed_amount", "paid_amount", "verdict") == [
        ("O-1", 20, 20, "MATCHED"),
        ("O-2", 20, 0, "NOT_PAID"),
        ("O-3", 0, 20, "NO_RETURN"),
    ]


def test_undelivered_order_is_reported_only_after_three_full_days(silver):
    paid_times = {"stalled": at(seconds=-1), "on-the-limit": at(), "delivered": at(-9)}
    order_rows = (
        order(order_id, order_id=order_id, event_time=ts)
        for order_id, ts in paid_times.items()
    )
    shipments_df = silver(
        SHIPMENTS,
        shipment("lost", order_id="stalled", shipment_status="LOST"),
        shipment("done", order_id="delivered", shipment_status="DELIVERED"),
    )
    report_df = orders.undelivered_orders(
        silver(ORDERS, *order_rows), shipments_df, at(3)
    )
    assert values(report_df) == [("stalled", "ST-1", at(seconds=-1), 72, 1, "LOST")]


@pytest.mark.usefixtures("either_size")
def test_order_status_is_joined_as_of_payment_time(silver):
    history_df = silver(
        ORDERS,
        order("made", order_id="O-1", order_status="CREATED", event_time=at(1)),
        order("undone", order_id="O-1", order_status="CANCELLED", event_time=at(3)),
    )
    payments_df = silver(
        PAYMENTS, *(payment(f"p{days}", event_time=at(days)) for days in range(4))
    )
    report_df = orders.order_status_at_payment(payments_df, history_df)
    statuses = [status for _, status in values(report_df, "event_id", "order_status")]
    assert statuses == [None, "CREATED", "CREATED", "CANCELLED"]


@pytest.mark.usefixtures("either_size")
def test_negative_stock_period_ends_when_balance_returns_to_zero(silver):
    deltas = [2, -3, -4, 5, -1]
    movements = (
        movement(f"m{n}", event_time=at(n), quantity_delta=delta)
        for n, delta in enumerate(deltas)
    )
    assert values(
        inventory.negative_stock_periods(silver(INVENTORY_MOVEMENTS, *movements))
    ) == [
        ("ST-1", "SKU-1", 1, at(1), at(3), -5, 2),
        ("ST-1", "SKU-1", 2, at(4), None, -1, 1),
    ]


def test_delivery_is_on_time_through_end_of_promised_date(silver):
    delivered_fields = {
        "shipment_status": "DELIVERED",
        "promised_date": day(1),
        "event_time": at(),
    }
    shipments_df = silver(
        SHIPMENTS,
        shipment("just", delivered_at=at(1, 23), **delivered_fields),
        shipment("late", delivered_at=at(2, 1), carrier=" SWIFT ", **delivered_fields),
        shipment("lost", shipment_status="LOST"),
    )
    report_df = shipping.carrier_scorecard(shipments_df)
    assert values(report_df) == [("swift", day(0), 3, 2, 1, 2, 1, 0.5, 48.0)]


def test_sales_trend_uses_calendar_days_and_fills_gaps(silver):
    orders_df = silver(
        ORDERS, *(order(f"o{days}", event_time=at(days)) for days in (0, 1, 7))
    )
    trend_df = sales.sales_trend(
        daily_sales(stage({ORDERS: orders_df})), day(7), day(8)
    )
    amounts_df = trend_df.drop("store_id", "currency")
    assert values(amounts_df) == [(day(7), 90, 180, 90), (day(8), 0, 90, 90)]


def test_identity_clusters_link_transitively_and_ignore_blank_emails(silver):
    emails = [
        ("A", "x"),
        ("B", " X"),
        ("B", "y"),
        ("C", "y"),
        ("D", ""),
        ("E", " "),
        ("E", None),
    ]
    order_rows = (
        order(f"o{index}", customer_id=customer, customer_email=email)
        for index, (customer, email) in enumerate(emails)
    )
    assert values(customers.identity_clusters(silver(ORDERS, *order_rows))) == [
        *((customer, "A", 3, 2) for customer in "ABC"),
        ("D", "D", 1, 0),
        ("E", "E", 1, 0),
    ]
