"""Tests for mart contents, incremental refreshes and restatements."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.comparing import get_physical_plan, values
from tests.events import at, day, movement, order, payment, raw, return_, shipment
from tillworks.contracts.shop import (
    INVENTORY_MOVEMENTS,
    ORDERS,
    PAYMENTS,
    RETURNS,
    SHIPMENTS,
)
from tillworks.jobs.maintenance import expire_versions, roll_back
from tillworks.jobs.marts import MaterializedMart, publish_marts
from tillworks.operators.standardize import silver_rows
from tillworks.plans.current_state import current_daily_sales
from tillworks.plans.marts import (
    DAILY_SALES,
    INVENTORY_POSITION,
    ORDER_FULFILLMENT,
    daily_sales,
    inventory_position,
    order_fulfillment,
)
from tillworks.plans.staging import publish_views, stage
from tillworks.reports.batches import change_summary
from tillworks.reports.timeliness import freshness


@pytest.fixture
def silver(spark):
    """Return a factory that builds silver DataFrames from rows passed by dataset name.

    Each row's processing time is set to its ingestion time.
    """

    def build_datasets(**rows_by_dataset):
        datasets = {}
        for contract in (ORDERS, PAYMENTS, INVENTORY_MOVEMENTS, SHIPMENTS, RETURNS):
            raw_df = raw(spark, contract, rows_by_dataset.get(contract.dataset, ()))
            datasets[contract] = silver_rows(raw_df, contract, raw_df["ingested_at"])
        return datasets

    return build_datasets


def test_daily_sales_sums_events_but_current_sales_uses_latest_order_state(silver):
    max_amount = Decimal("9999999999999999.99")
    datasets = silver(
        orders=[
            order("paid", order_id="twice", gross_amount=max_amount),
            order(
                "sent",
                order_id="twice",
                gross_amount=max_amount,
                order_status="FULFILLED",
            ),
            order("paid-first", order_id="cancelled"),
            order(
                "undone",
                order_id="cancelled",
                order_status="CANCELLED",
                event_time=at(1),
            ),
        ]
    )
    columns = ("order_count", "net_sales")
    assert values(daily_sales(stage(datasets)), *columns) == [
        (2, 2 * max_amount + 100 - 30)
    ]
    assert values(current_daily_sales(datasets[ORDERS]), *columns) == [
        (1, max_amount - 10)
    ]


def test_net_quantity_change_can_exceed_int32_or_be_zero(silver):
    deltas = {"a": 2**31 - 1, "b": 2**31 - 1}
    rows = [
        movement(event_id, quantity_delta=delta) for event_id, delta in deltas.items()
    ]
    rows += [movement("in", sku="even", quantity_delta=1), movement("out", sku="even")]
    position_df = inventory_position(stage(silver(inventory_movements=rows)))
    assert values(position_df, "sku", "net_quantity_change", "movement_count") == [
        ("SKU-1", 2**32 - 2, 2),
        ("even", 0, 2),
    ]


def test_fulfillment_joins_order_events_to_payments_returns_and_shipments(silver):
    datasets = silver(
        orders=[
            order("a", order_id="O-1", event_time=at(seconds=59)),
            order("b", order_id="O-2"),
        ],
        payments=[payment("p1"), payment("p2"), payment("p3", payment_status="FAILED")],
        returns=[return_("r1"), return_("r2", refund_amount=None)],
        shipments=[
            shipment("early", carrier="old", event_time=at(5)),
            shipment(
                "late", carrier="new", ingested_at=at(1), delivered_at=at(seconds=61)
            ),
        ],
    )
    columns = (
        "order_id",
        "captured_amount",
        "refund_amount",
        "carrier",
        "fulfillment_minutes",
    )
    assert values(order_fulfillment(stage(datasets)), *columns) == [
        ("O-1", 180, 20, "new", 1),
        ("O-2", 0, 0, None, None),
    ]


def test_restatement_applies_changes_missed_by_incremental_refresh(silver, warehouse):
    def make_sale(event_id, day_offset, **overrides):
        return order(
            event_id, event_time=at(day_offset), store_id=event_id, **overrides
        )

    mart = MaterializedMart(warehouse, DAILY_SALES)
    mart.refresh(
        stage(silver(orders=[make_sale("old", 0), make_sale("undone", 8)])), at(9)
    )
    current_orders = [
        make_sale("old", 0),
        make_sale("undone", 8, order_status="CANCELLED"),
    ]
    staging = stage(
        silver(orders=[*current_orders, make_sale("late", 6), make_sale("new", 7)])
    )

    mart.refresh(staging, at(10))
    assert values(mart.read(), "store_id", "refreshed_at") == [
        ("new", at(10)),
        ("old", at(9)),
        ("undone", at(9)),
    ]
    results = mart.restate(staging, day(6), day(8), at(11))
    assert values(results, "passed") == [True, True]
    assert values(mart.read(), "store_id", "refreshed_at") == [
        ("late", at(11)),
        ("new", at(11)),
        ("old", at(9)),
    ]


def test_catch_up_applies_date_changes_and_rollbacks_regardless_of_age(
    silver, warehouse
):
    table = warehouse.silver(ORDERS)
    mart = MaterializedMart(warehouse, DAILY_SALES)

    def catch_up_and_read(day_offset):
        mart.catch_up(at(day_offset))
        return values(mart.read(), "order_date", "refreshed_at")

    first_version = table.merge(
        silver(orders=[order("moved"), order("calm", event_time=at(1))])[ORDERS]
    )
    catch_up_and_read(50)
    changes = [order("moved", event_time=at(2)), order("new", event_time=at(3))]
    second_version = table.merge(
        silver(orders=[*changes, order("calm", event_time=at(1))])[ORDERS]
    )
    assert (
        catch_up_and_read(51)
        == catch_up_and_read(52)
        == [(day(1), at(50)), (day(2), at(51)), (day(3), at(51))]
    )

    roll_back(table.table, first_version.number)
    assert values(change_summary(table, since=second_version.number)) == [
        ("moved", "UPDATED", ["event_time"], day(2), day(0)),
        ("new", "DELETED", [], day(3), None),
    ]
    assert catch_up_and_read(53) == [(day(0), at(53)), (day(1), at(50))]

    table.merge(silver(orders=[order("calm", event_time=at(1))])[ORDERS])
    expire_versions(table.table, keep_last=1)
    assert catch_up_and_read(54) == [(day(0), at(54)), (day(1), at(54))]


def test_catch_up_handles_pre_gregorian_dates(silver, warehouse):
    table = warehouse.silver(ORDERS)
    mart = MaterializedMart(warehouse, DAILY_SALES)
    pre_gregorian_orders = [
        order(str(year), event_time=datetime(year, 10, 9, tzinfo=UTC))
        for year in (1, 1582)
    ]
    for batch in ([order("usual")], pre_gregorian_orders):
        table.merge(silver(orders=batch)[ORDERS])
        mart.catch_up(at(9))
    assert values(mart.read(), "order_date") == [
        date(1, 10, 9),
        date(1582, 10, 9),
        day(0),
    ]


def test_fulfillment_refresh_recomputes_only_affected_orders(silver, warehouse):
    orders = [order("a", order_id="O-1"), order("b", order_id="O-2")]
    mart = MaterializedMart(warehouse, ORDER_FULFILLMENT)
    mart.refresh(stage(silver(orders=orders, payments=[payment("old")])), at(1))
    payments = [payment("old"), payment("new", ingested_at=at(7))]
    mart.refresh(stage(silver(orders=orders, payments=payments)), at(10))
    assert values(mart.read(), "order_id", "captured_amount", "refreshed_at") == [
        ("O-1", 180, at(10)),
        ("O-2", 0, at(1)),
    ]
    with pytest.raises(ValueError, match="not kept by day"):
        mart.restate({}, day(0), day(1), at(10))


def test_lookback_filter_prunes_older_silver_partitions(silver, warehouse):
    table = warehouse.silver(INVENTORY_MOVEMENTS)
    table.replace(silver(inventory_movements=[movement("a")])[INVENTORY_MOVEMENTS])
    recent = INVENTORY_POSITION.recent(
        stage({INVENTORY_MOVEMENTS: table.read()}), at(10)
    )
    plan = get_physical_plan(inventory_position(recent))
    assert f">= {day(7)}" in plan.partition("PartitionFilters")[2].splitlines()[0]


def test_staging_views_can_be_queried_with_sql(spark, silver):
    publish_views(silver(orders=[order("a")]))
    assert values(spark.sql("SELECT order_date, net_amount FROM stg_orders")) == [
        (day(0), 90)
    ]


def test_freshness_thresholds_are_inclusive_and_empty_dataset_is_error(silver):
    datasets = silver(
        orders=[order("a", ingested_at=at(minutes=60))],
        payments=[payment("a", ingested_at=at(minutes=60, seconds=-0.5))],
        shipments=[shipment("a", ingested_at=at())],
        returns=[return_("a", ingested_at=at(seconds=-1))],
    )
    assert dict(values(freshness(datasets, at(minutes=90)), "dataset", "status")) == {
        "orders": "pass",
        "payments": "warn",
        "shipments": "warn",
        "returns": "error",
        "inventory_movements": "error",
    }


def test_refresh_runs_data_tests_only_on_refreshed_rows(silver, warehouse):
    old_orders = [
        order(f"old-{n}", event_time=at(-30 - n), ingested_at=at(-30)) for n in range(5)
    ]
    datasets = {ORDERS: silver(orders=[*old_orders, order("new")])[ORDERS]}
    runs = [
        publish_marts(warehouse, datasets, at(1, hours), [DAILY_SALES])
        for hours in (0, 1)
    ]
    assert [set(values(results, "model_rows")) for results in runs] == [{6}, {1}]
