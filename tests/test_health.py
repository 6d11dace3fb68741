"""Tests for operational health checks: SLOs, completeness, backlog, dry runs and lag.

The unhashed email address and the malformed payloads are synthetic test data.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import values
from tests.events import (
    at,
    day,
    frame,
    order,
    payment,
    raw,
    make_stream_record,
    return_,
)
from tillworks.contracts.shop import ORDERS, PAYMENTS, RETURNS
from tillworks.jobs.load import load_batches, write_audit_counts
from tillworks.jobs.maintenance import roll_back
from tillworks.operators.reconcile import BatchCounts
from tillworks.operators.standardize import quarantine_rows, silver_rows
from tillworks.reports.health import load_completeness, service_objectives
from tillworks.reports.rejections import backlog, merge_contracts, rule_change_impact
from tillworks.reports.timeliness import delayed_periods, lateness_in_days
from tillworks.sources.extracts import STREAM_RECORD_SCHEMA
from tillworks.streaming.micro_batches import MicroBatch
from tillworks.streaming.silver import SilverStream


def make_raw_loads(spark, contract, **loads):
    rows = (
        row | {"load_id": load_id}
        for load_id, records in loads.items()
        for row in records
    )
    return raw(spark, contract, rows, "load_id string")


def test_each_slo_alerts_independently(spark, warehouse):
    silver_df = silver_rows(raw(spark, ORDERS, [order("a")]), ORDERS, at())
    warehouse.silver(ORDERS).replace(
        silver_df.withColumn("customer_email", lit("a@example.com"))
    )
    rejected_per_200_rows = {"orders": (0, 2, 2), "payments": (2, 1, 4)}
    write_audit_counts(
        warehouse,
        [
            BatchCounts(
                dataset,
                f"day-{day_offset}",
                200,
                200 - rejected,
                200 - rejected,
                rejected,
            )
            for dataset, rejected_counts in rejected_per_200_rows.items()
            for day_offset, rejected in enumerate(rejected_counts)
        ],
    )
    assert values(
        service_objectives(warehouse, [ORDERS, PAYMENTS], at(minutes=90))
    ) == [
        ("orders", "freshness", 5400, False),
        ("orders", "quarantine_rate", 0.01, True),
        ("orders", "unhashed_customer_email", 1, True),
        ("payments", "freshness", None, True),
        ("payments", "quarantine_rate", 0.02, False),
    ]


def test_quarantine_rate_alerts_on_stream_rejections_and_missing_data(spark, warehouse):
    records = [
        make_stream_record(1, "orders", order("a")),
        make_stream_record(2, "orders", "cut off"),
    ]
    for batch_id in range(2):
        batch = MicroBatch(frame(spark, records, STREAM_RECORD_SCHEMA), "a", batch_id)
        SilverStream(warehouse, [ORDERS, PAYMENTS]).apply(batch)
    slo_df = service_objectives(warehouse, [ORDERS, PAYMENTS], at())
    rates_df = slo_df.filter("objective = 'quarantine_rate'").drop("objective")
    assert values(rates_df) == [("orders", 0.5, True), ("payments", None, True)]


def test_rolled_back_load_is_incomplete(spark, warehouse):
    bronze_df = make_raw_loads(
        spark,
        PAYMENTS,
        kept=[payment("a"), payment("a"), payment(None)],
        undone=[payment("a", ingested_at=at(1)), payment("b")],
        unseen=[payment("c", currency="XXX")],
    )
    silver = warehouse.silver(PAYMENTS)
    for load_id in ("kept", "undone"):
        batch_df = bronze_df.filter(col("load_id") == load_id)
        load_batches(batch_df, PAYMENTS, silver.merge, warehouse.quarantine(PAYMENTS))
    roll_back(silver.table, 1)
    assert values(
        load_completeness({PAYMENTS: bronze_df}, warehouse).drop("dataset")
    ) == [
        ("kept", 1, 0, 0, 1, 1, True),
        ("undone", 2, 1, 1, 0, 0, False),
        ("unseen", 0, 0, 0, 1, 0, False),
    ]


@pytest.mark.usefixtures("either_size")
def test_backlog_is_cleared_only_by_valid_record_at_least_as_recent(spark):
    invalid = {"currency": "XXX"}
    raw_df = make_raw_loads(
        spark,
        PAYMENTS,
        first=[
            payment("repaired", **invalid),
            payment("never", **invalid),
            payment("stale"),
            {},
            {},
        ],
        second=[
            payment("repaired"),
            *[payment("stale", ingested_at=at(1), **invalid)] * 2,
        ],
    )
    rejected = {PAYMENTS: quarantine_rows(raw_df, PAYMENTS, carry=["load_id"])}
    assert values(
        backlog(rejected, {PAYMENTS: silver_rows(raw_df, PAYMENTS)}, limit=1)
    ) == [
        ("payments", "first", 4, 2, 2, 1, 1, False),
        ("payments", "second", 2, 0, 1, 1, 2, True),
    ]


def test_dry_run_counts_validation_results_that_would_change(spark):
    proposed = replace(RETURNS, version=2).without_field("reason_code")
    proposed = proposed.changing_field(
        "quantity", name="units", sent_as="quantity", minimum=2
    )
    rows = [
        return_("fine", quantity=2),
        return_("lost"),
        return_("won", quantity=2, reason_code=None),
        return_("fails-both", reason_code=None),
    ]
    raw_df = raw(spark, merge_contracts(RETURNS, proposed), rows)
    assert values(rule_change_impact(raw_df, RETURNS, proposed)) == [
        ("reason_code:required", 2, 0, 0, 1),
        ("units:below_minimum", 0, 2, 1, 0),
    ]


def test_delay_alarm_requires_three_consecutive_periods(spark):
    def make_delayed_record(minutes, lag_seconds):
        event = order("a", event_time=at(minutes=minutes, seconds=-lag_seconds))
        return make_stream_record(minutes, "orders", event, at(minutes=minutes))

    rows = [make_delayed_record(minutes, 301) for minutes in (0, 9, 10, 20, 25)]
    rows += [
        make_delayed_record(30, 300),
        make_stream_record(99, "orders", "cut off", at(minutes=15)),
    ]
    periods_df = delayed_periods(frame(spark, rows, STREAM_RECORD_SCHEMA), [ORDERS])
    assert values(periods_df, "period_start", "alarm") == [
        (at(minutes=minutes), minutes == 10) for minutes in (0, 5, 10, 20, 25)
    ]


def test_single_late_event_or_clock_reset_does_not_flag_period(spark):
    rows = [
        make_stream_record(1, "orders", order("late", event_time=at(-3)), at()),
        make_stream_record(
            2, "orders", order("prompt", event_time=at()), at(seconds=2)
        ),
        make_stream_record(
            3,
            "orders",
            order("reset", event_time=datetime(1970, 1, 1, tzinfo=UTC)),
            at(1),
        ),
    ]
    assert delayed_periods(frame(spark, rows, STREAM_RECORD_SCHEMA), [ORDERS]).isEmpty()


def test_late_event_visibility_depends_on_mart_refresh_rule(spark):
    def make_late_silver_df(contract, row):
        raw_df = raw(
            spark, contract, [row | {"batch_date": day(10)}], "batch_date date"
        )
        return silver_rows(raw_df, contract, carry=["batch_date"])

    events = {ORDERS: order("a"), PAYMENTS: payment("b")}
    report = lateness_in_days(
        {
            contract: make_late_silver_df(contract, row)
            for contract, row in events.items()
        }
    )
    assert values(report, "mart", "dataset", "days_late", "refresh_sees_them") == [
        ("fct_daily_sales", "orders", 10, False),
        ("fct_order_fulfillment", "orders", 10, True),
        ("fct_order_fulfillment", "payments", 10, True),
    ]
