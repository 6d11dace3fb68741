"""Tests for approximate aggregations against exact results, and models against held-out days."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.comparing import connect_duckdb, values
from tests.events import at, day, movement, order, raw, return_, shipment
from tillworks.contracts.shop import INVENTORY_MOVEMENTS, ORDERS, RETURNS, SHIPMENTS
from tillworks.models.demand import forecast_demand
from tillworks.models.risks import score_late_delivery_risk, score_return_risk
from tillworks.operators.standardize import silver_rows
from tillworks.queries import predictions
from tillworks.queries.expected import with_shared_relations
from tillworks.reports.capacity import frequent_values
from tillworks.reports.customers import estimate_distinct_buyers, daily_buyer_sketches
from tillworks.reports.timeliness import PERCENTILES, estimated_latencies


def area_under_roc(scored_pdf: pd.DataFrame, label_col: str, score_col: str) -> float:
    labelled_pdf = scored_pdf.dropna(subset=label_col)
    is_positive = labelled_pdf[label_col].astype(bool)
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    rank_sum = labelled_pdf[score_col].rank()[is_positive].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_latency_percentiles_are_within_rank_error(spark):
    rng = random.Random(1)
    delays = (
        [round(rng.expovariate(0.01)) for _ in range(9000)] + [-5, 10**9] + [60] * 3000
    )
    rows = [
        order(None, event_time=at(), ingested_at=at(seconds=delay)) for delay in delays
    ]
    rows = [
        row | {"batch_date": day(6)}
        for row in [*rows, order("untimed", event_time=None)]
    ]
    bronze_df = raw(spark, ORDERS, rows, "batch_date date").repartition(5)

    ((_, week, count, *estimates),) = values(estimated_latencies({ORDERS: bronze_df}))
    assert (week, count) == (day(0), len(delays))
    for quantile, estimate in zip(PERCENTILES.values(), estimates, strict=True):
        assert np.mean(np.less(delays, estimate)) <= quantile + 0.002
        assert np.mean(np.less_equal(delays, estimate)) >= quantile - 0.002


def test_frequent_values_returns_exactly_the_heavy_hitters(spark):
    sku_counts = {"hot": 6000, "": 400, "just": 200, "light": 99}
    skus = [*Counter(sku_counts).elements(), *[None] * 500]
    skus += [f"rare-{i}" for i in range(20_000 - sum(sku_counts.values()))]
    random.Random(2).shuffle(skus)
    movements_df = raw(
        spark, INVENTORY_MOVEMENTS, [movement(None, sku=sku) for sku in skus]
    )

    frequent_df = frequent_values(
        {INVENTORY_MOVEMENTS: movements_df.repartition(3)}, ["sku", "event_id"]
    )
    assert set(values(frequent_df, "field_name", "non_null_rows")) == {("sku", 20_000)}
    assert dict(values(frequent_df, "key_value", "estimated_rows")) == {
        key: pytest.approx(sku_counts[key], abs=100) for key in ("hot", "", "just")
    }


def test_buyer_estimates_count_distinct_customers_per_group(spark):
    rng = random.Random(3)
    rows = [
        order(
            f"e{i}",
            customer_id=rng.choice(["guest", f"C-{rng.randrange(6000)}", f"C-{i}"]),
            store_id=rng.choice(["web", "web", "mall"]),
            event_time=at(rng.randrange(14)),
        )
        for i in range(12_000)
    ]
    rows.append(order("blank", customer_id="", store_id="kiosk"))
    buyers_by_group = defaultdict(list)
    for row in rows:
        week = row["event_time"].date() - timedelta(row["event_time"].weekday())
        store = row["store_id"]
        for group in (
            ("store_week", store, week),
            ("store", store, None),
            ("all", None, None),
        ):
            buyers_by_group[group].append(row["customer_id"])

    rows.append(order("not-sold", order_status="CANCELLED"))
    sketches_df = daily_buyer_sketches(silver_rows(raw(spark, ORDERS, rows), ORDERS))
    assert {
        row[:3]: row[3:] for row in values(estimate_distinct_buyers(sketches_df))
    } == {
        group: (len(buyers), pytest.approx(len(set(buyers)), rel=0.05))
        for group, buyers in buyers_by_group.items()
    }


def test_late_delivery_model_learns_slow_carrier_and_scores_unseen_carrier(
    spark, tmp_path
):
    def generate_events(shipment_id, carrier, created_day, transit_days=None):
        common_fields = {
            "shipment_id": shipment_id,
            "carrier": carrier,
            "promised_date": day(created_day + 2),
        }
        yield shipment(
            f"{shipment_id}-created", event_time=at(created_day), **common_fields
        )
        if transit_days is not None:
            delivery_fields = {
                "event_time": at(created_day + transit_days),
                "delivered_at": at(created_day + transit_days),
            }
            yield shipment(
                f"{shipment_id}-delivered",
                shipment_status="DELIVERED",
                **delivery_fields,
                **common_fields,
            )

    rows = [
        row
        for i in range(20)
        for carrier, transit_days in (("slow", 3), ("fast", 2))
        for row in generate_events(f"{carrier}-{i}", carrier, i % 7, transit_days)
    ]
    rows += [
        *generate_events("a", " SLOW ", 14, 2),
        *generate_events("b", "fast", 14),
        *generate_events("c", "", 14, 9),
    ]
    shipments_df = silver_rows(raw(spark, SHIPMENTS, rows), SHIPMENTS)
    scores = values(
        score_late_delivery_risk(shipments_df, at(14), str(tmp_path / "model"))
    )
    assert [row[:2] for row in scores] == [("a", False), ("b", None), ("c", True)]
    slow_risk, fast_risk, unseen_risk = (row[2] for row in scores)
    assert 0 < fast_risk < 0.3 < unseen_risk < 0.7 < slow_risk < 1


def test_return_risk_handles_single_class_training_data_and_extreme_amounts(
    spark, tmp_path
):
    amounts = {"free": Decimal("0.00"), "huge": Decimal("9999999999999999.99")}
    rows = [
        order("past"),
        order("cancelled", order_status="CANCELLED", event_time=at(9)),
    ]
    rows += [
        order(
            order_id,
            order_id=order_id,
            event_time=at(9),
            gross_amount=amount,
            store_id="unseen",
        )
        for order_id, amount in amounts.items()
    ]
    orders_df = silver_rows(raw(spark, ORDERS, rows), ORDERS)
    returns_df = silver_rows(
        raw(spark, RETURNS, [return_("r", order_id="huge")]), RETURNS
    )
    scores = values(
        score_return_risk(orders_df, returns_df, at(7), str(tmp_path / "model"))
    )
    assert [row[:2] for row in scores] == [("free", False), ("huge", True)]
    assert all(0 <= row[2] <= 1 for row in scores)


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    rows = [
        movement(
            f"day-{n}", event_time=at(n), quantity_delta=-20 if n % 7 == 5 else -10
        )
        for n in range(28)
    ]
    rows.append(movement("future", event_time=at(28), quantity_delta=-999))
    rows.append(movement("undone", location_id="refunds-only", quantity_delta=4))
    movements_df = silver_rows(
        raw(spark, INVENTORY_MOVEMENTS, rows), INVENTORY_MOVEMENTS
    )
    assert values(forecast_demand(movements_df, day(0), day(27))) == [
        *(
            (
                "ST-1",
                day(n),
                999 if n == 28 else 0,
                pytest.approx(20 if n == 33 else 10),
            )
            for n in range(28, 35)
        ),
        *(("refunds-only", day(n), 0, 0) for n in range(28, 35)),
    ]


@pytest.mark.parametrize(
    ("model", "label", "score", "least_area"),
    [
        (predictions.late_delivery_model, "late", "late_probability", 0.8),
        (predictions.return_risk_model, "has_return", "return_probability", 0.65),
    ],
)
def test_model_meets_min_auc_on_held_out_data(
    spark, data_root, model, label, score, least_area
):
    scored_pdf = model(spark, str(data_root / "sf0.1")).toPandas()
    assert scored_pdf[score].between(0, 1).all()
    assert area_under_roc(scored_pdf, label, score) >= least_area


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_weekday_mean_baseline(spark, data_root, size):
    forecast = predictions.location_demand_forecast(
        spark, str(data_root / size)
    ).toArrow()
    connection = connect_duckdb(data_root / size)
    connection.register("forecast", forecast)
    squared_errors_sql = """
        SELECT sum((forecast_units - actual_units) ** 2),
            sum((coalesce(weekday_mean, 0) - actual_units) ** 2)
        FROM (SELECT *, isodow(forecast_date) AS weekday FROM forecast)
        LEFT JOIN (
            SELECT location_id, isodow(event_date) AS weekday,
                -sum(quantity_delta) / 4 AS weekday_mean
            FROM silver_movements
            WHERE movement_type = 'SALE' AND event_date BETWEEN '2025-03-03' AND '2025-03-30'
            GROUP BY ALL
        ) USING (location_id, weekday)
    """
    ((model_error, baseline_error),) = connection.sql(
        with_shared_relations(squared_errors_sql)
    ).fetchall()
    assert model_error <= baseline_error
