"""Tests for approximate and ML queries: exact where deterministic, within bounds otherwise."""

from __future__ import annotations

from collections.abc import Callable

import duckdb
import pytest

from tests.comparing import assert_same_rows, connect_duckdb
from tests.odd_extracts import EdgeCaseExtractGenerator
from tillworks.queries import business, operations, predictions
from tillworks.queries.catalog import Query
from tillworks.queries.expected import with_shared_relations

QueryRunner = Callable[[str], duckdb.DuckDBPyRelation]


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    extracts_dir = tmp_path_factory.mktemp("odd")
    EdgeCaseExtractGenerator(size=600, seed=1).write(extracts_dir)
    return extracts_dir


@pytest.fixture
def beside(spark, extracts) -> Callable[[Query], QueryRunner]:
    """Run a query and register its output in DuckDB as `result`, alongside the extracts."""

    def run_and_register(query: Query) -> QueryRunner:
        connection = connect_duckdb(extracts)
        connection.register("result", query(spark, str(extracts)).toArrow())
        return lambda statement: connection.sql(with_shared_relations(statement))

    return run_and_register


def assert_queries_match(
    run_sql: QueryRunner, actual_sql: str, expected_sql: str
) -> None:
    assert_same_rows(
        run_sql(actual_sql).to_arrow_table(), run_sql(expected_sql).to_arrow_table()
    )


def assert_all_true(run_sql: QueryRunner, check_sql: str) -> None:
    assert set(run_sql(check_sql).fetchall()) == {(True,)}


def test_approx_hot_keys_match_exact_counts_within_tolerance(beside):
    check_sql = """
        WITH sent AS (
            SELECT dataset, event_id, order_id, customer_id, store_id, sku, location_id
            FROM all_deliveries
        ), counted AS (
            SELECT dataset, field_name, key_value, count(*) AS copies,
                sum(count(*)) OVER (PARTITION BY dataset, field_name) AS n
            FROM (UNPIVOT sent ON COLUMNS(* EXCLUDE dataset) INTO NAME field_name VALUE key_value)
            GROUP BY dataset, field_name, key_value
        )
        SELECT if(
            estimated_rows IS NULL,
            copies < 0.01 * n,
            non_null_rows = n AND copies >= 0.005 * n AND abs(estimated_rows - copies) <= 0.005 * n
        )
        FROM counted FULL JOIN result USING (dataset, field_name, key_value)
    """
    assert_all_true(beside(operations.approx_hot_keys), check_sql)


def test_approx_percentiles_are_within_rank_tolerance(beside):
    check_sql = """
        WITH delays AS (
            SELECT dataset, date_trunc('week', batch_date)::DATE AS week_start,
                (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS delay
            FROM all_deliveries WHERE delay IS NOT NULL
        ), estimates AS (
            SELECT *, unnest([0.5, 0.95, 0.99]) AS p, unnest([p50, p95, p99]) AS guess FROM result
        )
        SELECT count(delay) = row_count
            AND avg((delay <= guess)::INT) >= p - 0.002 AND avg((delay < guess)::INT) <= p + 0.002
        FROM delays FULL JOIN estimates USING (dataset, week_start)
        GROUP BY dataset, week_start, row_count, p
    """
    assert_all_true(beside(operations.approx_latency_percentiles), check_sql)


def test_approx_distinct_customers_match_exact_counts_within_tolerance(beside):
    check_sql = """
        WITH sales AS (
            SELECT *, date_trunc('week', event_date)::DATE AS monday FROM silver_orders
            WHERE order_status IN ('PAID', 'FULFILLED', 'RETURNED')
        ), counted AS (
            SELECT store_id AS store, monday, count(*) AS n, count(DISTINCT customer_id) AS buyers
            FROM sales GROUP BY ROLLUP (store_id, monday)
        )
        SELECT event_count = n AND abs(customers - buyers) <= greatest(2, 0.05 * buyers)
        FROM counted FULL JOIN result
            ON store IS NOT DISTINCT FROM store_id AND monday IS NOT DISTINCT FROM week_start
    """
    assert_all_true(beside(business.approx_distinct_customers), check_sql)


def test_late_delivery_model_labels_and_scores_every_new_shipment(beside):
    run_sql = beside(predictions.late_delivery_model)
    labels_sql = """
        WITH created AS (
            SELECT * FROM silver_shipments WHERE shipment_status = 'CREATED'
            QUALIFY rank() OVER (
                PARTITION BY shipment_id ORDER BY event_time, ingested_at, event_id
            ) = 1
        ), latest AS (
            SELECT * FROM silver_shipments
            QUALIFY rank() OVER (
                PARTITION BY shipment_id ORDER BY event_time DESC, ingested_at DESC, event_id DESC
            ) = 1
        )
        SELECT shipment_id,
            CASE WHEN latest.shipment_status = 'DELIVERED'
                THEN timezone('UTC', latest.delivered_at)::DATE > created.promised_date END AS late
        FROM created JOIN latest USING (shipment_id)
        WHERE created.event_date >= '2025-03-24' AND created.promised_date IS NOT NULL
    """
    assert_queries_match(run_sql, "SELECT shipment_id, late FROM result", labels_sql)
    assert_all_true(run_sql, "SELECT late_probability BETWEEN 0 AND 1 FROM result")


def test_return_risk_model_labels_and_scores_every_new_order(beside):
    run_sql = beside(predictions.return_risk_model)
    labels_sql = """
        SELECT order_id, order_id IN (SELECT order_id FROM silver_returns) AS has_return
        FROM silver_orders
        QUALIFY rank() OVER (PARTITION BY order_id ORDER BY event_time, ingested_at, event_id) = 1
            AND order_status IN ('CREATED', 'PAID', 'FULFILLED') AND event_date >= '2025-03-17'
    """
    assert_queries_match(run_sql, "SELECT order_id, has_return FROM result", labels_sql)
    assert_all_true(run_sql, "SELECT return_probability BETWEEN 0 AND 1 FROM result")


def test_demand_forecast_covers_one_week_for_every_active_location(beside):
    run_sql = beside(predictions.location_demand_forecast)
    actuals_sql = """
        WITH sales AS (SELECT * FROM silver_movements WHERE movement_type = 'SALE')
        SELECT location_id, event_date AS forecast_date,
            coalesce(-sum(quantity_delta), 0)::BIGINT AS actual_units
        FROM (
            SELECT DISTINCT location_id, DATE '2025-03-31' + unnest(range(7))::INT AS event_date
            FROM sales WHERE sales.event_date BETWEEN '2025-03-03' AND '2025-03-30'
        )
        LEFT JOIN sales USING (location_id, event_date)
        GROUP BY location_id, event_date
    """
    assert_queries_match(
        run_sql, "SELECT * EXCLUDE forecast_units FROM result", actuals_sql
    )
    assert_all_true(
        run_sql, "SELECT isfinite(forecast_units) AND forecast_units >= 0 FROM result"
    )
