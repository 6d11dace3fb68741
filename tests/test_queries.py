"""Tests that compare catalog query results with their reference SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, connect_duckdb, get_physical_plan, values
from tests.conftest import LARGE_SCALE_CONF, settings_changed
from tests.odd_extracts import EdgeCaseExtractGenerator
from tillworks.queries.catalog import discover_queries
from tillworks.queries.expected import expected_sql, has_expected_sql

QUERIES = discover_queries()
QUERIES_WITH_EXPECTED_SQL = [
    name for name, query in QUERIES.items() if has_expected_sql(query)
]

# These queries are validated against exact results or a holdout period instead.
QUERIES_WITHOUT_EXPECTED_SQL = {
    "approx_distinct_customers",
    "approx_hot_keys",
    "approx_latency_percentiles",
    "late_delivery_model",
    "location_demand_forecast",
    "return_risk_model",
    "snapshot_expiry",
}


class TestAgainstSql:
    """Check queries on edge-case data with large-scale settings and on unmodified sample data."""

    @pytest.fixture(scope="class", params=["odd", "sample"])
    @classmethod
    def extracts(cls, request, spark, data_root, tmp_path_factory) -> Iterator[Path]:
        if request.param == "sample":
            yield data_root / "sf0.001"
            return
        extracts_dir = tmp_path_factory.mktemp("odd")
        EdgeCaseExtractGenerator(size=300).write(extracts_dir)
        with settings_changed(spark, LARGE_SCALE_CONF):
            yield extracts_dir

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, extracts) -> Iterator[dict[str, Future]]:
        """Run the selected queries concurrently, since a single query leaves most cores idle."""

        def run_query(name: str):
            return QUERIES[name](spark, str(extracts)).toArrow()

        selected_tests = (
            item for item in request.session.items if item.cls is request.cls
        )
        query_names = dict.fromkeys(
            item.callspec.params["name"] for item in selected_tests
        )
        with ThreadPoolExecutor(max_workers=6) as pool:
            yield {name: pool.submit(run_query, name) for name in query_names}
            pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
    def test_result_matches_expected_sql(self, extracts, results, name):
        expected = (
            connect_duckdb(extracts).sql(expected_sql(QUERIES[name])).to_arrow_table()
        )
        assert_same_rows(results[name].result(), expected)


def test_snapshot_expiry_frees_space_and_keeps_retained_versions_readable(
    spark, data_root
):
    versions_df = QUERIES["snapshot_expiry"](spark, str(data_root / "sf0.001"))
    ((freed_bytes, row_count),) = values(
        versions_df.filter("NOT retained"), "unused_bytes", "row_count"
    )
    assert freed_bytes > 0 and row_count is None
    assert all(values(versions_df.filter("retained"), "row_count"))


@pytest.mark.parametrize(
    "name",
    [
        "contract_json_scan",
        "order_event_timeline",
        "order_fulfillment_current_state",
        "payment_order_status_as_of",
        "store_sales_trend",
    ],
)
def test_plan_avoids_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, data_root, name
):
    plan = get_physical_plan(QUERIES[name](spark, str(data_root / "sf0.001")))
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )
