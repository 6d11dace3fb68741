"""Tests that job results are unchanged when all executor state is lost before the final step."""

from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows, connect_duckdb
from tests.odd_extracts import EdgeCaseExtractGenerator
from tillworks.queries import business, loads, marts
from tillworks.queries.expected import expected_sql
from tillworks.sinks.table import VersionedTable


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "query",
    [
        loads.silver_merge_orders,
        marts.fct_daily_sales_incremental,
        business.negative_stock_spells,
        business.customer_identity_clusters,
    ],
)
def test_job_recovers_from_executor_loss(spark, tmp_path, monkeypatch, query):
    original_write = VersionedTable.write

    def write_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_write(*args)

    monkeypatch.setattr(VersionedTable, "write", write_after_executor_loss)
    EdgeCaseExtractGenerator(size=150).write(tmp_path)
    result_df = query(spark, str(tmp_path))
    simulate_executor_loss(spark)
    assert_same_rows(
        result_df, connect_duckdb(tmp_path).sql(expected_sql(query)).to_arrow_table()
    )
