"""Commands that refresh the marts and run queries."""

from __future__ import annotations

from tillworks.cli.options import (
    CATALOG_OPTIONS,
    REGISTRY_OPTIONS,
    FIRST,
    LAST,
    WAREHOUSE_OPTION,
    Call,
    command,
    option,
)
from tillworks.jobs.marts import MaterializedMart, register_views, publish_marts
from tillworks.plans.marts import MARTS
from tillworks.plans.staging import stage
from tillworks.queries.catalog import discover_queries

DAILY_MARTS = {mart.name: mart for mart in MARTS if mart.is_daily}
MART_OPTION = option("--mart", required=True, choices=DAILY_MARTS)


@command(
    WAREHOUSE_OPTION,
    CATALOG_OPTIONS,
    REGISTRY_OPTIONS,
    option("--full-rebuild", action="store_true"),
)
def marts(call: Call) -> None:
    """Refresh and test the marts."""
    results_df = publish_marts(
        call.warehouse, call.silver, call.now, full_rebuild=call.full_rebuild
    )
    call.deliver(results_df)


@command(WAREHOUSE_OPTION, CATALOG_OPTIONS, REGISTRY_OPTIONS, MART_OPTION, FIRST, LAST)
def restate(call: Call) -> None:
    """Recompute a mart for a date range."""
    mart = MaterializedMart(call.warehouse, DAILY_MARTS[call.mart])
    call.deliver(mart.restate(stage(call.silver), call.first, call.last, call.now))


@command(WAREHOUSE_OPTION, MART_OPTION)
def catch_up(call: Call) -> None:
    """Recompute a mart for the dates whose silver data has changed."""
    MaterializedMart(call.warehouse, DAILY_MARTS[call.mart]).catch_up(call.now)


@command(WAREHOUSE_OPTION, CATALOG_OPTIONS, REGISTRY_OPTIONS, option("statement"))
def sql(call: Call) -> None:
    """Run Spark SQL over the views silver_*, quarantine_*, stg_* and fct_*."""
    register_views(call.warehouse, call.contracts)
    call.deliver(call.spark.sql(call.statement))


@command()
def queries(_: Call) -> None:
    """List the built-in queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


@command(option("name", choices=discover_queries(), metavar="name"), option("data_dir"))
def query(call: Call) -> None:
    """Run a built-in query over a folder of extracts."""
    call.deliver(discover_queries()[call.name](call.spark, call.data_dir))
