"""Commands that load bronze into silver."""

from __future__ import annotations

import json

from tillworks.cli.options import (
    BRONZE_OPTION,
    BRONZE_FORMAT_OPTION,
    CATALOG_OPTIONS,
    CONTRACT_OPTION,
    REGISTRY_OPTIONS,
    DAY,
    FIRST,
    LAST,
    WAREHOUSE_OPTION,
    Call,
    command,
    mutually_exclusive,
    option,
)
from tillworks.contracts import Registry
from tillworks.contracts.shop import SHOP_CONTRACTS
from tillworks.jobs import backfill as backfills, contract_changes
from tillworks.jobs.daily import RunStatus, run_day
from tillworks.jobs.load import load_files
from tillworks.jobs.pauses import PauseRegistry
from tillworks.jobs.sign_off import sign_off_backfill
from tillworks.sources.bronze import BronzeFolders
from tillworks.sources.raw import RAW_FORMATS

MANIFEST_OPTION = option(
    "--manifest", help="a Parquet table of the files that producers say they sent"
)


@command(
    CONTRACT_OPTION,
    option("--input", required=True, help="the raw files"),
    option("--format", choices=RAW_FORMATS, default="json"),
    option("--quarantine", required=True, help="folder for the invalid rows"),
    mutually_exclusive(
        option("--target-table", help="merge into this table"),
        option("--silver-path", help="replace the table in this folder"),
    ),
    option(
        "--warehouse",
        dest="root",
        help="where the target table and the audit table lie",
    ),
    option("--strict", action="store_true", help="reject mistyped optional fields too"),
    option("--load-id", help="the batch's name in quarantine"),
)
def load(call: Call) -> None:
    """Load raw files as one batch."""
    load_files(
        call.spark,
        call.contract,
        call.input,
        call.quarantine,
        target_table=call.target_table,
        silver_path=call.silver_path,
        warehouse=call.warehouse if call.root else None,
        input_format=call.format,
        strict=call.strict,
        load_id=call.load_id,
    )


@command(BRONZE_OPTION, DAY)
def mark_ready(call: Call) -> None:
    """Mark a day of bronze data as ready to load, unless it is already marked."""
    bronze = BronzeFolders(call.spark, call.lake)
    if not bronze.ready_days([call.day]):
        bronze.mark_ready(call.day, call.now)


@command(
    BRONZE_OPTION,
    BRONZE_FORMAT_OPTION,
    WAREHOUSE_OPTION,
    CATALOG_OPTIONS,
    REGISTRY_OPTIONS,
    DAY,
)
def daily(call: Call) -> int:
    """Load one day that is marked ready and refresh the marts."""
    run = run_day(call.bronze, call.warehouse, call.day, call.contracts)
    for counts in run.counts:
        print(counts.json_line())
    if run.test_results is not None:
        call.deliver(run.test_results)
    print(
        json.dumps({"outcome": run.outcome, "stale_datasets": list(run.stale_datasets)})
    )
    return int(run.outcome != RunStatus.PUBLISHED)


@command(
    BRONZE_OPTION,
    BRONZE_FORMAT_OPTION,
    WAREHOUSE_OPTION,
    CATALOG_OPTIONS,
    REGISTRY_OPTIONS,
    FIRST,
    LAST,
    option(
        "--at-once",
        type=int,
        default=backfills.MAX_CONCURRENT_DATASETS,
        help="datasets in parallel",
    ),
)
def backfill(call: Call) -> None:
    """Backfill the days marked ready in a date range."""
    summary_df = backfills.backfill(
        call.bronze,
        call.warehouse,
        call.first,
        call.last,
        call.contracts,
        at_once=call.at_once,
    )
    call.deliver(summary_df)


@command(
    BRONZE_OPTION,
    BRONZE_FORMAT_OPTION,
    WAREHOUSE_OPTION,
    CATALOG_OPTIONS,
    REGISTRY_OPTIONS,
    FIRST,
    LAST,
    MANIFEST_OPTION,
)
def sign_off(call: Call) -> int:
    """Backfill a date range, restate the affected mart data and validate the result."""
    manifest_df = (
        call.spark.read.parquet(call.manifest).distinct() if call.manifest else None
    )
    date_bounds = (call.first, call.last)
    result = sign_off_backfill(
        call.bronze, call.warehouse, *date_bounds, manifest_df, call.contracts
    )
    return call.conclude(result.checks, "NOT passed")


@command(WAREHOUSE_OPTION, CONTRACT_OPTION)
def pause(call: Call) -> None:
    """Exclude a dataset and its downstream marts from the daily runs."""
    PauseRegistry(call.warehouse).pause(call.contract.dataset)


@command(
    BRONZE_OPTION,
    BRONZE_FORMAT_OPTION,
    WAREHOUSE_OPTION,
    CATALOG_OPTIONS,
    CONTRACT_OPTION,
)
def resume(call: Call) -> None:
    """Backfill the days that a paused dataset missed and resume its daily runs."""
    for counts in PauseRegistry(call.warehouse).resume(call.bronze, call.contract):
        print(counts.json_line())


@command(
    BRONZE_OPTION,
    BRONZE_FORMAT_OPTION,
    WAREHOUSE_OPTION,
    CATALOG_OPTIONS,
    CONTRACT_OPTION,
    FIRST,
    LAST,
)
def replay(call: Call) -> None:
    """Reprocess quarantined events with an updated contract."""
    raw_df = call.ready_batches(call.contract)
    call.deliver(
        contract_changes.replay_quarantine(raw_df, call.warehouse, call.contract)
    )


@command(
    BRONZE_OPTION,
    BRONZE_FORMAT_OPTION,
    WAREHOUSE_OPTION,
    CATALOG_OPTIONS,
    CONTRACT_OPTION,
    FIRST,
    LAST,
)
def migrate(call: Call) -> None:
    """Backfill the tables of a new contract version."""
    raw_df = call.ready_batches(call.contract)
    registry = Registry(SHOP_CONTRACTS)
    for counts in contract_changes.migrate(
        raw_df, call.warehouse, registry, call.contract
    ):
        print(counts.json_line())
