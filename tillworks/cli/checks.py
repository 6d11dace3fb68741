"""Read-only commands that inspect and validate contracts and tables."""

from __future__ import annotations

import json

from tillworks.cli.options import (
    BRONZE_OPTION,
    BRONZE_FORMAT_OPTION,
    CATALOG_OPTIONS,
    CONTRACT_OPTION,
    REGISTRY_OPTIONS,
    FIRST,
    LAST,
    WAREHOUSE_OPTION,
    Call,
    command,
    option,
)
from tillworks.contracts import Registry, read_contract, require_compatible
from tillworks.functions.times import date_range
from tillworks.jobs.load import by_day
from tillworks.reports import batches, health, rejections, timeliness


@command(CONTRACT_OPTION)
def show_contract(call: Call) -> None:
    """Print a contract as JSON, for use as a template for an updated contract."""
    print(json.dumps(call.contract.to_dict(), indent=2))


@command(
    option("folder"), option("--deployed", help="folder of the contracts now in force")
)
def validate_contracts(call: Call) -> None:
    """Validate each contract in a folder and check compatibility with its deployed version."""
    deployed = (
        {c.key: c for c in Registry.from_folder(call.deployed)} if call.deployed else {}
    )
    for contract in Registry.from_folder(call.folder):
        require_compatible(deployed.get(contract.key, contract), contract)
        print(f"{contract.key} from {contract.source_system} is consistent")


@command(
    BRONZE_OPTION,
    BRONZE_FORMAT_OPTION,
    CONTRACT_OPTION,
    FIRST,
    LAST,
    option("--proposed", required=True),
)
def try_contract(call: Call) -> None:
    """Count the rows whose validation result would change under a proposed contract."""
    proposed = read_contract(call.spark, call.proposed)
    raw_df = call.ready_batches(rejections.merge_contracts(call.contract, proposed))
    call.deliver(rejections.rule_change_impact(raw_df, call.contract, proposed))


@command(WAREHOUSE_OPTION, CATALOG_OPTIONS, REGISTRY_OPTIONS)
def freshness(call: Call) -> int:
    """Check the freshness of the silver tables."""
    return call.conclude(
        timeliness.freshness(call.silver, call.now), "status = 'error'"
    )


@command(WAREHOUSE_OPTION, CATALOG_OPTIONS, REGISTRY_OPTIONS)
def objectives(call: Call) -> int:
    """Check the SLOs for freshness, quarantine rate and PII hashing."""
    slo_results_df = health.service_objectives(call.warehouse, call.contracts, call.now)
    return call.conclude(slo_results_df, "alert")


@command(
    BRONZE_OPTION,
    BRONZE_FORMAT_OPTION,
    WAREHOUSE_OPTION,
    CATALOG_OPTIONS,
    REGISTRY_OPTIONS,
    FIRST,
    LAST,
)
def verify(call: Call) -> int:
    """Check that silver and quarantine account for all bronze records in a date range."""
    days = date_range(call.first, call.last)
    bronze_dfs = {
        contract: by_day(call.bronze.batches(contract, days))
        for contract in call.contracts
    }
    return call.conclude(
        health.load_completeness(bronze_dfs, call.warehouse), "NOT complete"
    )


@command(WAREHOUSE_OPTION, CATALOG_OPTIONS, REGISTRY_OPTIONS)
def backlog(call: Call) -> int:
    """Count quarantined events that have not been superseded by a valid record."""
    quarantine_dfs = {
        contract: call.warehouse.quarantine(contract).read()
        for contract in call.contracts
    }
    return call.conclude(
        rejections.backlog(quarantine_dfs, call.silver), "needs_attention"
    )


@command(
    WAREHOUSE_OPTION,
    CONTRACT_OPTION,
    option("--since", type=int, required=True, help="a version number"),
)
def changes(call: Call) -> None:
    """Summarize the changes to a silver table since a given version."""
    call.deliver(
        batches.change_summary(call.warehouse.silver(call.contract), call.since)
    )
