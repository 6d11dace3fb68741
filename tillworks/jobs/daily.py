"""End-to-end daily pipeline: readiness check, loads, freshness check, marts and their tests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from enum import StrEnum

from pyspark.sql import DataFrame

from tillworks.contracts import Contract
from tillworks.contracts.shop import SHOP_CONTRACTS
from tillworks.jobs.backfill import load_days
from tillworks.jobs.marts import publish_marts
from tillworks.jobs.pauses import PauseRegistry
from tillworks.operators.reconcile import BatchCounts
from tillworks.operators.standardize import ProcessedAt
from tillworks.plans.marts import MARTS
from tillworks.reports.timeliness import freshness
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.bronze import BronzeSource


class RunStatus(StrEnum):
    """The final status of a daily run."""

    NOT_READY = "NOT_READY"
    ALL_PAUSED = "ALL_PAUSED"
    STALE_SOURCES = "STALE_SOURCES"
    PUBLISHED = "PUBLISHED"


@dataclass(frozen=True)
class DailyRunResult:
    """The status, batch counts, stale datasets and test results of a daily run."""

    outcome: RunStatus
    counts: Sequence[BatchCounts] = ()
    stale_datasets: Sequence[str] = ()
    test_results: DataFrame | None = None


def run_day(
    bronze: BronzeSource,
    warehouse: Warehouse,
    day: date,
    contracts: Sequence[Contract] = SHOP_CONTRACTS,
    load_time: ProcessedAt = None,
    refresh_time: datetime | None = None,
) -> DailyRunResult:
    """Load the batches for `day` and refresh the marts. Both times default to the current time.

    Nothing is loaded or refreshed without the day's ready marker. If a silver table is stale after
    loading, the marts keep their last good state. Paused datasets and their downstream marts are
    skipped; on resume, those marts measure their lookback window from the first missed refresh.
    """
    pauses = PauseRegistry(warehouse)
    pauses.note_run(day, refresh_time or datetime.now(UTC))
    paused_datasets = pauses.datasets
    contracts = [
        contract for contract in contracts if contract.dataset not in paused_datasets
    ]
    if not bronze.ready_days([day]):
        return DailyRunResult(RunStatus.NOT_READY)
    if not contracts:
        return DailyRunResult(RunStatus.ALL_PAUSED)
    counts = load_days(bronze, warehouse, [day], contracts, _default_to_now(load_time))

    refresh_time = _default_to_now(refresh_time)
    silver = warehouse.read_silver(contracts)
    stale = (
        freshness(silver, refresh_time)
        .filter("status = 'error'")
        .select("dataset")
        .collect()
    )
    if stale:
        return DailyRunResult(
            RunStatus.STALE_SOURCES, counts, sorted(row.dataset for row in stale)
        )
    test_results_df = publish_marts(
        warehouse, silver, refresh_time, behind=pauses.marts_behind
    )
    pauses.note_caught_up(
        [mart.name for mart in MARTS if mart.can_be_built_from(contracts)]
    )
    return DailyRunResult(RunStatus.PUBLISHED, counts, test_results=test_results_df)


def _default_to_now(timestamp: ProcessedAt) -> ProcessedAt:
    return datetime.now(UTC) if timestamp is None else timestamp
