"""Load complete daily bronze batches into silver, for a single day or a historical range."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date
from functools import partial
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillworks.contracts import Contract
from tillworks.contracts.shop import SHOP_CONTRACTS
from tillworks.functions.times import date_range
from tillworks.functions.totals import zero_if_null
from tillworks.jobs.load import (
    by_day,
    counts_to_dataframe,
    load_batches,
    write_audit_counts,
)
from tillworks.operators.frames import union_by_name
from tillworks.operators.reconcile import BatchCounts
from tillworks.operators.standardize import ProcessedAt
from tillworks.plans.current_state import dataset_name
from tillworks.runtime import cached, run_concurrently
from tillworks.sinks.table import PreCommitCheck
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.bronze import BronzeSource

MAX_CONCURRENT_DATASETS = 5

# Each merge scans the table's keys, so days are batched. The cap limits work lost on failure.
DAYS_PER_MERGE = 7


def load_days(
    bronze: BronzeSource,
    warehouse: Warehouse,
    days: Sequence[date],
    contracts: Sequence[Contract] = SHOP_CONTRACTS,
    processed_at: ProcessedAt = None,
    at_once: int = MAX_CONCURRENT_DATASETS,
    gate: PreCommitCheck | None = None,
) -> list[BatchCounts]:
    """Merge each dataset's batches for `days` in date order and write their audit counts.

    A failure in one dataset does not prevent the others from being loaded and audited.
    `gate` is a pre-commit check that runs just before each merge commits.
    """
    counts_by_contract: dict[Contract, list[BatchCounts]] = {}

    def load_dataset(contract: Contract) -> None:
        raw_df = by_day(bronze.batches(contract, days))
        merge = partial(warehouse.silver_target(contract).merge, gate=gate)
        quarantine = warehouse.quarantine(contract)
        with cached(raw_df) if bronze.is_text else nullcontext():
            counts_by_contract[contract] = load_batches(
                raw_df, contract, merge, quarantine, processed_at
            )

    try:
        run_concurrently(warehouse.spark, load_dataset, contracts, at_once)
    finally:
        counts = [
            batch
            for contract in contracts
            for batch in counts_by_contract.get(contract, ())
        ]
        write_audit_counts(warehouse, counts, processed_at)
    return counts


def load_days_in_chunks(
    bronze: BronzeSource,
    warehouse: Warehouse,
    days: Sequence[date],
    contracts: Sequence[Contract] = SHOP_CONTRACTS,
    processed_at: ProcessedAt = None,
    at_once: int = MAX_CONCURRENT_DATASETS,
) -> list[BatchCounts]:
    """Run `load_days` in chunks of at most `DAYS_PER_MERGE` days."""
    counts = []
    for start in range(0, len(days), DAYS_PER_MERGE):
        chunk = days[start : start + DAYS_PER_MERGE]
        counts += load_days(bronze, warehouse, chunk, contracts, processed_at, at_once)
    return counts


def load_with_concurrent_backfill(
    bronze: BronzeSource,
    warehouse: Warehouse,
    contract: Contract,
    day: date,
    backfill_days: Sequence[date],
    processed_at: ProcessedAt = None,
) -> list[BatchCounts]:
    """Load a dataset's `day` and `backfill_days` concurrently, giving the daily load priority.

    Both prepare their merge from the same table snapshot. The daily load commits first, so it never
    has to retry, and the backfill then retries on top of it. Days with no ready marker are skipped.
    """
    backfill_prepared = Event()
    daily_finished = Event()

    def wait_for_daily_load() -> None:
        backfill_prepared.set()
        daily_finished.wait()

    def run_load(
        days: Sequence[date], gate: PreCommitCheck, done: Event
    ) -> list[BatchCounts]:
        try:
            ready_days = bronze.ready_days(days)
            return load_days(
                bronze, warehouse, ready_days, [contract], processed_at, gate=gate
            )
        finally:
            done.set()

    tasks = [
        ([day], backfill_prepared.wait, daily_finished),
        (backfill_days, wait_for_daily_load, backfill_prepared),
    ]
    daily_counts, backfill_counts = run_concurrently(
        warehouse.spark, lambda args: run_load(*args), tasks
    )
    return [*backfill_counts, *daily_counts]


def backfill(
    bronze: BronzeSource,
    warehouse: Warehouse,
    first: date,
    last: date,
    contracts: Sequence[Contract] = SHOP_CONTRACTS,
    processed_at: ProcessedAt = None,
    at_once: int = MAX_CONCURRENT_DATASETS,
) -> DataFrame:
    """Load the ready days from `first` to `last`, inclusive, without overwriting newer records.

    Returns one row per dataset and day with its `outcome` (LOADED, MISSING or NOT_READY), its batch
    counts, and `silver_rows`, the table's current row count for that event date.
    """
    days = date_range(first, last)
    ready_days = bronze.ready_days(days)
    loaded = load_days_in_chunks(
        bronze, warehouse, ready_days, contracts, processed_at, at_once
    )

    counts_by_key = {(batch.dataset, batch.load_id): batch for batch in loaded}
    requested_keys = [
        (contract.dataset, str(day)) for contract in contracts for day in days
    ]
    counts = [counts_by_key.get(key) or BatchCounts(*key) for key in requested_keys]
    counts_df = counts_to_dataframe(warehouse.spark, counts)
    outcome = (
        when(~col("batch_date").isin(ready_days), "NOT_READY")
        .when(col("input_rows") == 0, "MISSING")
        .otherwise("LOADED")
    )
    return (
        counts_df.withColumn("batch_date", col("load_id").cast("date"))
        .join(
            _count_stored_rows(warehouse, contracts, first, last),
            ["dataset", "batch_date"],
            "left",
        )
        .select(
            "dataset",
            "batch_date",
            outcome.alias("outcome"),
            "input_rows",
            "published_rows",
            "duplicate_rows",
            "quarantined_rows",
            zero_if_null("count").alias("silver_rows"),
        )
    )


def _count_stored_rows(
    warehouse: Warehouse, contracts: Sequence[Contract], first: date, last: date
) -> DataFrame:
    event_dates_df = union_by_name(
        df.select(dataset_name(contract), "event_date")
        for contract, df in warehouse.read_silver(contracts).items()
    )
    in_range_df = event_dates_df.filter(col("event_date").between(first, last))
    return in_range_df.groupBy("dataset", col("event_date").alias("batch_date")).count()
