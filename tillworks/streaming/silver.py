"""Load the raw event stream into the silver tables using the same rules as the batch load."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillworks.contracts import Contract
from tillworks.jobs.load import STREAM_AUDIT_TABLE, audit_rows, load_batch
from tillworks.operators.payloads import is_routed, parse_payloads
from tillworks.operators.reconcile import BatchCounts
from tillworks.runtime import cached, run_concurrently
from tillworks.sinks.quarantine import Quarantine
from tillworks.sinks.warehouse import Warehouse
from tillworks.streaming.micro_batches import (
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    Trigger,
    for_each_batch,
)

# Unrouted payloads have no contract to identify PII fields, so they stay in the raw zone.
UNROUTED_TABLE = "bronze.unrouted"


class _StreamQuarantine(Quarantine):
    """Quarantine that treats a stream as one load and appends each micro-batch idempotently.

    A partition per micro-batch would accumulate without bound, as compaction never merges across
    partitions.
    """

    def __init__(
        self, warehouse: Warehouse, contract: Contract, batch: MicroBatch
    ) -> None:
        super().__init__(warehouse.spark, warehouse.quarantine_path(contract), contract)
        self._batch = batch

    def commit(self, load_ids: Collection[str], folders: Sequence[str]) -> None:
        if self._batch.is_new_to(self.table):
            self._swap((), folders, self._batch.mark)


@dataclass(frozen=True)
class SilverStream:
    """Routes, parses and loads stream records, with the same result as a single batch load."""

    warehouse: Warehouse
    contracts: Sequence[Contract]

    def start(
        self, records: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start loading `records`, resuming from the checkpoint if one exists."""
        tables = [
            *map(self.warehouse.table, (UNROUTED_TABLE, STREAM_AUDIT_TABLE)),
            *(self.warehouse.silver(contract).table for contract in self.contracts),
            *(self.warehouse.quarantine(contract).table for contract in self.contracts),
        ]
        checkpoint = self.warehouse.path("streams.silver")
        return for_each_batch(records, self.apply, checkpoint, tables, trigger)

    def apply(self, batch: MicroBatch) -> None:
        """Load one micro-batch. Its audit counts are committed last to mark it as complete."""
        audit_table = self.warehouse.table(STREAM_AUDIT_TABLE)
        if not batch.is_new_to(audit_table):
            return
        spark = batch.rows.sparkSession
        unrouted_table = self.warehouse.table(UNROUTED_TABLE)
        with cached(batch.rows):
            route = when(is_routed(self.contracts), col("dataset"))
            routes = {row[0] for row in batch.rows.select(route).distinct().collect()}
            if None in routes and batch.is_new_to(unrouted_table):
                unrouted_table.append(batch.rows.filter(route.isNull()), batch.mark)
            present_contracts = [
                contract for contract in self.contracts if contract.dataset in routes
            ]
            counts = run_concurrently(
                spark, partial(self._load, batch), present_contracts
            )
        absent_contracts = (
            contract for contract in self.contracts if contract not in present_contracts
        )
        counts += [
            BatchCounts(contract.dataset, batch.load_id)
            for contract in absent_contracts
        ]
        audit_table.append(audit_rows(spark, counts), batch.mark)

    def _load(self, batch: MicroBatch, contract: Contract) -> BatchCounts:
        silver = self.warehouse.silver(contract)
        quarantine = _StreamQuarantine(self.warehouse, contract, batch)

        def upsert_to_silver(df: DataFrame) -> None:
            if batch.is_new_to(silver.table):
                silver.merge(df, any_order=True, properties=batch.mark)

        records = batch.rows.filter(col("dataset") == contract.dataset)
        with cached(parse_payloads(records, contract)) as raw_df:
            counts = load_batch(
                raw_df, batch.stream, contract, upsert_to_silver, quarantine
            )
        return replace(counts, load_id=batch.load_id)
