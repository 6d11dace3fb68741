"""Pause a dataset and its downstream marts during an incident without blocking other loads."""

from __future__ import annotations

from collections.abc import Callable, Collection
from copy import deepcopy
from datetime import date, datetime

from tillworks.contracts import Contract
from tillworks.functions.times import as_utc
from tillworks.jobs.backfill import load_days_in_chunks
from tillworks.operators.reconcile import BatchCounts
from tillworks.operators.standardize import ProcessedAt
from tillworks.plans.marts import MARTS
from tillworks.sinks.table import retried
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.bronze import BronzeSource

PAUSES_TABLE = "audit.pauses"


class PauseRegistry:
    """Tracks a warehouse's paused datasets and the resulting missed loads and mart refreshes.

    State is stored in the properties of an empty table, so it updates atomically and persists
    across runs. `paused` maps each dataset to its missed dates, and `behind` maps each mart to
    its first missed refresh time.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._table = warehouse.table(PAUSES_TABLE)

    @property
    def datasets(self) -> set[str]:
        """The names of the paused datasets."""
        return set(self._notes()["paused"])

    @property
    def marts_behind(self) -> dict[str, datetime]:
        """The first missed refresh time of each lagging mart."""
        return {
            mart: datetime.fromisoformat(ts)
            for mart, ts in self._notes()["behind"].items()
        }

    def pause(self, dataset: str) -> None:
        """Exclude `dataset` from daily runs until it is resumed."""
        self._change(lambda state: state["paused"].setdefault(dataset, []))

    def resume(
        self, bronze: BronzeSource, contract: Contract, processed_at: ProcessedAt = None
    ) -> list[BatchCounts]:
        """Backfill the missed dates that are marked ready, in order, then unpause the dataset.

        Downstream marts catch up in the next daily run in which all sources are fresh.
        """
        missed = sorted(
            map(date.fromisoformat, self._notes()["paused"].get(contract.dataset, ()))
        )
        days = bronze.ready_days(missed)
        counts = load_days_in_chunks(
            bronze, self._warehouse, days, [contract], processed_at
        )
        self._change(lambda state: state["paused"].pop(contract.dataset, None))
        return counts

    def note_run(self, day: date, refresh_time: datetime) -> None:
        """Record that a daily run skips the paused datasets and their downstream marts."""
        run_ts = as_utc(refresh_time).isoformat()

        def record_missed_run(state: dict) -> None:
            for dataset, days in state["paused"].items():
                state["paused"][dataset] = sorted({*days, day.isoformat()})
            for mart in MARTS:
                if any(source.dataset in state["paused"] for source in mart.sources):
                    state["behind"][mart.name] = min(
                        state["behind"].get(mart.name, run_ts), run_ts
                    )

        self._change(record_missed_run)

    def note_caught_up(self, marts: Collection[str]) -> None:
        """Record that `marts` have caught up on their missed refreshes."""
        self._change(lambda state: [state["behind"].pop(mart, None) for mart in marts])

    def _notes(self) -> dict:
        current = self._table.current()
        return {"paused": {}, "behind": {}} | deepcopy(
            current.properties if current else {}
        )

    @retried
    def _change(self, update_fn: Callable[[dict], object]) -> None:
        base = self._table.current() or self._table.blank("dataset string")
        old_state = self._notes()
        new_state = self._notes()
        update_fn(new_state)
        if new_state != old_state:
            self._table.commit(base.noting(new_state), "note")
