"""Incrementally update the inventory mart from the inventory movement stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillworks.contracts.shop import INVENTORY_MOVEMENTS
from tillworks.operators.frames import union_by_name
from tillworks.operators.standardize import event_date, get_valid_deliveries
from tillworks.plans.marts import INVENTORY_POSITION
from tillworks.runtime import cached
from tillworks.sinks.warehouse import Warehouse
from tillworks.streaming.micro_batches import (
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    Trigger,
    read_entries_for_events,
    for_each_batch,
    is_new_key,
    with_batch_time,
)

POSITION_KEY = INVENTORY_POSITION.key
MEASURES = ("net_quantity_change", "movement_count")
POSITION_SCHEMA = (
    "movement_date date, location_id string, sku string, "
    "net_quantity_change bigint, movement_count bigint"
)


class StreamingInventoryMart:
    """Inventory mart maintained by appending the net deltas of each micro-batch.

    Spark's state store tracks each event's highest-precedence delivery and all its movement dates.
    A ledger records the entries posted for each event. It is read only when a correction arrives,
    pruned to those dates, to reverse the previous entry. Deltas are aggregated periodically.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.mart = warehouse.table("live.inventory_position", ["movement_date"])
        self.ledger = warehouse.table("live.inventory_bookings", ["movement_date"])
        self._checkpoint = warehouse.path("streams.inventory_bookings")

    def start(
        self, raw_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start processing raw movements, resuming from the checkpoint if one exists."""
        ledger_entry = struct(
            event_date(INVENTORY_MOVEMENTS).alias("movement_date"),
            "location_id",
            "sku",
            col("quantity_delta").cast("long").alias("net_quantity_change"),
            lit(1).cast("long").alias("movement_count"),
        )
        deliveries = get_valid_deliveries(raw_df, INVENTORY_MOVEMENTS).withColumn(
            "booking", ledger_entry
        )
        events = with_batch_time(deliveries).groupBy("event_id")
        events = events.agg(
            F.max(struct(*INVENTORY_MOVEMENTS.precedence, "booking")).booking.alias(
                "winner"
            ),
            (F.min("booking") != F.max("booking")).alias("is_disputed"),
            collect_set("booking.movement_date").alias("dates"),
            is_new_key().alias("is_new"),
        )
        self.mart.create_if_absent(POSITION_SCHEMA)
        self.ledger.create_if_absent(f"event_id string, {POSITION_SCHEMA}")
        tables = [self.ledger, (self.mart, _aggregate_net_position)]
        return for_each_batch(
            events, self.apply, self._checkpoint, tables, trigger, "update"
        )

    def apply(self, batch: MicroBatch) -> None:
        """Apply a micro-batch's new and corrected events to the mart and the ledger."""
        if not batch.is_new_to(self.ledger):
            batch.skip()
            return
        with cached(batch.rows) as events:
            corrected = events.filter("is_disputed AND NOT is_new")
            reversals = read_entries_for_events(corrected, ["event_id"], self.ledger)
            reversals = reversals.withColumns({name: -col(name) for name in MEASURES})
            deltas = union_by_name(
                [corrected.select("event_id", "winner.*"), reversals]
            )
            new_entries = events.filter("is_new").select("event_id", "winner.*")
            entries = union_by_name(
                [new_entries, _aggregate_net_position(deltas, "event_id")]
            )
            if batch.is_new_to(self.mart):
                self.mart.append(_aggregate_net_position(entries), batch.mark)
            self.ledger.append(entries, batch.mark)

    def read(self) -> DataFrame:
        """Return net inventory positions as of the last micro-batch."""
        return _aggregate_net_position(self.mart.read())


def _aggregate_net_position(bookings: DataFrame, *by: str) -> DataFrame:
    totals = bookings.groupBy(*by, *POSITION_KEY).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    return totals.filter("movement_count != 0 OR net_quantity_change != 0")
