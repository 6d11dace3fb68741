"""Match paid order events to payment captures within a time tolerance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from tillworks.contracts.shop import ORDERS, PAYMENTS
from tillworks.functions.times import utc_date
from tillworks.operators.frames import union_by_name
from tillworks.operators.lookup import Lookup
from tillworks.operators.standardize import get_valid_deliveries
from tillworks.operators.temporal import count_nearby
from tillworks.runtime import cached
from tillworks.sinks.table import get_distinct_partitions
from tillworks.sinks.warehouse import Warehouse
from tillworks.streaming.micro_batches import (
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    Trigger,
    for_each_batch,
)

MATCH_TOLERANCE = timedelta(minutes=30)

MATCH_SCHEMA = (
    "order_id string, paid_at timestamp, paid_date date, "
    "capture_count bigint, first_capture_at timestamp"
)


class PaymentMatcher:
    """Matches each paid event to the captures for the same order within `tolerance` of it.

    A stream-stream join would need a watermark, which drops late rows, and would produce every
    nearby event-capture pair for a hot order key. Instead, both event types are stored in the
    signals table, and each micro-batch recomputes the counts around its incoming events. Updated
    counts are appended and periodically merged with the earlier ones.
    """

    def __init__(
        self, warehouse: Warehouse, tolerance: timedelta = MATCH_TOLERANCE
    ) -> None:
        self.reach = tolerance
        self.matches = warehouse.table("live.payment_matches", ["paid_date"])
        self.signals = warehouse.table("live.payment_signals", ["event_date"])
        self._checkpoint = warehouse.path("streams.payment_matches")

    def start(
        self,
        orders: DataFrame,
        payments: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start matching the two raw streams, resuming from the checkpoint if one exists."""
        paid_events = get_valid_deliveries(orders, ORDERS).filter(
            col("order_status") == "PAID"
        )
        captures = get_valid_deliveries(payments, PAYMENTS).filter(
            col("payment_status") == "CAPTURED"
        )
        # A null payment_id identifies a paid event.
        signals = union_by_name(
            [
                paid_events.select("order_id", "event_time"),
                captures.select("order_id", "event_time", "payment_id"),
            ]
        ).withColumn("event_date", utc_date("event_time"))
        self.signals.create_if_absent(signals.schema)
        self.matches.create_if_absent(MATCH_SCHEMA)
        tables = [self.signals, (self.matches, _keep_max_capture_count)]
        return for_each_batch(signals, self.apply, self._checkpoint, tables, trigger)

    def apply(self, batch: MicroBatch) -> None:
        """Update the matches affected by a micro-batch and store its new signals."""
        if not batch.is_new_to(self.signals):
            return
        with cached(batch.rows), cached(self._with_neighbours(batch.rows)) as signals:
            if batch.is_new_to(self.matches):
                self.matches.append(self._matched(signals), batch.mark)
            self.signals.append(signals.filter("is_new").drop("is_new"), batch.mark)

    def read(self) -> DataFrame:
        """Return all paid events, flagging those with a matching capture as `confirmed`."""
        matches = _keep_max_capture_count(self.matches.read()).drop("paid_date")
        return matches.withColumn("confirmed", col("capture_count") > 0)

    def _with_neighbours(self, incoming_df: DataFrame) -> DataFrame:
        """Union incoming signals with nearby stored signals for the same orders and deduplicate.

        A new capture affects paid events within the tolerance, and recounting those needs every
        capture within the tolerance of them, so the partitions read cover twice the tolerance.
        """
        event_time = col("event_time")
        margin = lit(2 * self.reach)
        dates = sequence(utc_date(event_time - margin), utc_date(event_time + margin))
        partitions = get_distinct_partitions(
            incoming_df.select(explode(dates).alias("event_date")), ["event_date"]
        )
        order_lookup = Lookup(incoming_df.select("order_id").distinct(), ["order_id"])
        stored_df = order_lookup.join(
            self.signals.read(self.signals.version().only(partitions)), "left_semi"
        )
        combined_df = union_by_name(
            [incoming_df, stored_df.withColumn("stored", lit(True))]
        )
        return combined_df.groupBy(*incoming_df.columns).agg(
            (count("stored") == 0).alias("is_new")
        )

    def _matched(self, signals: DataFrame) -> DataFrame:
        is_paid_event = isnull("payment_id")
        paid_events = signals.filter(is_paid_event)
        captures = signals.filter(~is_paid_event)
        counts_df = count_nearby(
            paid_events, captures, ["order_id"], "event_time", self.reach
        )
        return counts_df.select(
            "order_id",
            col("event_time").alias("paid_at"),
            utc_date("event_time").alias("paid_date"),
            col("nearby_count").alias("capture_count"),
            col("first_nearby_at").alias("first_capture_at"),
        )


def _keep_max_capture_count(matches: DataFrame) -> DataFrame:
    """Keep the highest capture count and earliest capture time for each paid event.

    Captures are append-only, so the highest count is the correct one. This also makes it safe to
    undercount an event near the edge of the scanned date range, where some captures are not read.
    """
    return matches.groupBy("order_id", "paid_at", "paid_date").agg(
        F.max("capture_count").alias("capture_count"),
        F.min("first_capture_at").alias("first_capture_at"),
    )
