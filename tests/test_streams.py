"""Tests that stream output after restarts and micro-batch retries matches an uninterrupted run."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tests.comparing import values
from tests.conftest import settings_changed
from tests.events import (
    Row,
    at,
    day,
    frame,
    movement,
    order,
    payment,
    make_stream_record,
    shipment,
)
from tillworks.contracts.shop import INVENTORY_MOVEMENTS, ORDERS, PAYMENTS, SHIPMENTS
from tillworks.operators.frames import literal_frame
from tillworks.sinks.table import VersionedTable
from tillworks.sources.extracts import STREAM_RECORD_SCHEMA
from tillworks.sources.replay import replay_as_stream
from tillworks.streaming import monitors
from tillworks.streaming.duplicates import DeduplicatedDeliveries, LatestDeliveries
from tillworks.streaming.inventory import StreamingInventoryMart
from tillworks.streaming.landing import land_records, read_landed
from tillworks.streaming.matching import PaymentMatcher
from tillworks.streaming.micro_batches import COMPACT_EVERY_SETTING, MicroBatch
from tillworks.streaming.monitors import ArrivalMonitor, StreamReconciler
from tillworks.streaming.silver import STREAM_AUDIT_TABLE, UNROUTED_TABLE, SilverStream


class MicroBatchSource:
    """File-based streaming source to which tests append one Parquet file per micro-batch."""

    def __init__(self, spark, folder, schema: StructType | str) -> None:
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def send(self, *rows: Row) -> None:
        frame(self.spark, rows, self.schema).coalesce(1).write.parquet(
            self.folder, mode="append"
        )

    @property
    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(self.folder)


@pytest.fixture
def feed(spark, tmp_path) -> Callable[[StructType | str], MicroBatchSource]:
    source_ids = itertools.count()
    return lambda schema: MicroBatchSource(
        spark, tmp_path / f"feed-{next(source_ids)}", schema
    )


@pytest.fixture
def catch_up_despite_crash(
    monkeypatch,
) -> Callable[[Callable[[], StreamingQuery]], None]:
    """Return a runner that fails a query right after its first table commit, then restarts it."""
    original_commit = VersionedTable.commit

    def run_with_restart(start_query: Callable[[], StreamingQuery]) -> None:
        commit_counter = itertools.count()

        def commit_then_fail_once(table, state, operation):
            version = original_commit(table, state, operation)
            if next(commit_counter) == 0:
                raise ConnectionError("made-up outage")
            return version

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="outage"
        ):
            patch.setattr(VersionedTable, "commit", commit_then_fail_once)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_restart


def test_landing_preserves_all_raw_records(spark, feed, tmp_path):
    source = feed(STREAM_RECORD_SCHEMA)
    bronze_path = str(tmp_path / "bronze")
    # Synthetic malformed record: truncated JSON containing a newline.
    malformed = make_stream_record(1, "orders", '{"é\n')
    for rows in (
        [malformed, make_stream_record(2, "Orders", "x")],
        [malformed, make_stream_record(3, None, "", at(1))],
    ):
        source.send(*rows)
        land_records(
            source.stream, [ORDERS], bronze_path, f"{bronze_path}-progress"
        ).awaitTermination()
    columns = ("record_id", "label", "payload", "dataset", "event_date", "hour")
    assert values(read_landed(spark, bronze_path), *columns) == [
        *[(1, "orders", '{"é\n', "orders", day(0), 9)] * 2,
        (2, "Orders", "x", "unrouted", day(0), 9),
        (3, None, "", "unrouted", day(1), 0),
    ]


def test_silver_converges_regardless_of_arrival_order(
    warehouse, feed, catch_up_despite_crash
):
    source = feed(STREAM_RECORD_SCHEMA)

    def start_query():
        return SilverStream(warehouse, [ORDERS, PAYMENTS]).start(source.stream)

    source.send(
        make_stream_record(1, "orders", order("tie", store_id="Z")),
        make_stream_record(2, "orders", "cut off"),
    )
    start_query().awaitTermination()
    source.send(
        make_stream_record(3, "orders", order("tie", store_id="A")),
        make_stream_record(4, "orders", order("bad", currency="XXX")),
        make_stream_record(5, "payments", payment("new")),
        make_stream_record(6, "coupons", "{}"),
    )
    catch_up_despite_crash(start_query)

    assert values(warehouse.silver(ORDERS).read(), "event_id", "store_id") == [
        ("tie", "Z")
    ]
    assert values(warehouse.silver(PAYMENTS).read(), "event_id") == ["new"]
    assert values(warehouse.quarantine(ORDERS).read(), "event_id") == [None, "bad"]
    assert values(warehouse.table(UNROUTED_TABLE).read(), "record_id") == [6]
    assert sum(values(warehouse.table(STREAM_AUDIT_TABLE).read(), "input_rows")) == 5


def test_batch_retry_does_not_duplicate_quarantined_rows(spark, warehouse, monkeypatch):
    def simulate_outage(*_):
        raise ConnectionError("made-up outage")

    stream = SilverStream(warehouse, [ORDERS])
    batch = MicroBatch(
        frame(
            spark, [make_stream_record(1, "orders", "cut off")], STREAM_RECORD_SCHEMA
        ),
        "a",
        0,
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("tillworks.streaming.silver.audit_rows", simulate_outage)
        stream.apply(batch)
    stream.apply(batch)
    assert warehouse.quarantine(ORDERS).read().count() == 1


def test_stream_compacts_output_tables_and_continues(spark, warehouse, feed):
    source = feed(STREAM_RECORD_SCHEMA)
    tables = (warehouse.silver(ORDERS).table, warehouse.quarantine(ORDERS).table)
    tables += (warehouse.table(STREAM_AUDIT_TABLE),)
    with settings_changed(spark, {COMPACT_EVERY_SETTING: 2}):
        for event_id in "abc":
            source.send(
                make_stream_record(1, "orders", order(event_id)),
                make_stream_record(2, "orders", "cut off"),
            )
            SilverStream(warehouse, [ORDERS]).start(source.stream).awaitTermination()
    assert {
        (table.read().count(), len(table.read().inputFiles())) for table in tables
    } == {(3, 2)}


def test_event_counts_as_published_on_earliest_arrival_date(
    warehouse, feed, catch_up_despite_crash
):
    source = feed(STREAM_RECORD_SCHEMA)
    reconciler = StreamReconciler(warehouse, [ORDERS])
    source.send(
        make_stream_record(1, "orders", order("a"), at(1)),
        make_stream_record(2, "orders", "cut off", at(1)),
    )
    reconciler.start(source.stream).awaitTermination()
    source.send(*[make_stream_record(3, "orders", order("a"), at(0))] * 2)
    catch_up_despite_crash(
        lambda: StreamReconciler(warehouse, [ORDERS]).start(source.stream)
    )
    assert values(reconciler.read()) == [
        ("orders", day(0), 2, 1, 1, 0, True),
        ("orders", day(1), 2, 0, 1, 1, True),
    ]


def test_reconciliation_failure_stops_stream(spark, warehouse, feed, monkeypatch):
    unbalanced_df = literal_frame(
        spark, [("orders", day(0), 2, 1, 0, 0, "")], monitors.ENTRY_SCHEMA
    )
    monkeypatch.setattr(monitors, "_entries", lambda *_: unbalanced_df)
    source = feed(STREAM_RECORD_SCHEMA)
    reconciler = StreamReconciler(warehouse, [ORDERS])
    source.send(make_stream_record(1, "orders", order("a")))
    with pytest.raises(StreamingQueryException, match="unaccounted for"):
        reconciler.start(source.stream).awaitTermination()
    assert reconciler.read().isEmpty()


def test_arrivals_are_counted_once_regardless_of_lateness(
    warehouse, feed, catch_up_despite_crash
):
    source = feed(STREAM_RECORD_SCHEMA)
    monitor = ArrivalMonitor(warehouse, [ORDERS])
    on_time_record = make_stream_record(
        1, "orders", order("a", event_time=at(seconds=1)), at(minutes=15)
    )
    source.send(on_time_record, make_stream_record(2, "orders", "cut off", at(days=30)))
    monitor.start(source.stream).awaitTermination()
    source.send(
        on_time_record,
        make_stream_record(3, "orders", order("b", event_time=at()), at(minutes=15)),
    )
    catch_up_despite_crash(
        lambda: ArrivalMonitor(warehouse, [ORDERS]).start(source.stream)
    )
    assert values(monitor.read()) == [
        ("orders", at(minutes=15), 2, 0, 1, 900.0, False),
        ("orders", at(days=30), 1, 1, 0, None, True),
    ]


def test_drops_exact_duplicates_and_keeps_corrections(warehouse, feed):
    class FailingSink(DeduplicatedDeliveries):
        def apply(self, batch):
            super().apply(batch)
            raise ConnectionError("made-up outage")

    payments = feed(PAYMENTS.read_schema)
    sink = DeduplicatedDeliveries(warehouse, PAYMENTS)
    payments.send(
        payment("a"), payment("a"), payment("far-ahead", event_time=at(400)), {}
    )
    sink.start(payments.stream).awaitTermination()
    payments.send(payment("a"), payment("a", amount=Decimal("1.00")))
    with pytest.raises(StreamingQueryException, match="outage"):
        FailingSink(warehouse, PAYMENTS).start(payments.stream).awaitTermination()
    files_before_retry = set(sink.read().inputFiles())
    payments.send(payment("a"), payment("a", amount=Decimal("1.00")))
    sink.start(payments.stream).awaitTermination()
    assert values(sink.read(), "event_id", "amount") == [
        ("a", 1),
        ("a", 90),
        ("far-ahead", 90),
    ]
    assert set(sink.read().inputFiles()) == files_before_retry


def test_stale_redelivery_only_increments_delivery_count(
    warehouse, feed, catch_up_despite_crash
):
    shipments = feed(SHIPMENTS.read_schema)
    sink = LatestDeliveries(warehouse, SHIPMENTS)
    shipments.send(
        shipment("a", carrier="new", ingested_at=at(2)), shipment("untouched")
    )
    sink.start(shipments.stream).awaitTermination()
    shipments.send(shipment("a", carrier="old", promised_date=day(1)))
    catch_up_despite_crash(
        lambda: LatestDeliveries(warehouse, SHIPMENTS).start(shipments.stream)
    )
    assert sink.changes.read().count() == 3

    sink.squash()
    assert sink.changes.read().count() == 2
    shipments.send(shipment("a", carrier="old"))
    sink.start(shipments.stream).awaitTermination()
    assert values(
        sink.read(), "event_id", "carrier", "promised_date", "deliveries"
    ) == [
        ("a", "new", None, 3),
        ("untouched", "Swift", None, 1),
    ]


def test_correction_retracts_previous_movement(warehouse, feed, catch_up_despite_crash):
    movements = feed(INVENTORY_MOVEMENTS.read_schema)
    inventory = StreamingInventoryMart(warehouse)
    movements.send(
        movement("moved", sku="wrong", quantity_delta=-(2**31)), movement("stays")
    )
    inventory.start(movements.stream).awaitTermination()
    movements.send(
        movement("moved", event_time=at(3), ingested_at=at(4), quantity_delta=5),
        movement("stays", ingested_at=at(), quantity_delta=99),
    )
    catch_up_despite_crash(
        lambda: StreamingInventoryMart(warehouse).start(movements.stream)
    )
    assert values(inventory.read()) == [
        (day(0), "ST-1", "SKU-1", -1, 1),
        (day(3), "ST-1", "SKU-1", 5, 1),
    ]


def test_mart_appends_batch_deltas_until_compaction(spark, warehouse, feed):
    movements = feed(INVENTORY_MOVEMENTS.read_schema)
    inventory = StreamingInventoryMart(warehouse)
    initial_rows = [movement(f"m{n}", sku=f"SKU-{n}") for n in range(50)]
    correction = movement("m1", quantity_delta=4)
    row_counts = []
    with settings_changed(spark, {COMPACT_EVERY_SETTING: 3}):
        for rows in (initial_rows, [movement("new"), initial_rows[7]], [correction]):
            movements.send(*rows)
            inventory.start(movements.stream).awaitTermination()
            row_counts.append(inventory.mart.read().count())
    assert row_counts == [50, 51, 50]
    assert values(inventory.read().filter("sku = 'SKU-1'")) == [
        (day(0), "ST-1", "SKU-1", 3, 2)
    ]


def test_late_capture_matches_paid_order_across_midnight(
    warehouse, feed, catch_up_despite_crash
):
    orders = feed(ORDERS.read_schema)
    payments = feed(PAYMENTS.read_schema)

    def start_query():
        return PaymentMatcher(warehouse).start(orders.stream, payments.stream)

    paid_at = at(days=1, minutes=10)
    orders.send(
        order("a", order_id="O-1", event_time=paid_at), order("b", order_id="unpaid")
    )
    payments.send(payment("after", event_time=at(days=1, minutes=40)))
    start_query().awaitTermination()
    payments.send(
        payment("after", event_time=at(days=1, minutes=40)),
        payment("before", event_time=at(days=1, minutes=-20)),
        payment("too-early", event_time=at(days=1, minutes=-20, seconds=-0.001)),
    )
    catch_up_despite_crash(start_query)
    assert values(PaymentMatcher(warehouse).read()) == [
        ("O-1", paid_at, 2, at(days=1, minutes=-20), True),
        ("unpaid", at(hours=8), 0, None, False),
    ]


@pytest.mark.parametrize("files", [1, 4])
def test_replay_emits_all_rows_across_multiple_micro_batches(spark, tmp_path, files):
    spark.range(10, numPartitions=files).write.parquet(str(tmp_path / "stored"))
    batches = []
    writer = replay_as_stream(spark, str(tmp_path / "stored"), "id long").writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(values(batch_df, "id"))
    )
    checkpoint_path = str(tmp_path / "progress")
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_path
    ).awaitTermination()
    assert len(batches) >= 3
    assert sorted(itertools.chain(*batches)) == list(range(10))
