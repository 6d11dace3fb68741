"""Streaming jobs that replay the extracts in micro-batches until all input is processed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    expr,
    octet_length,
)

from tillworks.contracts import Contract, Datasets
from tillworks.contracts.shop import (
    INVENTORY_MOVEMENTS,
    ORDERS,
    PAYMENTS,
    SHIPMENTS,
    SHOP_CONTRACTS,
)
from tillworks.functions.times import timestamp_at_offset
from tillworks.jobs.backfill import load_days_in_chunks
from tillworks.operators.frames import union_by_name
from tillworks.operators.standardize import silver_rows
from tillworks.plans.current_state import event_columns
from tillworks.queries.loads import daily_load_time
from tillworks.queries.schedule import LAST_BATCH
from tillworks.reports.batches import read_silver_and_quarantine
from tillworks.runtime import run_concurrently
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.extracts import LOAD_DELAY, STREAM_RECORD_SCHEMA, ExtractSource
from tillworks.sources.replay import replay_as_stream
from tillworks.streaming.duplicates import DeduplicatedDeliveries, LatestDeliveries
from tillworks.streaming.inventory import StreamingInventoryMart
from tillworks.streaming.landing import (
    PARTITION_COLUMNS,
    LandedBronzeSource,
    land_records,
    read_landed,
)
from tillworks.streaming.matching import PaymentMatcher
from tillworks.streaming.monitors import ArrivalMonitor, StreamReconciler
from tillworks.streaming.silver import SilverStream

# Dataset-specific columns added to the common columns in the combined silver event listing.
LISTED_COLUMNS = {
    "orders": ("customer_email", "gross_amount AS amount"),
    "payments": ("amount",),
    "inventory_movements": ("quantity_delta AS quantity",),
    "shipments": ("promised_date",),
    "returns": ("refund_amount AS amount", "quantity"),
}


def _replay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    path = ExtractSource(spark, data_dir).path("stream_records")
    return replay_as_stream(spark, path, STREAM_RECORD_SCHEMA)


def _replay_deliveries(
    spark: SparkSession, data_dir: str, contract: Contract
) -> DataFrame:
    path = ExtractSource(spark, data_dir).bronze_path(contract)
    return replay_as_stream(spark, path, contract.read_schema)


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw stream records to bronze and count records and bytes per hourly partition."""
    warehouse = Warehouse.scratch(spark, "landing")
    bronze = warehouse.path("bronze")
    checkpoint = warehouse.path("streams.landing")
    land_records(
        _replay_records(spark, data_dir), SHOP_CONTRACTS, bronze, checkpoint
    ).awaitTermination()
    return (
        read_landed(spark, bronze)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("records"),
            count_distinct("record_id").alias("distinct_records"),
            F.sum(octet_length("payload")).alias("payload_bytes"),
        )
    )


def _list_events(datasets: Datasets, *extra_cols: str) -> DataFrame:
    events = union_by_name(
        df.select(
            *event_columns(contract),
            *map(expr, LISTED_COLUMNS[contract.dataset]),
            *extra_cols,
        )
        for contract, df in datasets.items()
    )
    return events.select(*events.drop(*extra_cols).columns, *extra_cols)


def landed_records_to_silver(
    spark: SparkSession, data_dir: str, day: date = LAST_BATCH
) -> DataFrame:
    """Land the stream, load one ready day from its hourly partitions and return all stored rows."""
    warehouse = Warehouse.scratch(spark, "landed")
    source = LandedBronzeSource(spark, warehouse.path("lake"))
    source.start(_replay_records(spark, data_dir), SHOP_CONTRACTS).awaitTermination()
    markers = ExtractSource(spark, data_dir).ready_markers().toArrow().to_pylist()
    run_concurrently(
        spark,
        lambda row: source.mark_ready(row["batch_date"], row["ready_at"]),
        markers,
    )
    prior_days = [
        marker["batch_date"] for marker in markers if marker["batch_date"] < day
    ]

    def load_prior_days(contract: Contract) -> None:
        bronze = source.batches(contract, prior_days)
        loaded_at = timestamp_at_offset("batch_date", LOAD_DELAY)
        warehouse.silver(contract).replace(
            silver_rows(bronze, contract, loaded_at, ["batch_date"])
        )

    run_concurrently(spark, load_prior_days, SHOP_CONTRACTS)
    load_days_in_chunks(
        source, warehouse, source.ready_days([day]), processed_at=daily_load_time()
    )
    stored = {
        contract: read_silver_and_quarantine(warehouse, contract)
        for contract in SHOP_CONTRACTS
    }
    events = _list_events(stored, "event_date", "processed_at", "dq_errors")
    return events.withColumn("dq_errors", coalesce("dq_errors", array()))


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw stream into the five silver tables, and list their events."""
    warehouse = Warehouse.scratch(spark, "stream-silver")
    SilverStream(warehouse, SHOP_CONTRACTS).start(
        _replay_records(spark, data_dir)
    ).awaitTermination()
    return _list_events(warehouse.read_silver(SHOP_CONTRACTS), "event_date")


def stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published, duplicate and quarantined stream record counts by arrival date."""
    reconciler = StreamReconciler(
        Warehouse.scratch(spark, "stream-accounts"), SHOP_CONTRACTS
    )
    reconciler.start(_replay_records(spark, data_dir)).awaitTermination()
    return reconciler.read()


def stream_freshness_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether events reach the stream within 15 minutes, per 15-minute window."""
    monitor = ArrivalMonitor(
        Warehouse.scratch(spark, "stream-arrivals"), SHOP_CONTRACTS
    )
    monitor.start(_replay_records(spark, data_dir)).awaitTermination()
    return monitor.read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the payment stream while keeping corrections."""
    sink = DeduplicatedDeliveries(Warehouse.scratch(spark, "stream-distinct"), PAYMENTS)
    sink.start(_replay_deliveries(spark, data_dir, PAYMENTS)).awaitTermination()
    return sink.read()


def stream_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed shipment event's latest version and how often the event was received."""
    sink = LatestDeliveries(Warehouse.scratch(spark, "stream-latest"), SHIPMENTS)
    sink.start(_replay_deliveries(spark, data_dir, SHIPMENTS)).awaitTermination()
    return sink.read()


def stream_inventory_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the inventory mart from the stream, retracting movements superseded by corrections."""
    inventory = StreamingInventoryMart(Warehouse.scratch(spark, "stream-inventory"))
    inventory.start(
        _replay_deliveries(spark, data_dir, INVENTORY_MOVEMENTS)
    ).awaitTermination()
    return inventory.read()


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each paid event in the order stream to payment captures within 30 minutes of it."""
    matcher = PaymentMatcher(Warehouse.scratch(spark, "stream-matches"))
    orders, payments = (
        _replay_deliveries(spark, data_dir, contract) for contract in (ORDERS, PAYMENTS)
    )
    matcher.start(orders, payments).awaitTermination()
    return matcher.read()
