"""Commands that run Structured Streaming jobs over a folder of Parquet records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.cli.options import (
    BRONZE_OPTION,
    CATALOG_OPTIONS,
    CONTRACT_OPTION,
    REGISTRY_OPTIONS,
    WAREHOUSE_OPTION,
    Call,
    command,
    option,
)
from tillworks.contracts import Contract
from tillworks.contracts.shop import INVENTORY_MOVEMENTS, ORDERS, PAYMENTS
from tillworks.operators.payloads import parse_payloads
from tillworks.sources.extracts import STREAM_RECORD_SCHEMA
from tillworks.streaming.duplicates import DeduplicatedDeliveries, LatestDeliveries
from tillworks.streaming.inventory import StreamingInventoryMart
from tillworks.streaming.landing import LandedBronzeSource
from tillworks.streaming.matching import PaymentMatcher
from tillworks.streaming.micro_batches import AVAILABLE_NOW_TRIGGER, Trigger
from tillworks.streaming.monitors import ArrivalMonitor, StreamReconciler
from tillworks.streaming.silver import SilverStream

STREAM_OPTIONS = (
    option(
        "--input", required=True, help="folder in which Parquet files of records appear"
    ),
    option(
        "--every",
        help="run on at this interval, such as '1 minute'; otherwise just catch up",
    ),
    option(
        "--files-per-batch",
        type=int,
        default=1000,
        help="the most that a micro-batch takes",
    ),
)


@command(*STREAM_OPTIONS, BRONZE_OPTION, REGISTRY_OPTIONS)
def stream_landing(call: Call) -> None:
    """Stream all records into bronze unmodified."""
    landing = LandedBronzeSource(call.spark, call.lake)
    landing.start(
        _read_record_stream(call), call.contracts, _get_trigger(call)
    ).awaitTermination()


@command(*STREAM_OPTIONS, WAREHOUSE_OPTION, CATALOG_OPTIONS, REGISTRY_OPTIONS)
def stream_silver(call: Call) -> None:
    """Stream records into the silver tables."""
    job = SilverStream(call.warehouse, call.contracts)
    job.start(_read_record_stream(call), _get_trigger(call)).awaitTermination()


@command(*STREAM_OPTIONS, WAREHOUSE_OPTION, REGISTRY_OPTIONS)
def stream_accounts(call: Call) -> None:
    """Reconcile input records against published, duplicate and quarantined counts."""
    job = StreamReconciler(call.warehouse, call.contracts)
    job.start(_read_record_stream(call), _get_trigger(call)).awaitTermination()
    call.deliver(job.read())


@command(*STREAM_OPTIONS, WAREHOUSE_OPTION, REGISTRY_OPTIONS)
def stream_arrivals(call: Call) -> None:
    """Count late-arriving records per 15-minute window."""
    job = ArrivalMonitor(call.warehouse, call.contracts)
    job.start(_read_record_stream(call), _get_trigger(call)).awaitTermination()
    call.deliver(job.read())


@command(*STREAM_OPTIONS, WAREHOUSE_OPTION, CONTRACT_OPTION)
def stream_distinct(call: Call) -> None:
    """Store a dataset's records with exact duplicates removed."""
    job = DeduplicatedDeliveries(call.warehouse, call.contract)
    job.start(
        _read_event_stream(call, call.contract), _get_trigger(call)
    ).awaitTermination()
    call.deliver(job.read())


@command(*STREAM_OPTIONS, WAREHOUSE_OPTION, CONTRACT_OPTION)
def stream_latest(call: Call) -> None:
    """Store the latest version of each event in a dataset."""
    job = LatestDeliveries(call.warehouse, call.contract)
    job.start(
        _read_event_stream(call, call.contract), _get_trigger(call)
    ).awaitTermination()
    call.deliver(job.read())


@command(*STREAM_OPTIONS, WAREHOUSE_OPTION)
def stream_inventory(call: Call) -> None:
    """Update the inventory mart from the stream of inventory movements."""
    job = StreamingInventoryMart(call.warehouse)
    job.start(
        _read_event_stream(call, INVENTORY_MOVEMENTS), _get_trigger(call)
    ).awaitTermination()
    call.deliver(job.read())


@command(*STREAM_OPTIONS, WAREHOUSE_OPTION)
def stream_matches(call: Call) -> None:
    """Match orders reported as paid to their payment captures."""
    job = PaymentMatcher(call.warehouse)
    orders_df = _read_event_stream(call, ORDERS)
    payments_df = _read_event_stream(call, PAYMENTS)
    job.start(orders_df, payments_df, _get_trigger(call)).awaitTermination()
    call.deliver(job.read())


def _read_record_stream(call: Call) -> DataFrame:
    reader = call.spark.readStream.schema(STREAM_RECORD_SCHEMA)
    return reader.option("maxFilesPerTrigger", call.files_per_batch).parquet(call.input)


def _read_event_stream(call: Call, contract: Contract) -> DataFrame:
    return parse_payloads(
        _read_record_stream(call).filter(col("dataset") == contract.dataset), contract
    )


def _get_trigger(call: Call) -> Trigger:
    return {"processingTime": call.every} if call.every else AVAILABLE_NOW_TRIGGER
