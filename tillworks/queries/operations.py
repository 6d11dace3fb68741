"""Operational queries: batch audits, alerts, completeness, freshness, latency and capacity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.contracts import Field
from tillworks.contracts.shop import (
    INVENTORY_MOVEMENTS,
    ORDERS,
    PAYMENTS,
    SHOP_CONTRACTS,
)
from tillworks.jobs.backfill import load_days
from tillworks.jobs.load import by_day, with_weekly_load_id, load_batches
from tillworks.operators.frames import union_by_name
from tillworks.operators.parity import LoadOutput, compare_outputs
from tillworks.operators.standardize import split_batch, get_valid_deliveries
from tillworks.queries.schedule import (
    CHECK_TIME,
    FIRST_BATCH,
    LAST_BATCH,
    LOAD_TIME,
    REFRESH_TIME,
)
from tillworks.reports import batches, capacity, files, health, timeliness
from tillworks.runtime import new_scratch_path, run_concurrently
from tillworks.sinks.table import get_distinct_partitions
from tillworks.sinks.warehouse import Warehouse
from tillworks.sinks.writes import delete_insert
from tillworks.sources.bronze import BronzeFolders
from tillworks.sources.extracts import ExtractSource


def batch_metrics_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return row count reconciliation metrics per dataset and daily batch."""
    audit_table = Warehouse.scratch(spark, "audit").table("audit.batch_metrics")
    metrics = batches.batch_metrics(ExtractSource(spark, data_dir).all_bronze())
    delete_insert(audit_table, metrics, ["dataset", "batch_date"])
    return audit_table.read()


def quarantine_rate_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarantine rates per batch and alert when two consecutive batches exceed 0.5%."""
    return batches.quarantine_rate_alerts(ExtractSource(spark, data_dir).all_bronze())


def shadow_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run order and payment loads to reconcile published, duplicate and quarantined amounts."""
    extracts = ExtractSource(spark, data_dir)
    return union_by_name(
        batches.shadow_totals(
            extracts.bronze(contract), contract, "currency", amount_col
        )
        for contract, amount_col in ((ORDERS, "gross_amount"), (PAYMENTS, "amount"))
    )


def merge_action_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates, ignored retries and partition moves per daily silver orders merge."""
    extracts = ExtractSource(spark, data_dir)
    return batches.merge_actions_by_batch(
        extracts.stored_orders(), extracts.bronze(ORDERS), ORDERS
    )


def output_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly incremental loads of inventory movements with a single full load."""
    contract = INVENTORY_MOVEMENTS
    bronze = ExtractSource(spark, data_dir).bronze(contract)
    weekly = with_weekly_load_id(bronze)
    warehouse = Warehouse.scratch(spark, "parity")
    silver = warehouse.silver(contract)
    quarantine = warehouse.quarantine(contract)
    for (week,) in sorted(get_distinct_partitions(weekly, ["load_id"])):
        week_df = weekly.filter(col("load_id") == week)
        load_batches(week_df, contract, silver.merge, quarantine, LOAD_TIME)
    baseline = LoadOutput(*split_batch(bronze, contract, LOAD_TIME))
    candidate = LoadOutput(silver.read(), quarantine.read())
    return compare_outputs(baseline, candidate, ["event_date"], "quantity_delta")


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each silver table, if loaded on arrival, is fresh enough to publish marts."""
    # Deduplication always keeps an event's latest valid delivery, so it can be skipped here.
    loaded_on_arrival = {
        contract: get_valid_deliveries(df, contract).select(
            col(contract.sequence).alias("processed_at")
        )
        for contract, df in ExtractSource(spark, data_dir).all_bronze().items()
    }
    return timeliness.freshness(loaded_on_arrival, CHECK_TIME)


def _load_ready_days(extracts: ExtractSource, warehouse: Warehouse) -> None:
    days = [marker.batch_date for marker in extracts.ready_markers().collect()]
    load_days(extracts, warehouse, days, processed_at=LOAD_TIME)


def service_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the days marked ready on top of the stored orders and check each table's SLOs."""
    extracts = ExtractSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "health")
    warehouse.silver(ORDERS).replace(extracts.stored_orders())
    _load_ready_days(extracts, warehouse)
    return health.service_objectives(warehouse, SHOP_CONTRACTS, REFRESH_TIME)


def load_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the days marked ready and check each batch for rows missing from the warehouse."""
    extracts = ExtractSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "completeness")
    _load_ready_days(extracts, warehouse)
    landed = {contract: by_day(df) for contract, df in extracts.all_bronze().items()}
    return health.load_completeness(landed, warehouse)


def publication_availability(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_BATCH,
    last: date = LAST_BATCH,
) -> DataFrame:
    """Compare each dataset's monthly share of on-time daily batches with the 99.9% SLO."""
    extracts = ExtractSource(spark, data_dir)
    return files.availability(
        extracts.all_bronze(), extracts.ready_markers(), first, last
    )


def look_back_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event lateness in days and what each mart's three-day lookback window misses."""
    return timeliness.lateness_in_days(ExtractSource(spark, data_dir).all_silver())


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of event-to-arrival and arrival-to-silver latency."""
    return timeliness.exact_latencies(ExtractSource(spark, data_dir).all_silver())


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per dataset and week. Cheap enough to run often."""
    return timeliness.estimated_latencies(ExtractSource(spark, data_dir).all_bronze())


def ready_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze partitioned by dataset and day, and summarise only the days marked ready."""
    extracts = ExtractSource(spark, data_dir)
    bronze = BronzeFolders(spark, new_scratch_path(spark, "bronze"), "parquet")
    contracts = [
        contract.with_field(Field("file_id", "long")) for contract in SHOP_CONTRACTS
    ]
    run_concurrently(spark, lambda c: bronze.land(c, extracts.bronze(c)), contracts)
    markers = extracts.ready_markers().toArrow().to_pylist()
    run_concurrently(
        spark,
        lambda row: bronze.mark_ready(row["batch_date"], row["ready_at"]),
        markers,
    )
    return files.ready_batches(bronze, contracts)


def backfill_missing_batches(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 3, 1),
    last: date = date(2025, 4, 8),
) -> DataFrame:
    """List the days in a planned backfill that are missing from bronze or not marked ready."""
    extracts = ExtractSource(spark, data_dir)
    markers = extracts.ready_markers()
    manifest = extracts.manifest()
    return files.find_missing_batches(
        extracts.all_bronze(), markers, manifest, first, last
    )


def manifest_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's per-file row counts with its manifest."""
    extracts = ExtractSource(spark, data_dir)
    return files.check_manifest(extracts.all_bronze(), extracts.manifest())


def compaction_report(
    spark: SparkSession, data_dir: str, most_small_files: int = 10
) -> DataFrame:
    """List daily bronze partitions with too many small files, and their target file counts."""
    manifest = ExtractSource(spark, data_dir).manifest()
    return files.compaction_plan(manifest, files.BATCH_KEYS, most_small_files)


def hot_shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stream shard's daily volume, peak per-second throughput and hottest key."""
    return capacity.shard_load(ExtractSource(spark, data_dir).stream_records())


def arrival_delay_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when all of a shard's records were over 5 minutes late; alarm after 15."""
    return timeliness.delayed_periods(
        ExtractSource(spark, data_dir).stream_records(), SHOP_CONTRACTS
    )


def shard_capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shards needed at each day's peak and whether any key exceeded a shard's capacity."""
    return capacity.shards_needed(ExtractSource(spark, data_dir).stream_records())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key values in at least 1% of a bronze table's rows, using approximate counts."""
    return capacity.frequent_values(ExtractSource(spark, data_dir).all_bronze())
