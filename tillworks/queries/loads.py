"""Bronze-to-silver loads: single batches, merges, backfills and daily runs."""

from __future__ import annotations

from datetime import date, datetime
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from tillworks.contracts import Contract, parse_contract
from tillworks.contracts.shop import (
    INVENTORY_MOVEMENTS,
    ORDERS,
    PAYMENTS,
    RETURNS,
    SHIPMENTS,
    SHOP_CONTRACTS,
)
from tillworks.files import Folder
from tillworks.functions.times import DAY, timestamp_at_offset, date_range
from tillworks.functions.totals import MONEY_TOTAL_TYPE, money_total
from tillworks.jobs.backfill import backfill, load_with_concurrent_backfill
from tillworks.jobs.daily import run_day
from tillworks.jobs.load import load_files
from tillworks.jobs.marts import MaterializedMart
from tillworks.jobs.pauses import PauseRegistry
from tillworks.jobs.sign_off import sign_off_backfill
from tillworks.operators.frames import literal_frame, union_by_name
from tillworks.operators.payloads import is_routed
from tillworks.operators.reconcile import COUNT_COLUMNS, BatchCounts, is_reconciled
from tillworks.plans.current_state import dataset_name
from tillworks.plans.marts import MARTS
from tillworks.plans.staging import stage
from tillworks.queries.schedule import (
    BUILD_TIME,
    FIRST_BATCH,
    LAST_BATCH,
    LOAD_TIME,
    REFRESH_TIME,
    SIGN_OFF_TIME,
)
from tillworks.reports.batches import read_silver_and_quarantine
from tillworks.runtime import run_concurrently
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.extracts import LOAD_DELAY, ExtractSource

CONTROL_TOTALS = {mart.name: mart.control_total for mart in MARTS}


def _load_extract(spark: SparkSession, data_dir: str, contract: Contract) -> DataFrame:
    """Load a full bronze table into a silver directory as one batch and return the silver rows."""
    warehouse = Warehouse.scratch(spark, contract.dataset)
    silver = warehouse.silver(contract)
    load_files(
        spark,
        contract,
        ExtractSource(spark, data_dir).bronze_path(contract),
        warehouse.quarantine_path(contract),
        silver_path=silver.table.path,
        input_format="parquet",
        load_id="history",
        processed_at=LOAD_TIME,
    )
    return silver.read()


def bronze_to_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid orders into silver, deduplicated to the latest record per event."""
    return _load_extract(spark, data_dir, ORDERS)


def bronze_to_silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid payments into silver, deduplicated to the latest record per event."""
    return _load_extract(spark, data_dir, PAYMENTS)


def bronze_to_silver_inventory_movements(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Load valid inventory movements into silver, deduplicated to the latest record per event."""
    return _load_extract(spark, data_dir, INVENTORY_MOVEMENTS)


def bronze_to_silver_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid shipments into silver, deduplicated to the latest record per event."""
    return _load_extract(spark, data_dir, SHIPMENTS)


def bronze_to_silver_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid returns into silver, deduplicated to the latest record per event."""
    return _load_extract(spark, data_dir, RETURNS)


def privacy_hash_and_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders with stricter PII rules: hash the customer ID and drop the email."""
    contract = ORDERS.changing_field("customer_id", pii_action="sha256")
    contract = contract.changing_field("customer_email", pii_action="drop")
    return _load_extract(spark, data_dir, contract).select(
        *contract.published_names, "event_date"
    )


def onboard_new_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load web tracking events into silver, configured only by a contract file."""
    contract_file = files("tillworks.contracts") / "web_events.json"
    contract = parse_contract(contract_file.read_text("utf-8"), contract_file.name)
    warehouse = Warehouse.scratch(spark, contract.dataset)
    _merge_files(
        warehouse, contract, ExtractSource(spark, data_dir).path("events"), "parquet"
    )
    return warehouse.silver(contract).read().drop("processed_at")


def silver_merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze orders into the existing silver table; stale retries never overwrite rows."""
    extracts = ExtractSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "merge")
    silver = warehouse.silver(ORDERS)
    silver.replace(extracts.stored_orders())
    _merge_files(warehouse, ORDERS, extracts.bronze_path(ORDERS), "parquet")
    return silver.read()


def _merge_files(
    warehouse: Warehouse, contract: Contract, path: str, input_format: str
) -> BatchCounts:
    return load_files(
        warehouse.spark,
        contract,
        path,
        warehouse.quarantine_path(contract),
        target_table=f"silver.{contract.table_name}",
        warehouse=warehouse,
        input_format=input_format,
        load_id="history",
        processed_at=LOAD_TIME,
    )


def json_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each dataset's stream payloads as JSON Lines files and reconcile the row counts."""
    records = ExtractSource(spark, data_dir).stream_records()
    warehouse = Warehouse.scratch(spark, "json")
    landing_dir = Folder(spark, warehouse.path("inbox"))
    payloads = records.filter(is_routed(SHOP_CONTRACTS)).select("dataset", "payload")
    payloads.write.partitionBy("dataset").text(landing_dir.path)

    def load_dataset(contract: Contract) -> DataFrame:
        partition_dir = f"dataset={contract.dataset}"
        counts = BatchCounts(contract.dataset, partition_dir)
        if landing_dir.exists(partition_dir):
            counts = _merge_files(
                warehouse, contract, landing_dir.child(partition_dir), "json"
            )
        # Compare the load's reported counts with the rows actually written to its tables.
        return read_silver_and_quarantine(warehouse, contract).agg(
            dataset_name(contract),
            *(
                lit(getattr(counts, name)).cast("long").alias(name)
                for name in COUNT_COLUMNS[:2]
            ),
            count_if(isnull("dq_status")).alias("published_rows"),
            count("dq_status").alias("quarantined_rows"),
            lit(counts.duplicate_rows).cast("long").alias("duplicate_rows"),
        )

    return union_by_name(
        run_concurrently(spark, load_dataset, SHOP_CONTRACTS)
    ).withColumn("reconciled", is_reconciled())


def store_silver(
    extracts: ExtractSource, warehouse: Warehouse, batches: Column | None = None
) -> None:
    """Overwrite the five silver tables with the silver rows of the selected batches."""

    def write_table(contract: Contract) -> None:
        silver_df = extracts.silver(contract, batches, laid_out=True)
        warehouse.silver(contract).replace(silver_df, laid_out=True)

    run_concurrently(extracts.spark, write_table, SHOP_CONTRACTS)


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 3, 10),
    last: date = date(2025, 3, 16),
) -> DataFrame:
    """Backfill a date range into silver tables seeded with all other days, and report per day."""
    extracts = ExtractSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "backfill")
    store_silver(extracts, warehouse, ~col("batch_date").between(first, last))
    return backfill(extracts, warehouse, first, last, processed_at=LOAD_TIME)


def daily_load_time() -> Column:
    """Return the scheduled daily load timestamp for the date in each row's `load_id`."""
    return timestamp_at_offset(col("load_id").cast("date"), LOAD_DELAY)


def _seed_warehouse(extracts: ExtractSource, label: str, batches: Column) -> Warehouse:
    """Create a scratch warehouse with silver tables and marts built from the selected batches."""
    warehouse = Warehouse.scratch(extracts.spark, label)
    store_silver(extracts, warehouse, batches)
    staging = stage(warehouse.read_silver(SHOP_CONTRACTS))
    marts = [MaterializedMart(warehouse, mart) for mart in MARTS]
    run_concurrently(
        extracts.spark, lambda mart: mart.rebuild(staging, BUILD_TIME), marts
    )
    return warehouse


def _table_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's current `row_count` and, for marts, the control `total`."""
    tables = {
        **{f"silver_{c.dataset}": warehouse.silver(c) for c in SHOP_CONTRACTS},
        **{f"quarantine_{c.dataset}": warehouse.quarantine(c) for c in SHOP_CONTRACTS},
        **{mart.name: MaterializedMart(warehouse, mart) for mart in MARTS},
    }

    def read_table_measure(name: str) -> DataFrame:
        measure = col(CONTROL_TOTALS[name]) if name in CONTROL_TOTALS else lit(None)
        return (
            tables[name]
            .read()
            .select(
                lit(name).alias("table_name"),
                lit(True).alias("is_row"),
                measure.cast(MONEY_TOTAL_TYPE).alias("measure"),
            )
        )

    table_names_df = literal_frame(
        warehouse.spark, [(name,) for name in tables], "table_name string"
    )
    measures_df = union_by_name(
        [*run_concurrently(warehouse.spark, read_table_measure, tables), table_names_df]
    )
    is_mart = col("table_name").isin(*CONTROL_TOTALS)
    return measures_df.groupBy("table_name").agg(
        count("is_row").alias("row_count"),
        when(is_mart, money_total("measure")).alias("total"),
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the last daily batch on top of all earlier batches and report how each table changed."""
    extracts = ExtractSource(spark, data_dir)
    warehouse = _seed_warehouse(extracts, "daily", col("batch_date") < LAST_BATCH)
    before_df = _table_totals(warehouse).selectExpr(
        "table_name", "row_count AS rows_before"
    )
    run_day(
        extracts, warehouse, LAST_BATCH, load_time=LOAD_TIME, refresh_time=REFRESH_TIME
    )
    after_df = _table_totals(warehouse).toDF("table_name", "rows_after", "total_after")
    return before_df.join(after_df, "table_name")


def backfill_sign_off(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 3, 10),
    last: date = date(2025, 3, 16),
) -> DataFrame:
    """Backfill a date range, restate the affected mart rows and run the sign-off checks."""
    extracts = ExtractSource(spark, data_dir)
    warehouse = _seed_warehouse(
        extracts, "sign-off", ~col("batch_date").between(first, last)
    )
    time_kwargs = {"processed_at": daily_load_time(), "check_time": SIGN_OFF_TIME}
    return sign_off_backfill(
        extracts, warehouse, first, last, extracts.manifest(), **time_kwargs
    ).checks


def concurrent_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last daily batch into silver orders while backfilling all earlier days."""
    extracts = ExtractSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "concurrent")
    warehouse.silver(ORDERS).replace(extracts.stored_orders())
    backfill_dates = date_range(FIRST_BATCH, LAST_BATCH - DAY)
    load_with_concurrent_backfill(
        extracts, warehouse, ORDERS, LAST_BATCH, backfill_dates, daily_load_time()
    )
    return warehouse.silver(ORDERS).read()


def dataset_pause_and_resume(
    spark: SparkSession, data_dir: str, paused: Contract = ORDERS
) -> DataFrame:
    """Pause a dataset for one daily run, resume it for the next, and report totals after each."""
    extracts = ExtractSource(spark, data_dir)
    skipped_date = LAST_BATCH - DAY
    warehouse = _seed_warehouse(extracts, "pause", col("batch_date") < skipped_date)
    pauses = PauseRegistry(warehouse)

    def run_and_report(run_date: date, refresh_time: datetime) -> DataFrame:
        run_day(
            extracts,
            warehouse,
            run_date,
            load_time=daily_load_time(),
            refresh_time=refresh_time,
        )
        paused_tables = [
            f"{layer}_{name}"
            for layer in ("silver", "quarantine")
            for name in pauses.datasets
        ]
        paused_tables += pauses.marts_behind if paused_tables else []
        return _table_totals(warehouse).select(
            lit(run_date).alias("run_day"),
            "table_name",
            col("table_name").isin(paused_tables).alias("held"),
            col("row_count").alias("rows_after"),
            col("total").alias("total_after"),
        )

    pauses.pause(paused.dataset)
    paused_run_df = run_and_report(skipped_date, REFRESH_TIME - DAY)
    pauses.resume(extracts, paused, daily_load_time())
    return union_by_name([paused_run_df, run_and_report(LAST_BATCH, REFRESH_TIME)])
