"""Silver table maintenance: contract changes, compaction, rollback and snapshot expiry."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from tillworks.contracts import Contract, Field, Registry
from tillworks.contracts.shop import (
    INVENTORY_MOVEMENTS,
    ORDERS,
    RETURNS,
    SHOP_CONTRACTS,
)
from tillworks.functions.totals import money_total
from tillworks.jobs.contract_changes import migrate, replay_quarantine
from tillworks.jobs.load import with_load_id, load_batch
from tillworks.jobs.maintenance import (
    compact,
    list_data_files,
    expire_versions,
    remove_owned_files,
    roll_back,
    list_stored_files,
)
from tillworks.jobs.privacy_repair import repair_action, repair_pii_values
from tillworks.operators.frames import literal_frame, union_by_name
from tillworks.queries.schedule import LOAD_TIME
from tillworks.reports.batches import change_summary
from tillworks.runtime import checkpoint_frame
from tillworks.sinks.silver import SilverTable
from tillworks.sinks.table import VersionedTable
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.extracts import ExtractSource


def _load(
    warehouse: Warehouse, contract: Contract, raw: DataFrame, load_id: str
) -> SilverTable:
    silver = warehouse.silver(contract)
    load_batch(
        raw, load_id, contract, silver.merge, warehouse.quarantine(contract), LOAD_TIME
    )
    return silver


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow the status ON_HOLD and the currency CAD, and replay the quarantined order events."""
    bronze = ExtractSource(spark, data_dir).bronze(ORDERS)
    warehouse = Warehouse.scratch(spark, "replay")
    _load(warehouse, ORDERS, bronze, "history")
    relaxed_contract = ORDERS.allowing("order_status", "ON_HOLD").allowing(
        "currency", "CAD"
    )
    outcomes = replay_quarantine(
        with_load_id(bronze, "history"), warehouse, relaxed_contract, LOAD_TIME
    )
    return outcomes.select(
        "event_id",
        "outcome",
        "ingested_at",
        "order_status",
        "currency",
        "invalid_rows_left",
    )


def _evolve_movements(
    extracts: ExtractSource, warehouse: Warehouse, changed_on: date
) -> SilverTable:
    is_before_change = col("batch_date") < changed_on
    original = INVENTORY_MOVEMENTS
    _load(
        warehouse,
        original,
        extracts.bronze(original).filter(is_before_change),
        "before_change",
    )

    widened = original.changing_field("quantity_delta", type="long")
    evolved = widened.with_field(Field("file_id", "long"))
    return _load(
        warehouse,
        evolved,
        extracts.bronze(evolved).filter(~is_before_change),
        "after_change",
    )


def silver_schema_evolution(
    spark: SparkSession, data_dir: str, changed_on: date = date(2025, 3, 24)
) -> DataFrame:
    """Widen `quantity_delta` and add an optional field in place between inventory loads."""
    extracts = ExtractSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "evolution")
    silver = _evolve_movements(extracts, warehouse, changed_on)
    return silver.read().drop("source_system", "processed_at")


def contract_version_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill version 2 of returns, which renames `quantity` and drops `reason_code`."""
    extracts = ExtractSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "migration")
    v1_table = _load(warehouse, RETURNS, extracts.bronze(RETURNS), "history")

    v2 = replace(RETURNS, version=2).without_field("reason_code")
    v2 = v2.changing_field("quantity", name="returned_units", sent_as="quantity")
    history = with_load_id(extracts.bronze(v2), "history")
    migrate(history, warehouse, Registry(SHOP_CONTRACTS), v2, LOAD_TIME)

    v1_events = v1_table.read().select("event_id", lit(True).alias("in_version_1"))
    v2_events = warehouse.silver(v2).read().drop("processed_at")
    return v2_events.join(v1_events, "event_id", "left").fillna({"in_version_1": False})


def catalog_contract_rollout(
    spark: SparkSession, data_dir: str, changed_on: date = date(2025, 3, 24)
) -> DataFrame:
    """Widen the catalog's inventory movements, replay quarantine and apply a breaking change."""
    extracts = ExtractSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "rollout").with_own_schemas()
    evolved = _evolve_movements(extracts, warehouse, changed_on).contract
    v1 = evolved.allowing("movement_type", "WRITE_OFF")
    replay_quarantine(
        with_load_id(extracts.bronze(v1), "replay"), warehouse, v1, LOAD_TIME
    )

    v2 = replace(v1, version=2).changing_field("file_id", required=True)
    v2 = v2.changing_field("location_id", name="site_id", sent_as="location_id")
    history = with_load_id(extracts.bronze(v2), "history")
    migrate(history, warehouse, Registry(SHOP_CONTRACTS), v2, LOAD_TIME)

    combined = union_by_name(
        spark.table(f"{warehouse.catalog}.{c.table_name}") for c in (v1, v2)
    )
    columns = v1.published_names
    columns.insert(columns.index("location_id") + 1, "site_id")
    return combined.select("contract_version", *columns, "event_date")


def raw_pii_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair unhashed emails in the stored orders and report the action taken for each row."""
    silver = Warehouse.scratch(spark, "privacy").silver(ORDERS)
    silver.replace(ExtractSource(spark, data_dir).stored_orders())
    action = repair_action(col("customer_email")).alias("action")
    actions = silver.read().select("event_id", action)
    print(json.dumps(vars(repair_pii_values(silver))))
    return silver.read().join(actions, "event_id")


def compact_orders(table: VersionedTable) -> DataFrame:
    """Compact a silver orders table and return each date's control totals and file counts."""
    before = table.version()
    after = compact(table)
    daily_stats = (
        table.read(after)
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("order_count"),
            money_total("gross_amount").alias("gross_total"),
        )
    )
    for version, name in ((before, "files_before"), (after, "files_after")):
        file_counts = (
            list_data_files(table, version)
            .groupBy("event_date")
            .agg(count("*").alias(name))
        )
        daily_stats = daily_stats.join(file_counts, "event_date")
    return daily_stats


def _build_three_order_versions(
    spark: SparkSession, data_dir: str, split: date
) -> SilverTable:
    """Write the stored orders, merge the batches before `split`, then merge the remaining ones."""
    extracts = ExtractSource(spark, data_dir)
    silver = Warehouse.scratch(spark, "versions").silver(ORDERS)
    silver.replace(extracts.stored_orders())
    is_before_split = col("batch_date") < split
    for batch_filter in (is_before_split, ~is_before_split):
        silver.merge(extracts.silver(ORDERS, batch_filter).drop("batch_date"))
    return silver


def silver_rollback(
    spark: SparkSession, data_dir: str, split: date = date(2025, 3, 18)
) -> DataFrame:
    """Roll back the second of two merges into silver orders; `restored` flags reverted rows."""
    silver = _build_three_order_versions(spark, data_dir, split)
    row_struct = struct(*ORDERS.published_names)
    before_rollback = silver.read().select("event_id", row_struct.alias("undone"))
    roll_back(silver.table, 1)
    return (
        silver.read()
        .join(before_rollback, "event_id")
        .select(
            *ORDERS.published_names,
            "event_date",
            (row_struct != col("undone")).alias("restored"),
        )
    )


def silver_change_feed(
    spark: SparkSession, data_dir: str, split: date = date(2025, 3, 18)
) -> DataFrame:
    """List changes from the second of two silver orders merges, which a rollback would revert."""
    return change_summary(_build_three_order_versions(spark, data_dir, split), since=1)


def snapshot_expiry(
    spark: SparkSession,
    data_dir: str,
    split: date = date(2025, 3, 18),
    keep_last: int = 2,
) -> DataFrame:
    """Keep only the latest `keep_last` versions of silver orders and count the rows in each.

    Each expired version reports the count and size of its files that no later version references.
    """
    table = _build_three_order_versions(spark, data_dir, split).table
    expired = expire_versions(table, keep_last)
    retained = table.history()
    files = list_stored_files(table, [*expired, *retained])
    unreferenced_files = checkpoint_frame(
        files.filter(col("last_version") < retained[0].number)
    )
    remove_owned_files(table, unreferenced_files)
    reclaimable = unreferenced_files.groupBy(col("last_version").alias("version")).agg(
        count("*").alias("unused_files"), F.sum("size_bytes").alias("unused_bytes")
    )
    version_rows = [
        (v.number, v.operation, v in retained) for v in (*expired, *retained)
    ]
    versions = literal_frame(
        spark, version_rows, "version int, operation string, retained boolean"
    )
    versions = versions.join(reclaimable, "version", "left").fillna(0)
    retained_totals = union_by_name(
        table.read(version).agg(
            lit(version.number).alias("version"),
            count("*").alias("row_count"),
            money_total("gross_amount").alias("gross_total"),
        )
        for version in retained
    )
    return versions.join(retained_totals, "version", "left")
