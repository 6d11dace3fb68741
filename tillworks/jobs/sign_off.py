"""Backfill sign-off: load a date range, restate the affected marts and validate the result."""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tillworks.contracts import Contract, Field
from tillworks.contracts.shop import SHOP_CONTRACTS
from tillworks.files import Folder
from tillworks.functions.times import date_range
from tillworks.functions.totals import money_total, total
from tillworks.jobs.backfill import backfill
from tillworks.jobs.load import read_audit_counts
from tillworks.jobs.marts import MaterializedMart
from tillworks.operators.frames import union_by_name
from tillworks.operators.parity import find_differing_rows
from tillworks.operators.reconcile import is_reconciled
from tillworks.operators.standardize import ProcessedAt
from tillworks.plans.marts import MARTS, Mart
from tillworks.plans.staging import stage
from tillworks.reports.files import BATCH_KEYS, check_manifest
from tillworks.reports.timeliness import freshness
from tillworks.runtime import checkpoint_frame, run_concurrently
from tillworks.sinks.silver import SilverTable
from tillworks.sinks.warehouse import Warehouse
from tillworks.sinks.writes import delete_insert
from tillworks.sources.bronze import BronzeSource

CHECKS_TABLE = "audit.backfill_checks"


@dataclass(frozen=True)
class SignOffResult:
    """Sign-off outcome: one `checks` row per subject and check; `signed` is true if all passed."""

    signed: bool
    checks: DataFrame


def sign_off_backfill(
    bronze: BronzeSource,
    warehouse: Warehouse,
    first: date,
    last: date,
    manifest: DataFrame | None = None,
    contracts: Sequence[Contract] = SHOP_CONTRACTS,
    processed_at: ProcessedAt = None,
    check_time: datetime | None = None,
) -> SignOffResult:
    """Backfill a date range, sync the marts with silver, and record the checks in the warehouse.

    Each dataset's dates must be `present` and `reconciled`, and its table must be `fresh`. If a
    `manifest` is given, batches must match it by `file_id`. Each mart must pass its `tests` on
    the changed dates or orders, including those outside the range. Failed checks do not trigger
    a rollback, and an interrupted run can be completed by rerunning it.
    """
    spark = warehouse.spark
    baseline_versions = _get_baseline_versions(warehouse, contracts, first, last)
    outcomes_df = checkpoint_frame(
        backfill(bronze, warehouse, first, last, contracts, processed_at)
    )
    check_time = check_time or datetime.now(UTC)
    silver = warehouse.read_silver(contracts)

    def read_changes(contract: Contract) -> DataFrame:
        return _read_changes_since(
            warehouse, contract, baseline_versions.get(contract.key)
        )

    changes = stage(
        dict(
            zip(
                contracts, run_concurrently(spark, read_changes, contracts), strict=True
            )
        )
    )

    def restate(mart: Mart) -> DataFrame:
        df = MaterializedMart(warehouse, mart).restate_affected(
            stage(silver), changes, check_time
        )
        return _build_mart_check(mart, df)

    loaded_df = outcomes_df.filter("outcome = 'LOADED'").select(*BATCH_KEYS)
    audit_df = read_audit_counts(warehouse).withColumn(
        "batch_date", col("load_id").try_cast("date")
    )
    batch_checks = {
        "reconciled": audit_df.select(*BATCH_KEYS, is_reconciled().alias("is_fine"))
    }
    if manifest is not None:
        requested_days = date_range(first, last)
        landed_batches = {
            c: bronze.batches(_with_file_id(c), requested_days) for c in contracts
        }
        expected_df = manifest.filter(col("batch_date").between(first, last))
        comparison_df = check_manifest(landed_batches, expected_df)
        batch_checks["manifest"] = comparison_df.withColumnRenamed("matches", "is_fine")
    results = {
        "present": outcomes_df.withColumn("is_fine", col("outcome") == "LOADED"),
        "fresh": freshness(silver, check_time).withColumn(
            "is_fine", col("status") == "pass"
        ),
    }
    for name, check_df in batch_checks.items():
        results[name] = loaded_df.join(check_df, list(BATCH_KEYS), "left").fillna(
            {"is_fine": False}
        )
    checks = [
        _build_dataset_check(name, df, outcomes_df) for name, df in results.items()
    ]
    checks += run_concurrently(
        spark, restate, [m for m in MARTS if m.can_be_built_from(contracts)]
    )
    return _record_sign_off(warehouse, union_by_name(checks), first, last)


def _with_file_id(contract: Contract) -> Contract:
    has_file_id = "file_id" in contract.read_schema.names
    return contract if has_file_id else contract.with_field(Field("file_id", "long"))


def _get_baseline_versions(
    warehouse: Warehouse, contracts: Sequence[Contract], first: date, last: date
) -> dict[str, int]:
    """Return the silver versions from before this range's first attempt, persisted for reruns."""
    state_dir = Folder(warehouse.spark, warehouse.path("backfills"))
    filename = f"{first}_{last}.json"
    targets = map(warehouse.silver_target, contracts)
    versioned = [silver for silver in targets if isinstance(silver, SilverTable)]
    versions = {
        silver.contract.key: silver.adopt_contract().number for silver in versioned
    }
    with suppress(FileExistsError):
        state_dir.create_text(filename, json.dumps(versions))
    return json.loads(state_dir.read_text(filename))


def _read_changes_since(
    warehouse: Warehouse, contract: Contract, version: int | None
) -> DataFrame:
    """Read silver rows added or removed since `version`, or all rows if it is None or expired."""
    silver = warehouse.silver_target(contract)
    if version is None or version < silver.table.version().oldest_kept:
        return silver.read()
    table, new = silver.table, silver.table.version()
    old = replace(table.version(version), schema=new.schema)
    removed_df = table.read(table.difference(old, new))
    added_df = table.read(table.difference(new, old))
    return checkpoint_frame(find_differing_rows(removed_df, added_df))


def _build_dataset_check(
    name: str, results_df: DataFrame, datasets_df: DataFrame
) -> DataFrame:
    combined_df = union_by_name(
        [results_df.select("dataset", "is_fine"), datasets_df.select("dataset")]
    )
    return combined_df.groupBy(
        col("dataset").alias("subject"), lit(name).alias("check_name")
    ).agg(
        count("is_fine").alias("checked"), count_if(~col("is_fine")).alias("failures")
    )


def _build_mart_check(mart: Mart, df: DataFrame) -> DataFrame:
    totals_df = df.agg(
        count("*").alias("checked"), money_total(mart.control_total).alias("total")
    )
    return union_by_name([totals_df, mart.tests.run(df).select("failures")]).agg(
        lit(mart.name).alias("subject"),
        lit("tests").alias("check_name"),
        total("checked").alias("checked"),
        total("failures").alias("failures"),
        money_total("total").alias("total"),
    )


def _record_sign_off(
    warehouse: Warehouse, checks_df: DataFrame, first: date, last: date
) -> SignOffResult:
    checks_df = checkpoint_frame(checks_df.withColumn("passed", col("failures") == 0))
    all_passed = checks_df.filter("NOT passed").isEmpty()
    run_columns = {
        "first_day": lit(first),
        "last_day": lit(last),
        "signed_off": lit(all_passed),
    }
    table = warehouse.table(CHECKS_TABLE)
    delete_insert(table, checks_df.withColumns(run_columns), ["first_day", "last_day"])
    matches_range = (col("first_day") == first) & (col("last_day") == last)
    return SignOffResult(
        all_passed, table.read().filter(matches_range).drop(*run_columns)
    )
