"""Data quality queries: rule violations, validation gaps and the impact of rule changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.contracts import Contract
from tillworks.contracts.shop import ORDERS, SHOP_CONTRACTS
from tillworks.jobs.load import with_load_id, by_day
from tillworks.operators import standardize
from tillworks.operators.frames import union_by_name
from tillworks.operators.payloads import parse_routed
from tillworks.plans.current_state import business_key, dataset_name
from tillworks.queries.schedule import LOAD_TIME
from tillworks.reports import integrity, payloads, rejections
from tillworks.runtime import run_concurrently
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.extracts import ExtractSource


def contract_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each routed stream record's payload using its dataset's contract schema."""
    records = ExtractSource(spark, data_dir).stream_records()
    return parse_routed(records, SHOP_CONTRACTS, ["record_id", "dataset"])


def strict_type_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that permissive parsing converts to null, especially in published rows."""
    return payloads.lost_values(
        ExtractSource(spark, data_dir).stream_records(), SHOP_CONTRACTS
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payload fields with the contracts to detect new and renamed fields."""
    return payloads.schema_drift(
        ExtractSource(spark, data_dir).stream_records(), SHOP_CONTRACTS
    )


def assessed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze orders with validation errors and status, before filtering or deduplication."""
    return standardize.validate_rows(
        ExtractSource(spark, data_dir).bronze(ORDERS), ORDERS, LOAD_TIME
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid rows of all datasets and read them back with their errors."""
    extracts = ExtractSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "quarantine")

    def quarantine_dataset(contract: Contract) -> DataFrame:
        raw = with_load_id(extracts.bronze(contract), "history")
        invalid = standardize.quarantine_rows(raw, contract, LOAD_TIME, ["load_id"])
        quarantine = warehouse.quarantine(contract)
        quarantine.put(["history"], invalid)
        return quarantine.read().select(
            "*", dataset_name(contract), business_key(contract)
        )

    return union_by_name(
        run_concurrently(spark, quarantine_dataset, SHOP_CONTRACTS)
    ).select(
        "dataset",
        "event_id",
        "event_time",
        "ingested_at",
        "business_key",
        "customer_email",
        "event_date",
        "source_system",
        "contract_version",
        "dq_errors",
        "dq_status",
    )


def quarantine_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rule failure counts and affected batches by producer and contract version."""
    return rejections.summarize_failures(
        rejections.rule_failures(ExtractSource(spark, data_dir).all_bronze())
    )


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's quarantined events not yet superseded by a valid delivery."""
    bronze = ExtractSource(spark, data_dir).all_bronze()
    rejected = {
        contract: standardize.quarantine_rows(by_day(df), contract, carry=["load_id"])
        for contract, df in bronze.items()
    }
    accepted = {c: standardize.get_valid_deliveries(df, c) for c, df in bronze.items()}
    return rejections.backlog(rejected, accepted)


def contract_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess how allowing ON_HOLD and CAD and requiring an email would affect existing orders."""
    proposed = ORDERS.allowing("order_status", "ON_HOLD").allowing("currency", "CAD")
    proposed = proposed.changing_field("customer_email", required=True)
    return rejections.rule_change_impact(
        ExtractSource(spark, data_dir).bronze(ORDERS), ORDERS, proposed
    )


def first_failing_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first event to fail each rule, with its source file."""
    failures = rejections.rule_failures(ExtractSource(spark, data_dir).all_bronze())
    return rejections.first_failures(failures)


def unsupported_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes the contracts don't allow, distinguishing new codes from misspellings."""
    return rejections.unsupported_values(ExtractSource(spark, data_dir).all_bronze())


def bronze_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks and distinct values for every contract field."""
    return integrity.profile_fields(ExtractSource(spark, data_dir).all_bronze())


def business_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in silver, separating lifecycle events from double postings."""
    return integrity.find_duplicate_business_keys(
        ExtractSource(spark, data_dir).all_silver()
    )


def event_id_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that event IDs are stable and arrival order is unambiguous, as merges require."""
    return integrity.check_event_ids(ExtractSource(spark, data_dir).all_bronze())


def raw_pii_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day of the stored silver orders for unhashed emails."""
    stored = ExtractSource(spark, data_dir).stored_orders()
    return integrity.unhashed_values(stored, ORDERS, "customer_email")
