"""Warehouse health checks based on table contents rather than reported load status."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from tillworks.contracts import Contract, Datasets
from tillworks.functions.privacy import is_sha256_hex
from tillworks.functions.rules import is_valid
from tillworks.jobs.load import read_audit_counts
from tillworks.operators.frames import literal_frame, union_by_name
from tillworks.operators.latest import keep_latest
from tillworks.operators.lookup import Lookup
from tillworks.operators.standardize import get_valid_deliveries
from tillworks.plans.current_state import dataset_name
from tillworks.reports.batches import rate_alerts_from_counts
from tillworks.reports.timeliness import freshness
from tillworks.runtime import run_concurrently
from tillworks.sinks.warehouse import Warehouse


def service_objectives(
    warehouse: Warehouse, contracts: Sequence[Contract], check_time: datetime
) -> DataFrame:
    """Evaluate SLOs, returning an `observed` value and `alert` flag per dataset and `objective`.

    `freshness` is the age of the silver table in seconds, `quarantine_rate` is the fraction of rows
    rejected in the latest non-empty load of any kind, and `unhashed_<field>` counts stored values
    that aren't hashes. A dataset with no audit counts has a null rate, which also raises an alert.
    """
    silver = warehouse.read_silver(contracts)
    ages = freshness(silver, check_time)
    loads = read_audit_counts(warehouse).filter("input_rows > 0")
    rates = rate_alerts_from_counts(
        loads.withColumn("turn", struct("recorded_at", "load_id")), "turn"
    )
    datasets = literal_frame(
        warehouse.spark, [[c.dataset] for c in contracts], "dataset string"
    )
    latest = datasets.join(keep_latest(rates, ["dataset"], ["turn"]), "dataset", "left")
    latest = latest.fillna({"alert": True})
    results = [
        ages.select(
            "dataset",
            *_objective_columns("freshness", ages.age_seconds, ages.status == "error"),
        ),
        latest.select(
            "dataset",
            *_objective_columns(
                "quarantine_rate", latest.quarantine_rate, latest.alert
            ),
        ),
    ]
    for contract, df in silver.items():
        for field in contract.published_fields:
            if field.pii_action:
                unhashed = count_if(~is_sha256_hex(col(field.name)))
                result_cols = _objective_columns(
                    f"unhashed_{field.name}", unhashed, unhashed > 0
                )
                results.append(df.agg(dataset_name(contract), *result_cols))
    return union_by_name(results)


def _objective_columns(objective: str, observed: Column, alert: Column) -> list[Column]:
    return [
        lit(objective).alias("objective"),
        observed.cast("double").alias("observed"),
        alert.alias("alert"),
    ]


def load_completeness(landed: Datasets, warehouse: Warehouse) -> DataFrame:
    """Reconcile `landed` rows with the silver and quarantine tables, per dataset and `load_id`.

    A valid event is missing if it is not in silver, and outdated if silver has an earlier delivery.
    A load is `complete` if it has neither, and its quarantined and invalid row counts match.
    """

    def check_dataset(contract: Contract) -> DataFrame:
        return _dataset_completeness(landed[contract], warehouse, contract)

    loads = union_by_name(run_concurrently(warehouse.spark, check_dataset, landed))
    silver_complete = col("missing_events") + col("outdated_events") == 0
    quarantine_complete = col("invalid_rows") == col("quarantined_rows")
    return loads.withColumn("complete", silver_complete & quarantine_complete)


def _dataset_completeness(
    raw: DataFrame, warehouse: Warehouse, contract: Contract
) -> DataFrame:
    id_col = contract.event_id
    sequence_col = contract.sequence
    # Deduplicate redeliveries to one row per event and load.
    grouped = get_valid_deliveries(raw, contract, ["load_id"]).groupBy(
        id_col, "load_id"
    )
    expected = Lookup.computed(
        grouped.agg(F.max(sequence_col).alias("_sent")), [id_col]
    )
    stored = (
        warehouse.silver_target(contract)
        .read()
        .select(id_col, col(sequence_col).alias("_held"))
    )
    combined = union_by_name(
        [
            expected.rows.join(expected.sift(stored), id_col, "left"),
            raw.filter(~is_valid(contract)).select(
                "load_id", lit(True).alias("_invalid")
            ),
            warehouse.quarantine(contract).read().select("load_id", "dq_status"),
        ]
    )
    loads = combined.groupBy(dataset_name(contract), "load_id").agg(
        count("_sent").alias("valid_events"),
        (count("_sent") - count("_held")).alias("missing_events"),
        count_if(col("_held") < col("_sent")).alias("outdated_events"),
        count("_invalid").alias("invalid_rows"),
        count("dq_status").alias("quarantined_rows"),
    )
    return loads.filter("valid_events + invalid_rows > 0")
