"""Quarantine reports on rule failures by producer, first occurrence and invalid value."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    struct,
    trim,
    upper,
    when,
)

from tillworks.contracts import Contract, Datasets, Field
from tillworks.functions.privacy import protected
from tillworks.functions.rules import is_allowed, is_valid, rule_errors
from tillworks.functions.totals import total
from tillworks.operators.frames import union_by_name
from tillworks.operators.lookup import Lookup
from tillworks.operators.standardize import quarantine_rows
from tillworks.plans.current_state import union_events, dataset_name, event_columns

# Sort columns for ordering failures chronologically.
FAILURE_ORDER = ("event_time", "ingested_at", "event_id", "batch_date", "file_id")

# Maximum unresolved rejected events per dataset before an operator is alerted.
BACKLOG_LIMIT = 100


def rule_failures(bronze: Datasets) -> DataFrame:
    """Return one row per validation error of each bronze row, with lineage columns."""
    lineage_cols = ("batch_date", "file_id")
    return union_by_name(
        quarantine_rows(df, contract, carry=lineage_cols).select(
            *event_columns(contract),
            "source_system",
            "contract_version",
            *lineage_cols,
            (size("dq_errors") == 1).alias("is_sole_error"),
            explode("dq_errors").alias("dq_error"),
        )
        for contract, df in bronze.items()
    )


def summarize_failures(failures: DataFrame) -> DataFrame:
    """Summarize the affected rows, events and batches per producer and error."""
    error_keys = ["dataset", "source_system", "contract_version", "dq_error"]
    # Grouping sets give both the per-batch counts and the distinct events in one scan.
    counts = failures.groupingSets(
        [[*error_keys, "batch_date"], [*error_keys, "event_id"]],
        *error_keys,
        "batch_date",
        "event_id",
    ).agg(count("*").alias("rows"), count_if("is_sole_error").alias("sole_rows"))
    is_batch_row = isnotnull("batch_date")
    worst_batch = min_by(
        "batch_date", when(is_batch_row, struct(-col("rows"), "batch_date"))
    )
    return counts.groupBy(*error_keys).agg(
        total("rows", is_batch_row).alias("failed_rows"),
        count("event_id").alias("failed_events"),
        total("sole_rows", is_batch_row).alias("sole_error_rows"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
        worst_batch.alias("worst_batch"),
    )


def first_failures(failures: DataFrame) -> DataFrame:
    """Return the earliest failing row per dataset and error. Null timestamps sort last."""
    sort_key = struct(
        *(part for name in FAILURE_ORDER for part in (isnull(name), name))
    )
    output_cols = ("event_id", "event_time", "ingested_at", "batch_date", "file_id")
    earliest = failures.groupBy("dataset", "dq_error").agg(
        F.min(sort_key).alias("first")
    )
    return earliest.select(
        "dataset", "dq_error", *(f"first.{name}" for name in output_cols)
    )


def unsupported_values(bronze: Datasets) -> DataFrame:
    """Count disallowed values; `near_match` is the allowed value after trimming and uppercasing."""
    violations = union_by_name(
        df.select(
            dataset_name(contract),
            "batch_date",
            inline(array(*map(_allowed_value_violation, enum_fields))),
        )
        for contract, df in bronze.items()
        if (
            enum_fields := [
                field for field in contract.published_fields if field.allowed_values
            ]
        )
    )
    return (
        violations.filter(isnotnull("sent_value"))
        .groupBy("dataset", "field_name", "sent_value")
        .agg(
            count("*").alias("row_count"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
            F.max("near_match").alias("near_match"),
        )
    )


def _allowed_value_violation(field: Field) -> Column:
    sent_value = protected(field).cast("string")
    normalized = upper(trim(sent_value))
    near_match = when(
        normalized.isin([str(value) for value in field.allowed_values]), normalized
    )
    violation = struct(
        lit(field.name).alias("field_name"),
        sent_value.alias("sent_value"),
        near_match.alias("near_match"),
    )
    return when(~is_allowed(field), violation)


def backlog(
    rejected: Datasets, accepted: Datasets, limit: int = BACKLOG_LIMIT
) -> DataFrame:
    """Count rejected events still awaiting a producer correction, per dataset and `load_id`.

    An event is resolved once `accepted` (silver rows or all valid deliveries) contains a delivery
    ingested at the same time or later. Rows without an event id can never be matched to a
    correction and are counted separately.
    """
    event_keys = ["dataset", "event_id"]
    rejected_rows = union_by_name(
        df.select(*event_columns(c), "load_id") for c, df in rejected.items()
    )
    per_load = rejected_rows.groupBy(*event_keys, "load_id").agg(
        count("*").alias("rows"), F.max("ingested_at").alias("rejected_at")
    )
    rejected_lookup = Lookup.computed(per_load, event_keys)
    accepted_rows = rejected_lookup.sift(union_events(accepted))
    latest_accepted = accepted_rows.groupBy(*event_keys).agg(
        F.max("ingested_at").alias("ingested_at")
    )
    is_open = isnull("ingested_at") | (col("ingested_at") < col("rejected_at"))
    loads = (
        rejected_lookup.rows.join(latest_accepted, event_keys, "left")
        .groupBy("dataset", "load_id")
        .agg(
            total("rows").alias("rejected_rows"),
            total("rows", isnull("event_id")).alias("unidentified_rows"),
            count("event_id").alias("rejected_events"),
            count_if(isnotnull("event_id") & is_open).alias("open_events"),
        )
    )
    # Window partitions stay small because there is only one row per load.
    running_total = F.sum("open_events").over(
        Window.partitionBy("dataset").orderBy("load_id")
    )
    return loads.withColumns(
        {"open_so_far": running_total, "needs_attention": running_total > limit}
    )


def merge_contracts(current: Contract, proposed: Contract) -> Contract:
    """Build a contract for reading bronze with the fields that either contract's rules need."""
    proposed_cols = proposed.read_schema.names
    dropped = (
        Field(f.source_name, f.type)
        for f in current.fields
        if f.source_name not in proposed_cols
    )
    return replace(proposed, fields=(*proposed.fields, *dropped))


def rule_change_impact(
    raw: DataFrame, current: Contract, proposed: Contract
) -> DataFrame:
    """Count rows failing under each contract, and rows newly rejected or accepted, per error.

    Use as a dry run before a contract change. A row with multiple errors is counted under each.
    """
    errors = raw.filter(~(is_valid(current) & is_valid(proposed))).select(
        rule_errors(current).alias("now"), rule_errors(proposed).alias("then")
    )
    error = col("dq_error")
    return (
        errors.withColumn("dq_error", explode(array_union("now", "then")))
        .groupBy("dq_error")
        .agg(
            count_if(array_contains("now", error)).alias("failing_now"),
            count_if(array_contains("then", error)).alias("failing_then"),
            count_if(size("now") == 0).alias("newly_rejected"),
            count_if(size("then") == 0).alias("newly_accepted"),
        )
    )
