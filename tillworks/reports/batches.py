"""Batch load reports: row counts, rates, control totals and merge actions."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from tillworks.contracts import Contract, Datasets
from tillworks.functions.rules import is_valid
from tillworks.functions.totals import money_total
from tillworks.operators.frames import union_by_name
from tillworks.operators.latest import keep_latest
from tillworks.operators.reconcile import COUNT_COLUMNS, count_batches
from tillworks.operators.standardize import (
    event_date,
    silver_rows,
    get_valid_deliveries,
)
from tillworks.plans.current_state import dataset_name
from tillworks.sinks.silver import SilverTable
from tillworks.sinks.warehouse import Warehouse

# Maximum acceptable quarantine rate per batch: 0.5%.
QUARANTINE_OBJECTIVE = Fraction(5, 1000)


def batch_metrics(bronze: Datasets) -> DataFrame:
    """Compute counts, rates and reconciliation status independently per dataset and daily batch."""
    counts = union_by_name(
        count_batches(df, contract, ["batch_date"]).select(dataset_name(contract), "*")
        for contract, df in bronze.items()
    )
    return counts.select(
        "dataset",
        "batch_date",
        *COUNT_COLUMNS,
        (col("duplicate_rows") / col("input_rows")).alias("duplicate_rate"),
        (col("quarantined_rows") / col("input_rows")).alias("quarantine_rate"),
        "reconciled",
    )


def quarantine_rate_alerts(
    bronze: Datasets, limit: Fraction = QUARANTINE_OBJECTIVE
) -> DataFrame:
    """Compute quarantine rates; set `alert` when a batch and the previous one exceed `limit`."""
    validated = union_by_name(
        df.select(
            dataset_name(contract), "batch_date", is_valid(contract).alias("valid")
        )
        for contract, df in bronze.items()
    )
    counts = validated.groupBy("dataset", "batch_date").agg(
        count("*").alias("input_rows"),
        count_if(~col("valid")).alias("quarantined_rows"),
    )
    return rate_alerts_from_counts(counts, "batch_date", limit)


def rate_alerts_from_counts(
    counts: DataFrame, batch_col: str, limit: Fraction = QUARANTINE_OBJECTIVE
) -> DataFrame:
    """Like `quarantine_rate_alerts`, but for counts pre-aggregated by dataset and `batch_col`."""
    input_rows = col("input_rows")
    quarantined_rows = col("quarantined_rows")
    # Use integer arithmetic so that a rate exactly at the limit is not flagged as a breach.
    breached = quarantined_rows * limit.denominator > input_rows * limit.numerator
    prev_breached = lag(breached, 1, False).over(
        Window.partitionBy("dataset").orderBy(batch_col)
    )
    return counts.withColumns(
        {
            "quarantine_rate": try_divide(quarantined_rows, input_rows),
            "breached": breached,
            "alert": breached & prev_breached,
        }
    )


def read_silver_and_quarantine(warehouse: Warehouse, contract: Contract) -> DataFrame:
    """Union a dataset's silver and quarantine tables. `dq_status` is null for silver rows."""
    return union_by_name(
        [warehouse.silver(contract).read(), warehouse.quarantine(contract).read()]
    )


def stored_totals(
    warehouse: Warehouse, contract: Contract, amount_col: str
) -> DataFrame:
    """Compute silver and quarantine control totals per event date, for post-recovery checks."""
    in_silver = isnull("dq_status")
    by_date = read_silver_and_quarantine(warehouse, contract).groupBy("event_date")
    return by_date.agg(
        count_if(in_silver).alias("silver_rows"),
        money_total(amount_col, in_silver).alias("silver_amount"),
        count("dq_status").alias("quarantined_rows"),
    )


def change_summary(
    silver: SilverTable, since: int, until: int | None = None
) -> DataFrame:
    """List events INSERTED, UPDATED or DELETED between two versions, with their changed fields.

    Intended for review before a rollback. Reports the names of changed fields, not their values.
    """
    before, after = col("before"), col("after")
    is_update = before.isNotNull() & after.isNotNull()
    change_type = (
        when(is_update, "UPDATED")
        .when(before.isNull(), "INSERTED")
        .otherwise("DELETED")
    )
    changed_fields = (
        when(is_update & ~before[name].eqNullSafe(after[name]), name)
        for name in silver.contract.published_names
    )
    return silver.changes(since, until).select(
        silver.contract.event_id,
        change_type.alias("change"),
        array_compact(array(*changed_fields)).alias("changed_fields"),
        before["event_date"].alias("old_event_date"),
        after["event_date"].alias("new_event_date"),
    )


def shadow_totals(
    raw: DataFrame, contract: Contract, group_col: str, amount_col: str
) -> DataFrame:
    """Dry-run a load and sum source, published, duplicate and quarantined amounts per group."""
    source_df = raw.select(
        col(contract.field(group_col).source_name).alias(group_col),
        col(contract.field(amount_col).source_name).alias(amount_col),
        when(is_valid(contract), "valid").otherwise("invalid").alias("stage"),
    )
    published_df = silver_rows(raw, contract).select(
        group_col, amount_col, lit("published").alias("stage")
    )
    valid, invalid, published = (
        col("stage") == s for s in ("valid", "invalid", "published")
    )
    totals = (
        union_by_name([source_df, published_df])
        .groupBy(group_col)
        .agg(
            count_if(~published).alias("source_rows"),
            count_if(published).alias("published_rows"),
            money_total(amount_col, ~published).alias("source_amount"),
            money_total(amount_col, published).alias("published_amount"),
            (money_total(amount_col, valid) - money_total(amount_col, published)).alias(
                "duplicate_amount"
            ),
            money_total(amount_col, invalid).alias("quarantined_amount"),
        )
    )
    return totals.select(dataset_name(contract), "*")


def merge_actions_by_batch(
    target: DataFrame, bronze: DataFrame, contract: Contract
) -> DataFrame:
    """Count the rows each daily merge into `target` would insert, update or ignore, in date order.

    No merge is run. The table always keeps each event's row with the highest sequence so far, with
    ties going to the later batch, so one pass over an event's batches determines every action.
    """
    event_id_col = contract.event_id
    sequence_col = contract.sequence
    incoming = keep_latest(
        get_valid_deliveries(bronze, contract, ["batch_date"]),
        [event_id_col, "batch_date"],
        [sequence_col, contract.event_time],
    ).select(event_id_col, sequence_col, event_date(contract), "batch_date")
    # Target rows have a null batch_date, which sorts first. An event has at most one row per day.
    history = union_by_name(
        [incoming, target.select(event_id_col, sequence_col, "event_date")]
    )
    event_window = Window.partitionBy(event_id_col).orderBy("batch_date")
    preceding_window = event_window.rowsBetween(Window.unboundedPreceding, -1)
    with_existing = history.withColumn(
        "held",
        F.max(struct(sequence_col, "batch_date", "event_date")).over(preceding_window),
    )

    is_update = col(sequence_col) >= col("held")[sequence_col]
    # Include batches that have no valid rows.
    counts = (
        union_by_name([with_existing, bronze.select("batch_date").distinct()])
        .groupBy("batch_date")
        .agg(
            count(event_id_col).alias("incoming_rows"),
            count_if(isnotnull(event_id_col) & isnull("held")).alias("inserted"),
            count_if(is_update).alias("updated"),
            count_if(~is_update).alias("ignored"),
            count_if(is_update & (col("event_date") != col("held.event_date"))).alias(
                "moved"
            ),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    table_rows = F.sum("inserted").over(Window.orderBy("batch_date"))
    return counts.withColumn("table_rows", table_rows).dropna(subset="batch_date")
