"""Handle contract changes by replaying quarantined rows or backfilling a new table version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    sha2,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from tillworks.contracts import Contract, Registry
from tillworks.functions.privacy import protected
from tillworks.jobs.load import load_batches, reconciled, write_audit_counts
from tillworks.operators.frames import union_by_name
from tillworks.operators.lookup import Lookup
from tillworks.operators.reconcile import BatchCounts
from tillworks.operators.standardize import ProcessedAt, validate_rows
from tillworks.runtime import cached
from tillworks.sinks.warehouse import Warehouse


def replay_quarantine(
    raw_df: DataFrame,
    warehouse: Warehouse,
    contract: Contract,
    processed_at: ProcessedAt = None,
) -> DataFrame:
    """Reprocess quarantined events after a compatible contract update.

    `raw_df` is bronze data with a `load_id` for each batch. Rows are replayed from bronze because
    quarantine stores hashed values, which must not be hashed twice. They are matched to quarantined
    rows by content hash, regardless of which file, streaming or daily load wrote them. Rows that
    now pass validation are removed from quarantine, and rows that still fail remain with updated
    errors. Rows that have no event ID or are missing from `raw_df` are left unchanged.

    Returns one row per quarantined event with its `outcome`, silver fields and `invalid_rows_left`.
    """
    silver = warehouse.silver_target(contract)
    quarantine = warehouse.quarantine(contract)
    silver.adopt_contract()
    before_df, key = silver.read(), contract.event_id
    event_ids_df = (
        quarantine.read().select(key, col(key).alias("_event")).dropna().distinct()
    )
    quarantine_lookup = Lookup.computed(event_ids_df, [key])
    event_lookup = Lookup(quarantine_lookup.rows.drop(key), ["_event"])

    keyed_df = raw_df.withColumn("_event", protected(contract.field(key)))
    with (
        cached(event_lookup.join(keyed_df, "left_semi")) as replay_df,
        reconciled(replay_df, contract, processed_at) as load,
    ):
        # Merge silver first: until quarantine is rewritten, a rerun replays the same events.
        silver.merge(load.silver)
        row_hash = _content(contract, quarantine.original_fields)
        errors_by_hash = validate_rows(replay_df, contract).groupBy(row_hash)
        errors_by_hash = Lookup.computed(
            errors_by_hash.agg(F.max("dq_errors").alias("_errors")), ["_content"]
        )

        def revalidate(quarantined_df: DataFrame) -> DataFrame:
            joined_df = errors_by_hash.join(
                quarantined_df.select("*", row_hash), "left"
            )
            # An unmatched row from a replayed load parses differently under the new types.
            is_replayed = col("load_id").isin(load.ids) & isnotnull(key)
            retained_df = joined_df.filter(
                coalesce(array_size("_errors") > 0, ~is_replayed)
            )
            retained_df = retained_df.withColumn(
                "dq_errors", coalesce("_errors", "dq_errors")
            )
            existing_hashes = Lookup.computed(
                quarantined_df.select(row_hash).distinct(), ["_content"]
            )
            new_rejects_df = existing_hashes.join(
                load.rejected.select("*", row_hash), "left_anti"
            )
            return union_by_name([retained_df, new_rejects_df]).select(
                *quarantined_df.columns
            )

        quarantine.revise(quarantine_lookup, revalidate)
    return _replay_outcomes(
        contract, event_lookup, before_df, silver.read(), quarantine.read()
    )


def _content(contract: Contract, field_names: Sequence[str]) -> Column:
    """Return a null-safe hash of the given fields, preserving full timestamp precision."""
    columns = (
        (
            unix_micros(name)
            if contract.field(name).stored_type == TimestampType()
            else col(name)
        )
        for name in field_names
    )
    row_json = to_json(array(*(column.cast("string") for column in columns)))
    return sha2(row_json, 256).alias("_content")


def _replay_outcomes(
    contract: Contract,
    event_lookup: Lookup,
    before_df: DataFrame,
    after_df: DataFrame,
    quarantined_df: DataFrame,
) -> DataFrame:
    event_id = col(contract.event_id).alias("_event")
    payload = struct(
        *(name for name in contract.published_names if name != contract.event_id)
    )
    combined_df = union_by_name(
        [
            event_lookup.rows,
            event_lookup.join(
                before_df.select(event_id, payload.alias("before")), "left_semi"
            ),
            event_lookup.join(
                after_df.select(event_id, payload.alias("after")), "left_semi"
            ),
            quarantined_df.select(event_id, "dq_status").filter(isnotnull("_event")),
        ]
    )
    event_states_df = combined_df.groupBy("_event").agg(
        F.max("before").alias("before"),
        F.max("after").alias("after"),
        count("dq_status").alias("invalid_rows_left"),
    )
    outcome = (
        when(isnull("after"), "STILL_INVALID")
        .when(isnull("before"), "INSERTED")
        .when(col("before") != col("after"), "UPDATED")
        .otherwise("UNCHANGED")
    )
    return event_states_df.select(
        col("_event").alias(contract.event_id),
        outcome.alias("outcome"),
        "after.*",
        "invalid_rows_left",
    )


def migrate(
    raw_df: DataFrame,
    warehouse: Warehouse,
    registry: Registry,
    contract: Contract,
    processed_at: ProcessedAt = None,
) -> list[BatchCounts]:
    """Register a new contract version and backfill its tables from `raw_df`, batched by `load_id`.

    Tables for earlier versions are left unchanged so consumers can migrate on their own schedule.
    """
    registry.register(contract)
    silver = warehouse.silver_target(contract)
    quarantine = warehouse.quarantine(contract)
    counts = load_batches(raw_df, contract, silver.merge, quarantine, processed_at)
    write_audit_counts(warehouse, counts, processed_at)
    return counts
