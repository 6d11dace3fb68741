"""Standardize raw rows into silver and quarantine rows according to a contract.

Validation rules always run on the raw values. Privacy actions are applied in the same projection,
so neither output ever contains raw PII.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, when

from tillworks.contracts import Contract
from tillworks.functions.privacy import protected
from tillworks.functions.rules import is_valid, rule_errors
from tillworks.functions.times import timestamp_literal, utc_date
from tillworks.operators.latest import keep_latest, keep_latest_partitioned

# A fixed timestamp, an expression over the `carry` passthrough columns, or None for the query time.
ProcessedAt = datetime | Column | None


@cache
def published_columns(contract: Contract) -> tuple[Column, ...]:
    """The declared fields after their privacy actions. Undeclared columns are not among them."""
    return tuple(map(protected, contract.published_fields))


@cache
def event_date(contract: Contract) -> Column:
    """Return the date of a published row's event time, in UTC if the field is a timestamp."""
    if contract.field(contract.event_time).type == "timestamp":
        return utc_date(contract.event_time).alias("event_date")
    return col(contract.event_time).cast("date").alias("event_date")


def _derived_columns(contract: Contract) -> dict[str, Column]:
    return {
        "event_date": event_date(contract),
        "source_system": lit(contract.source_system).alias("source_system"),
        "contract_version": lit(contract.version).alias("contract_version"),
    }


def _with_lineage(
    published_df: DataFrame,
    contract: Contract,
    processed_at: ProcessedAt,
    carry: Sequence[str],
) -> DataFrame:
    if processed_at is None:
        processed_at = current_timestamp()
    elif isinstance(processed_at, datetime):
        processed_at = timestamp_literal(processed_at)
    return published_df.select(
        *contract.published_names,
        *_derived_columns(contract).values(),
        processed_at.alias("processed_at"),
        *carry,
    )


def validate_rows(
    raw: DataFrame,
    contract: Contract,
    processed_at: ProcessedAt = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return all rows in the silver schema, plus `dq_errors`, `dq_status` and `carry` columns."""
    validated_df = raw.select(
        *published_columns(contract),
        rule_errors(contract).alias("dq_errors"),
        when(is_valid(contract), "VALID").otherwise("QUARANTINED").alias("dq_status"),
        *carry,
    )
    return _with_lineage(
        validated_df, contract, processed_at, ("dq_errors", "dq_status", *carry)
    )


def quarantine_rows(
    raw: DataFrame,
    contract: Contract,
    processed_at: ProcessedAt = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that fail validation, with their errors. Duplicates are kept."""
    return validate_rows(raw.filter(~is_valid(contract)), contract, processed_at, carry)


def get_valid_deliveries(
    raw: DataFrame, contract: Contract, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the published fields of the rows that pass validation. Duplicates are kept."""
    return raw.filter(is_valid(contract)).select(*published_columns(contract), *carry)


def silver_rows(
    raw: DataFrame,
    contract: Contract,
    processed_at: ProcessedAt = None,
    carry: Sequence[str] = (),
    laid_out: bool = False,
) -> DataFrame:
    """Return the latest valid row per event in the silver schema, breaking final ties on `carry`.

    With `laid_out`, the rows are also partitioned into silver table files, sorted by event time.
    """
    valid_df = get_valid_deliveries(raw, contract, carry)
    keys = [contract.event_id]
    order = [*contract.precedence, *carry]
    if not laid_out:
        return _with_lineage(
            keep_latest(valid_df, keys, order), contract, processed_at, carry
        )
    partition_cols = [
        _derived_columns(contract).get(name, col(name))
        for name in contract.partition_by
    ]
    latest_df = keep_latest_partitioned(valid_df, keys, order, partition_cols)
    silver_df = _with_lineage(latest_df, contract, processed_at, carry)
    return silver_df.sortWithinPartitions(*contract.partition_by, contract.event_time)


def silver_rows_in_turn(
    raw: DataFrame, contract: Contract, batch_col: str, processed_at: ProcessedAt = None
) -> DataFrame:
    """Return the silver rows that merging each batch in `batch_col` order would produce.

    In a merge, the later batch wins when sequence values tie. Ordering by sequence and then batch
    gives the same result with one shuffle, so the table only needs to be rewritten once.
    """
    sequence_col, *tiebreakers = contract.precedence
    valid_df = get_valid_deliveries(raw, contract, [batch_col])
    latest_df = keep_latest(
        valid_df, [contract.event_id], [sequence_col, batch_col, *tiebreakers]
    )
    return _with_lineage(latest_df, contract, processed_at, ())


def split_batch(
    raw: DataFrame, contract: Contract, processed_at: ProcessedAt = None
) -> tuple[DataFrame, DataFrame]:
    """Split a batch into silver rows and quarantine rows."""
    return silver_rows(raw, contract, processed_at), quarantine_rows(
        raw, contract, processed_at
    )
