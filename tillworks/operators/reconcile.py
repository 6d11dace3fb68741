"""Row count reconciliation: every input row must be published, a duplicate or quarantined."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, least, when

from tillworks.contracts import Contract
from tillworks.functions.privacy import protected
from tillworks.functions.rules import is_valid

COUNT_COLUMNS = (
    "input_rows",
    "valid_rows_before_deduplication",
    "published_rows",
    "quarantined_rows",
    "duplicate_rows",
)


class ReconciliationError(RuntimeError):
    """Rows of a batch are unaccounted for, so it must not be published."""


@dataclass(frozen=True)
class BatchCounts:
    """Row counts for a batch. Construction fails if they do not reconcile."""

    dataset: str
    load_id: str
    input_rows: int = 0
    valid_rows_before_deduplication: int = 0
    published_rows: int = 0
    quarantined_rows: int = 0
    duplicate_rows: int = 0

    def __post_init__(self) -> None:
        outcome_counts = (
            self.published_rows,
            self.duplicate_rows,
            self.quarantined_rows,
        )
        if min(outcome_counts) < 0 or sum(outcome_counts) != self.input_rows:
            raise ReconciliationError(f"rows are unaccounted for in {self}")

    def json_line(self) -> str:
        """Serialize the counts as one line of JSON for log-based monitoring."""
        return json.dumps(vars(self) | {"reconciled": True}, sort_keys=True)


def is_reconciled() -> Column:
    """Return the `BatchCounts` reconciliation check as an expression over count columns."""
    published, duplicate, quarantined = map(
        col, ("published_rows", "duplicate_rows", "quarantined_rows")
    )
    totals_match = col("input_rows") == published + duplicate + quarantined
    return totals_match & (least(published, duplicate, quarantined) >= 0)


def count_batches(
    raw_df: DataFrame, contract: Contract, batch_cols: Sequence[str]
) -> DataFrame:
    """Compute `COUNT_COLUMNS` and `reconciled` for each batch independently, in one scan."""
    validated_df = raw_df.select(
        *batch_cols,
        protected(contract.field(contract.event_id)).alias("_event"),
        is_valid(contract).alias("_valid"),
    )
    is_valid_row = col("_valid")
    published_count = count_distinct(when(is_valid_row, col("_event")))
    counts_df = validated_df.groupBy(*batch_cols).agg(
        count("*").alias("input_rows"),
        count_if(is_valid_row).alias("valid_rows_before_deduplication"),
        published_count.alias("published_rows"),
        count_if(~is_valid_row).alias("quarantined_rows"),
        (count_if(is_valid_row) - published_count).alias("duplicate_rows"),
    )
    return counts_df.withColumn("reconciled", is_reconciled())
