"""Parity checks between two outputs with the same schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tillworks.functions.totals import total
from tillworks.operators.frames import union_by_name

SIDES = ("baseline", "candidate")


@dataclass(frozen=True)
class LoadOutput:
    """The records and quarantined rows produced by one load implementation."""

    records: DataFrame
    quarantine: DataFrame


def compute_fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with the row count and an order-independent checksum of `df`."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return df.agg(
        count("*").alias("row_count"),
        total(row_hash.cast("decimal(38,0)")).alias("checksum"),
    )


def find_differing_rows(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the inputs, using null-safe equality."""
    signed_df = union_by_name(
        [left_df.withColumn("_sign", lit(1)), right_df.withColumn("_sign", lit(-1))]
    )
    diff_df = signed_df.groupBy(*signed_df.drop("_sign").columns).agg(
        F.sum("_sign").alias("_sign")
    )
    return diff_df.filter("_sign != 0").drop("_sign")


def compare_outputs(
    baseline: LoadOutput,
    candidate: LoadOutput,
    group_cols: Sequence[str],
    quantity_col: str,
) -> DataFrame:
    """Compare the records, control totals and quarantine counts of two outputs by `group_cols`.

    Records are compared exactly on all columns, using null-safe equality and counting duplicates.
    `accepted` is true for groups with no differences.
    """
    if sorted(baseline.records.dtypes) != sorted(candidate.records.dtypes):
        raise ValueError("outputs can only be compared if they have one schema")
    outputs = dict(zip(SIDES, (baseline, candidate), strict=True))
    record_counts_df = (
        union_by_name(
            output.records.withColumn(f"_{side}", lit(1))
            for side, output in outputs.items()
        )
        .groupBy(*baseline.records.columns)
        .agg(*(count(f"_{side}").alias(f"_{side}") for side in SIDES))
        .select(*group_cols, quantity_col, "_baseline", "_candidate")
    )
    quarantine_dfs = (
        output.quarantine.select(*group_cols, lit(side).alias("_rejected_by"))
        for side, output in outputs.items()
    )
    count_diff = col("_baseline") - col("_candidate")
    comparison_df = (
        union_by_name([record_counts_df, *quarantine_dfs])
        .groupBy(*group_cols)
        .agg(
            *(total(f"_{side}").alias(f"{side}_rows") for side in SIDES),
            *(
                total(col(f"_{s}") * col(quantity_col)).alias(f"{s}_quantity")
                for s in SIDES
            ),
            *(
                count_if(col("_rejected_by") == s).alias(f"{s}_quarantined")
                for s in SIDES
            ),
            total(count_diff, count_diff > 0).alias("only_in_baseline"),
            total(-count_diff, count_diff < 0).alias("only_in_candidate"),
        )
    )
    # Equal records imply equal row counts and totals.
    records_match = col("only_in_baseline") + col("only_in_candidate") == 0
    quarantine_counts_match = col("baseline_quarantined") == col(
        "candidate_quarantined"
    )
    return comparison_df.withColumn("accepted", records_match & quarantine_counts_match)


def find_drift_by_key(
    stored: DataFrame, rebuilt: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the keys where a stored table differs from a rebuild, with measures from both sides.

    `drift` is MISSING if only the rebuild has the key, STALE if only the stored table has it, and
    DIFFERENT otherwise.
    """
    old_df = stored.select(*keys, struct(*measures).alias("stored"))
    new_df = rebuilt.select(*keys, struct(*measures).alias("rebuilt"))
    drift_type = (
        when(isnull("stored"), "MISSING")
        .when(isnull("rebuilt"), "STALE")
        .otherwise("DIFFERENT")
    )
    measure_cols = (
        col(side)[name].alias(f"{side}_{name}")
        for name in measures
        for side in ("stored", "rebuilt")
    )
    mismatched_df = old_df.join(new_df, list(keys), "full").filter(
        "NOT stored <=> rebuilt"
    )
    return mismatched_df.select(*keys, drift_type.alias("drift"), *measure_cols)
