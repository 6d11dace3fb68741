"""Repair unhashed or incorrectly hashed PII in a silver table."""

from __future__ import annotations

import operator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, when

from tillworks.functions.privacy import hash_normalised, is_sha256_hex
from tillworks.sinks.silver import SilverTable
from tillworks.sinks.table import TableVersion, retried


@dataclass(frozen=True)
class PiiRepairResult:
    """Whether the table now passes the PII check, and which earlier versions must be expired."""

    passed: bool
    offending_versions: list[int]


def repair_action(value: Column) -> Column:
    """Classify the repair a value needs: KEPT for nulls and valid hashes, LOWERED for hashes with
    uppercase letters, CLEARED for wrong-length hex such as truncated hashes, otherwise HASHED.
    """
    return (
        when(value.isNull() | is_sha256_hex(value), "KEPT")
        .when(value.rlike(r"\A\p{XDigit}{64}\z"), "LOWERED")
        .when(value.rlike(r"\A\p{XDigit}+\z"), "CLEARED")
        .otherwise("HASHED")
    )


def repair_pii_values(silver: SilverTable) -> PiiRepairResult:
    """Repair invalid values in every field that the contract requires to be hashed.

    Existing hashes are not rehashed and other columns are unchanged. Only files with invalid values
    are rewritten, in a single commit, so the repair is idempotent. No values are shown or logged.
    """
    table = silver.table
    pii_columns = [
        field.name for field in silver.contract.published_fields if field.pii_action
    ]
    is_invalid = reduce(
        operator.or_, (~is_sha256_hex(col(c)) for c in pii_columns), lit(False)
    )

    @retried
    def rewrite_affected_files() -> None:
        base = silver.adopt_contract()
        affected, unchanged = table.split_at(
            base, table.read_with_files(base).filter(is_invalid)
        )
        if affected.paths:
            repaired_df = table.read(affected).withColumns(
                {c: _repair_column(c) for c in pii_columns}
            )
            table.write(unchanged, repaired_df, "privacy_repair")

    rewrite_affected_files()
    *previous, current = table.history()

    def has_invalid_pii(version: TableVersion) -> bool:
        return (
            not table.read(replace(version, schema=current.schema))
            .filter(is_invalid)
            .isEmpty()
        )

    to_expire = [
        v.number for v in previous if has_invalid_pii(table.difference(v, current))
    ]
    return PiiRepairResult(not has_invalid_pii(current), to_expire)


def _repair_column(name: str) -> Column:
    value = col(name)
    action = repair_action(col(name))
    return when(action == "HASHED", hash_normalised(value)).when(
        action != "CLEARED", lower(value)
    )
