"""Row-level validation rules as column expressions, evaluated on raw values before hashing.

Expressions are cached per contract because streaming jobs request them in every micro-batch.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from decimal import Decimal
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, isnan, isnull, lit, when

from tillworks.contracts import Contract, Field


def is_allowed(field: Field) -> Column:
    """Check whether a non-null value is allowed. Matching is case- and whitespace-sensitive."""
    literals = [
        lit(str(value)).cast(field.spark_type) for value in field.allowed_values
    ]
    return col(field.source_name).isin(literals)


def meets_minimum(field: Field) -> Column:
    """Check whether a non-null value is at least the field's minimum. Decimals compare exactly."""
    column = col(field.source_name)
    if field.type == "double":
        # Parquet statistics ignore NaN, so check it explicitly or pushdown could skip those rows.
        return (column >= field.minimum) | isnan(column)
    return column >= lit(Decimal(str(field.minimum)))


def _field_rules(field: Field) -> Iterator[tuple[str, Column]]:
    is_null = isnull(field.source_name)
    if field.required:
        yield "required", ~is_null
    if field.allowed_values:
        yield "unsupported_value", is_null | is_allowed(field)
    if field.minimum is not None:
        yield "below_minimum", is_null | meets_minimum(field)


@cache
def _contract_rules(contract: Contract) -> dict[str, Column]:
    """Map error codes to their pass conditions, in declaration order. Conditions are never null."""
    return {
        f"{field.name}:{rule_name}": condition
        for field in contract.fields
        for rule_name, condition in _field_rules(field)
    }


@cache
def is_valid(contract: Contract) -> Column:
    """Check whether a row passes every rule, using a plain conjunction for predicate pushdown."""
    return reduce(operator.and_, _contract_rules(contract).values())


@cache
def rule_errors(contract: Contract) -> Column:
    """Return an array of `<field>:<rule>` codes for a row's failed rules, in declaration order."""
    errors = [
        when(~condition, code) for code, condition in _contract_rules(contract).items()
    ]
    return array_compact(array(*errors))
