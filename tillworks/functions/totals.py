"""Exact sum aggregations that do not overflow in practice and return zero for empty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

MONEY_TOTAL_TYPE = "decimal(38,2)"


def zero_if_null(column: Column | str) -> Column:
    """Replace nulls in `column` with zero."""
    return coalesce(column, lit(0))


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum `column`, optionally restricted to rows that match `condition`."""
    column = col(column) if isinstance(column, str) else column
    return zero_if_null(F.sum(column if condition is None else when(condition, column)))


def money_total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum `amount` as `decimal(38,2)`, optionally restricted to rows that match `condition`."""
    amount = col(amount) if isinstance(amount, str) else amount
    return total(amount.cast(MONEY_TOTAL_TYPE), condition)
