"""Column expressions for hashing PII and detecting hashed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, sha2, trim

from tillworks.contracts import Field

# Anchor with \z because $ also matches before a trailing newline.
HASH_PATTERN = r"\A[0-9a-f]{64}\z"


def hash_normalised(column: Column) -> Column:
    """Return the hex SHA-256 of the trimmed, lowercased value, so formatting variants match."""
    return sha2(lower(trim(column.cast("string"))), 256)


def is_sha256_hex(column: Column) -> Column:
    """Check whether `column` matches the output format of `hash_normalised`. Nulls propagate."""
    return column.rlike(HASH_PATTERN)


def protected(field: Field) -> Column:
    """Return the source column under its published name, hashed if the field requires it."""
    column = col(field.source_name)
    if field.pii_action == "sha256":
        return hash_normalised(column).alias(field.name)
    return column.alias(field.name) if field.sent_as else column
