"""Parse raw JSON payloads into typed rows. Shared by file and stream sources for consistency."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    struct,
    when,
)

from tillworks.contracts import Contract

# Accept standard JSON only; timestamps without an offset are read as UTC.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
    # The default locale strips commas from quoted amounts, so it parses "12,50" as 1250. This
    # locale also uses a decimal point, but does not treat the comma as a separator.
    "locale": "de-CH",
}

_CORRUPT_RECORD_COLUMN = "_flawed_text"


def parse_raw_fields(payload: Column | str = "payload") -> Column:
    """Parse a JSON object's top-level fields into a string map; return null for any other text."""
    return from_json(payload, "map<string,string>", JSON_OPTIONS)


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that downstream filters cannot inline and re-evaluate it."""
    return explode(array(expr))


def _parse_typed_fields(contract: Contract) -> Column:
    schema = contract.read_schema.add(_CORRUPT_RECORD_COLUMN, "string")
    return from_json(
        "payload",
        schema,
        JSON_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def _is_json_integer(name: str) -> Column:
    """Check whether a field is a JSON integer, reparsing only payloads that pass a regex check."""
    looks_numeric = col("payload").rlike(rf'"{name}"\s*+:\s*+[-0-9]')
    return when(looks_numeric, parse_raw_fields()[name].rlike("^-?[0-9]+$")).eqNullSafe(
        True
    )


def _nullify_malformed(
    parsed: Column, contract: Contract, strict: bool = False
) -> Column:
    """Null out partial results parsed from text that is not a JSON object, and integer
    timestamps, whose unit is ambiguous.

    Only the few corrupt records are reparsed, to distinguish malformed JSON from type mismatches.
    """
    parsed_cleanly = parsed[_CORRUPT_RECORD_COLUMN].isNull()
    is_well_formed = (
        parsed_cleanly if strict else parsed_cleanly | parse_raw_fields().isNotNull()
    )
    fields = {name: parsed[name] for name in contract.read_schema.names}
    for name in (
        field.source_name for field in contract.fields if field.type == "timestamp"
    ):
        fields[name] = when(~_is_json_integer(name), parsed[name])
        is_well_formed = (
            is_well_formed & ~_is_json_integer(name) if strict else is_well_formed
        )
    return when(
        is_well_formed, struct(*(value.alias(name) for name, value in fields.items()))
    )


def parse_payloads(
    df: DataFrame, contract: Contract, carry: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Parse each `payload` into the contract's fields, followed by the `carry` passthrough columns.

    A missing or mistyped field becomes null without affecting other fields. Text that is not a
    JSON object yields all nulls, which the validation rules then quarantine. With `strict`, so
    does any payload with a mistyped field, even an optional one.
    """
    parsed_df = df.select(
        "*", evaluate_once(_parse_typed_fields(contract)).alias("_parsed")
    )
    fields = _nullify_malformed(col("_parsed"), contract, strict)
    cleaned_df = parsed_df.select(fields.alias("_fields"), *carry)
    return cleaned_df.select(
        *(f"_fields.{name}" for name in contract.read_schema.names), *carry
    )


def is_routed(contracts: Sequence[Contract]) -> Column:
    """Check whether a record's `dataset` exactly matches that of a contract. Never null."""
    return coalesce(col("dataset").isin([c.dataset for c in contracts]), lit(False))


def per_dataset(
    contracts: Sequence[Contract], build_expr: Callable[[Contract], Column]
) -> Column:
    """Select the result of `build_expr` for the contract that matches each record's `dataset`."""
    return coalesce(
        *(when(col("dataset") == c.dataset, build_expr(c)) for c in contracts)
    )


def parse_routed(
    df: DataFrame, contracts: Sequence[Contract], carry: Sequence[str] = ()
) -> DataFrame:
    """Parse the routed records of all datasets in one scan, each with its own contract.

    The result has the `carry` passthrough columns and every field declared by any contract.
    """
    dataset_structs = [
        when(col("dataset") == c.dataset, _parse_typed_fields(c)).alias(c.dataset)
        for c in contracts
    ]
    routed_df = df.filter(is_routed(contracts))
    parsed_df = routed_df.select(
        "*", evaluate_once(struct(*dataset_structs)).alias("_parsed")
    )
    cleaned_df = parsed_df.select(
        *carry,
        *(
            _nullify_malformed(col("_parsed")[c.dataset], c).alias(f"_{c.dataset}")
            for c in contracts
        ),
    )
    field_paths: dict[str, list[str]] = {}
    for contract in contracts:
        for name in contract.read_schema.names:
            field_paths.setdefault(name, []).append(f"_{contract.dataset}.{name}")
    return cleaned_df.select(
        *carry, *(coalesce(*paths).alias(name) for name, paths in field_paths.items())
    )
