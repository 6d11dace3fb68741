"""Reports on parse failures and schema drift between JSON payloads and their contracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    explode,
    from_json,
    isnotnull,
    isnull,
    map_keys,
    to_json,
    when,
)

from tillworks.contracts import Contract
from tillworks.functions.rules import is_valid
from tillworks.functions.totals import zero_if_null, total
from tillworks.operators.frames import literal_frame, union_by_name
from tillworks.operators.payloads import (
    evaluate_once,
    is_routed,
    parse_routed,
    per_dataset,
    parse_raw_fields,
)
from tillworks.runtime import checkpoint_frame

WHOLE_RECORD = "(record)"


def lost_values(records: DataFrame, contracts: Sequence[Contract]) -> DataFrame:
    """Count non-null raw values that parsed to null per field, and how many are in valid rows.

    A parse failure in an optional field leaves the row valid, so no quarantine report shows it.
    """
    parsed = parse_routed(records, contracts, ["dataset", "arrived_at", "payload"])
    parsed = parsed.withColumn("sent", evaluate_once(parse_raw_fields()))
    return (
        parsed.withColumn(
            "field_name", explode(per_dataset(contracts, _unparsed_fields))
        )
        .filter(isnotnull("field_name"))
        .groupBy("dataset", "field_name")
        .agg(
            count("*").alias("lost_values"),
            count_if(per_dataset(contracts, is_valid)).alias("in_valid_rows"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
    )


def _unparsed_fields(contract: Contract) -> Column:
    typed_cols = (
        field.source_name for field in contract.fields if field.type != "string"
    )
    failures = (
        when(isnull(name) & col("sent")[name].isNotNull(), name) for name in typed_cols
    )
    return array(when(isnull("sent"), WHOLE_RECORD), *failures)


def schema_drift(records: DataFrame, contracts: Sequence[Contract]) -> DataFrame:
    """Report how often and when each declared or observed top-level field appears, per dataset."""
    schemas = records.filter(is_routed(contracts)).select(
        "record_id",
        "dataset",
        "arrived_at",
        evaluate_once(to_json(map_keys(parse_raw_fields()))).alias("names"),
    )
    # Payloads have few distinct schemas, so aggregate by schema before exploding field names.
    schemas = (
        schemas.filter(isnotnull("names"))
        .distinct()
        .groupBy("dataset", "names")
        .agg(
            count("*").alias("records"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    schemas = checkpoint_frame(schemas)
    field_names = explode(array_distinct(from_json("names", "array<string>")))
    declared_fields = literal_frame(
        records.sparkSession,
        [(c.dataset, name, True) for c in contracts for name in c.read_schema.names],
        "dataset string, field_name string, declared boolean",
    )
    field_stats = (
        union_by_name([schemas.withColumn("field_name", field_names), declared_fields])
        .groupBy("dataset", "field_name")
        .agg(
            (count("declared") > 0).alias("declared"),
            total("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    # Safe to broadcast: at most one row per contract.
    record_counts = broadcast(
        schemas.groupBy("dataset").agg(F.sum("records").alias("objects"))
    )
    return field_stats.join(record_counts, "dataset", "left").select(
        "dataset",
        "field_name",
        "declared",
        "records",
        (zero_if_null("objects") - col("records")).alias("absent_records"),
        "first_seen",
        "last_seen",
    )
