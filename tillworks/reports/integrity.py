"""Integrity checks on the fields, keys, event ids and hashes that merges and privacy rely on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    posexplode,
    to_json,
    trim,
    unix_micros,
    when,
)

from tillworks.contracts import Contract, Datasets, Field
from tillworks.functions.privacy import is_sha256_hex
from tillworks.functions.totals import total
from tillworks.operators.frames import literal_frame, union_by_name
from tillworks.operators.lookup import Lookup
from tillworks.operators.standardize import get_valid_deliveries
from tillworks.plans.current_state import union_events, business_key, dataset_name


def _to_lossless_string(name: str, field: Field) -> Column:
    """Cast a column to string, keeping timestamps distinct even during a DST overlap."""
    is_timestamp = field.type == "timestamp"
    return (unix_micros(name) if is_timestamp else col(name)).cast("string")


def profile_fields(bronze: Datasets) -> DataFrame:
    """Count nulls, blanks and exact distinct values for each declared field in the raw data."""
    field_keys = ["dataset", "position"]
    values = union_by_name(
        df.select(
            dataset_name(contract),
            posexplode(
                array(*(_to_lossless_string(f.source_name, f) for f in contract.fields))
            ).alias("position", "value"),
        )
        for contract, df in bronze.items()
    )
    field_stats = (
        values.groupBy(*field_keys, "value")
        .count()
        .groupBy(*field_keys)
        .agg(
            total("count").alias("row_count"),
            total("count", isnull("value")).alias("null_rows"),
            total("count", trim("value") == "").alias("blank_rows"),
            count("value").alias("distinct_values"),
        )
    )
    declared_fields = literal_frame(
        values.sparkSession,
        [
            (c.dataset, pos, f.name, f.required)
            for c in bronze
            for pos, f in enumerate(c.fields)
        ],
        "dataset string, position int, field_name string, is_required boolean",
    )
    return (
        declared_fields.join(field_stats, field_keys, "left").drop("position").fillna(0)
    )


def find_duplicate_business_keys(silver: Datasets) -> DataFrame:
    """Return business keys with multiple events; `repeats_status` flags duplicate postings."""
    per_status = (
        union_events(silver)
        .groupBy("dataset", "business_key", "status")
        .agg(
            count("*").alias("events"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
    )
    per_key = per_status.groupBy("dataset", "business_key").agg(
        F.sum("events").alias("row_count"),
        count("*").alias("status_count"),
        (F.max("events") > 1).alias("repeats_status"),
        F.min("first").alias("first_event_time"),
        F.max("last").alias("last_event_time"),
    )
    return per_key.filter("row_count > 1")


def check_event_ids(bronze: Datasets) -> DataFrame:
    """Classify each event with multiple valid deliveries by its most severe finding.

    ID_REUSED: different business keys. SEQUENCE_TIE: different content with the same sequence
    value. CORRECTED: different content. REDELIVERED: retries with identical content.
    """
    event_keys = ["dataset", "event_id"]
    deliveries = union_by_name(
        _deliveries(df, contract) for contract, df in bronze.items()
    )
    # Most events arrive once, so count ids first and compare full content only for duplicates.
    duplicates = deliveries.groupBy(*event_keys).agg(count("*").alias("deliveries"))
    duplicates = Lookup.computed(duplicates.filter("deliveries > 1"), event_keys)
    version_count = count_distinct("content")
    has_tie = count_distinct("sequence", "content") > count_distinct("sequence")
    finding = (
        when(count_distinct("business_key") > 1, "ID_REUSED")
        .when(has_tie, "SEQUENCE_TIE")
        .when(version_count > 1, "CORRECTED")
        .otherwise("REDELIVERED")
    )
    return (
        duplicates.join(deliveries, "inner", matches="deliveries")
        .groupBy(*event_keys, "deliveries")
        .agg(
            version_count.alias("versions"),
            count_distinct("batch_date").alias("batches"),
            finding.alias("finding"),
        )
    )


def _deliveries(bronze: DataFrame, contract: Contract) -> DataFrame:
    content_cols = [
        col(field.name) if field.pii_action else _to_lossless_string(field.name, field)
        for field in contract.published_fields
        if field.name not in (contract.event_id, contract.sequence)
    ]
    return get_valid_deliveries(bronze, contract, ["batch_date"]).select(
        dataset_name(contract),
        col(contract.event_id).cast("string").alias("event_id"),
        business_key(contract),
        _to_lossless_string(contract.sequence, contract.field(contract.sequence)).alias(
            "sequence"
        ),
        to_json(array(*content_cols)).alias("content"),
        "batch_date",
    )


def unhashed_values(
    silver: DataFrame, contract: Contract, field_name: str
) -> DataFrame:
    """Count the values of a hashed field that are not SHA-256 hex digests, per event date.

    Reports only counts and an event id, so unhashed values are never exposed.
    """
    is_hash = is_sha256_hex(col(field_name))
    return silver.groupBy("event_date").agg(
        count("*").alias("row_count"),
        count_if(isnull(field_name)).alias("null_values"),
        count_if(is_hash).alias("hashed_values"),
        count_if(~is_hash).alias("unhashed_values"),
        F.min(when(~is_hash, col(contract.event_id))).alias("first_bad_event_id"),
        (count_if(~is_hash) == 0).alias("passed"),
    )
