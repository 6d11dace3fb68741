"""Tests for row validation, PII handling, deduplication and row count reconciliation."""

from __future__ import annotations

import hashlib
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.comparing import get_physical_plan, values
from tests.events import at, day, frame, order, payment, raw, return_, shipment
from tillworks.contracts import Field
from tillworks.contracts.shop import ORDERS, PAYMENTS, RETURNS, SHIPMENTS
from tillworks.functions.privacy import is_sha256_hex
from tillworks.functions.times import count_minute_boundaries, utc_date, utc_hour
from tillworks.operators.reconcile import (
    BatchCounts,
    ReconciliationError,
    count_batches,
)
from tillworks.operators.standardize import (
    validate_rows,
    silver_rows,
    silver_rows_in_turn,
    split_batch,
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_errors_are_listed_in_declared_order(spark):
    rows = [
        return_("fine", reason_code="", refund_amount=Decimal("0.00")),
        return_("optional", refund_amount=None),
        return_("several", sku=None, return_status="received", quantity=0),
        return_("cent", refund_amount=Decimal("-0.01")),
        return_("padded", return_status="RECEIVED "),
    ]
    validated_df = validate_rows(raw(spark, RETURNS, rows), RETURNS)
    expected_errors = [
        "sku:required",
        "return_status:unsupported_value",
        "quantity:below_minimum",
    ]
    assert values(validated_df, "event_id", "dq_errors", "dq_status") == [
        ("cent", ["refund_amount:below_minimum"], "QUARANTINED"),
        ("fine", [], "VALID"),
        ("optional", [], "VALID"),
        ("padded", ["return_status:unsupported_value"], "QUARANTINED"),
        ("several", expected_errors, "QUARANTINED"),
    ]


def test_minimum_check_compares_decimals_exactly_and_allows_nan(spark):
    # As doubles, the amount and the minimum would be equal.
    contract = PAYMENTS.changing_field("amount", minimum=9_007_199_254_740_993)
    contract = contract.with_field(Field("score", "double", minimum=1))
    min_amount = Decimal("9007199254740993.00")
    rows = [
        payment("short", amount=min_amount - Decimal("0.01")),
        payment("nan", amount=min_amount, score=float("nan")),
        payment("low", amount=min_amount, score=0.99),
    ]
    assert values(silver_rows(raw(spark, contract, rows), contract), "event_id") == [
        "nan"
    ]


def test_emails_are_lowercased_and_trimmed_before_hashing(spark):
    emails = {"a": " Émile@Example.com ", "b": "\tx", "c": "", "d": None}
    rows = [order(event_id, customer_email=email) for event_id, email in emails.items()]
    rows.append(order("rejected", currency="XXX"))
    silver_df, quarantine_df = split_batch(raw(spark, ORDERS, rows), ORDERS)
    assert values(silver_df, "event_id", "customer_email") == [
        ("a", sha256("émile@example.com")),
        ("b", sha256("\tx")),
        ("c", sha256("")),
        ("d", None),
    ]
    assert values(quarantine_df, "customer_email") == [sha256("buyer@example.com")]


def test_pii_fields_are_validated_before_hashing_or_dropping(spark):
    contract = ORDERS.changing_field("currency", pii_action="sha256")
    contract = contract.changing_field("store_id", pii_action="drop")
    rows = [order("kept"), order("rejected", store_id=None)]
    silver_df, quarantine_df = split_batch(raw(spark, contract, rows), contract)
    assert values(silver_df, "event_id", "currency") == [("kept", sha256("eur"))]
    assert values(quarantine_df, "dq_errors") == [["store_id:required"]]
    assert "store_id" not in silver_df.columns + quarantine_df.columns


def test_is_sha256_hex_requires_exact_digest_format(spark):
    digest = sha256("x")
    texts = [
        digest,
        digest.upper(),
        digest[:-1],
        f"{digest}\n",
        "",
        "buyer@example.com",
    ]
    df = frame(spark, [{"text": text} for text in texts], "text string")
    assert values(df.filter(is_sha256_hex(col("text"))), "text") == [digest]


def test_deduplication_keeps_entire_latest_valid_record(spark):
    rows = [
        shipment("retried", carrier="old", promised_date=day(3)),
        shipment("retried", carrier="new", ingested_at=at(hours=10)),
        shipment("retried", carrier=None, ingested_at=at(hours=11)),
        shipment("tied", carrier="a", event_time=at(days=1)),
        shipment("tied", carrier="z"),
        shipment("null-lowest", promised_date=day(1)),
        shipment("null-lowest"),
    ]
    silver_df = silver_rows(raw(spark, SHIPMENTS, rows), SHIPMENTS, at(days=2))
    assert silver_df.columns == SHIPMENTS.silver_schema.names
    assert values(silver_df, "event_id", "carrier", "promised_date", "event_date") == [
        ("null-lowest", "Swift", day(1), day(0)),
        ("retried", "new", None, day(0)),
        ("tied", "a", None, day(1)),
    ]


def test_sequential_merge_breaks_ties_by_latest_batch(spark):
    rows = [
        payment("tie", amount=Decimal("9.00"), load_id="1"),
        payment("tie", amount=Decimal("1.00"), load_id="2"),
        payment(
            "old-retry", amount=Decimal("5.00"), load_id="1", ingested_at=at(days=1)
        ),
        payment("old-retry", amount=Decimal("7.00"), load_id="2"),
    ]
    merged_df = silver_rows_in_turn(
        raw(spark, PAYMENTS, rows, "load_id string"), PAYMENTS, "load_id"
    )
    assert values(merged_df, "event_id", "amount") == [("old-retry", 5), ("tie", 1)]


def test_plan_deduplicates_before_shuffle_and_pushes_down_filters(spark, tmp_path):
    raw(spark, ORDERS, [order("a")]).write.parquet(str(tmp_path / "bronze"))
    bronze_df = spark.read.parquet(str(tmp_path / "bronze"))
    plan = get_physical_plan(silver_rows(bronze_df, ORDERS))
    assert "row_number(), 1, Partial" in plan
    assert "IsNotNull(event_id)" in plan.partition("PushedFilters")[2]


def test_row_counts_reconcile_for_random_batches(spark):
    choice = random.Random(7).choice
    rows = [
        payment(
            choice(["hot", "hot", "a", "b", "c", None]),
            currency=choice(["EUR", "EUR", "eur", None]),
            batch=choice("xy"),
        )
        for _ in range(200)
    ]
    expected = []
    for batch in "xy":
        batch_rows = [row for row in rows if row["batch"] == batch]
        valid_ids = [
            row["event_id"]
            for row in batch_rows
            if row["event_id"] and row["currency"] == "EUR"
        ]
        published = len(set(valid_ids))
        rejected = len(batch_rows) - len(valid_ids)
        expected.append(
            (
                batch,
                len(batch_rows),
                len(valid_ids),
                published,
                rejected,
                len(valid_ids) - published,
                True,
            )
        )
    counts_df = count_batches(
        raw(spark, PAYMENTS, rows, "batch string"), PAYMENTS, ["batch"]
    )
    assert values(counts_df) == expected


@pytest.mark.parametrize(
    "counts", [(100, 90, 91, 9, -1), (99, 90, 91, 9, -1), (100, 95, 94, 4, 1)]
)
def test_inconsistent_counts_raise_reconciliation_error(counts):
    with pytest.raises(ReconciliationError):
        BatchCounts("orders", "load", *counts)


def test_time_functions_use_utc_and_handle_pre_epoch_timestamps(spark):
    before_1970 = at().replace(
        year=1969, month=12, day=31, hour=23, minute=59, second=59
    )
    rows = [
        {"start": at(seconds=59), "end": at(seconds=61)},
        {"start": at(hours=23, minutes=59), "end": at(hours=23, seconds=59)},
        {"start": before_1970.replace(microsecond=5), "end": None},
    ]
    df = frame(spark, rows, "start timestamp, end timestamp")
    result_df = df.select(
        utc_date("start"), utc_hour("start"), count_minute_boundaries("start", "end")
    )
    assert values(result_df) == [
        (date(1969, 12, 31), 23, None),
        (day(0), 0, 1),
        (day(0), 23, -59),
    ]
