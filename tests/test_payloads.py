"""Tests for parsing raw JSON into typed rows. The malformed payloads are synthetic."""

from __future__ import annotations

from decimal import Decimal

from tests.comparing import values
from tests.events import to_json_payload, at, frame, order, return_, write_json_lines
from tillworks.contracts.shop import ORDERS, RETURNS, SHOP_CONTRACTS
from tillworks.operators.payloads import parse_payloads, parse_routed
from tillworks.reports.payloads import lost_values, schema_drift
from tillworks.sources.raw import read_raw

RECORD_SCHEMA = "record_id bigint, dataset string, arrived_at timestamp, payload string"


def records(spark, dataset, payloads):
    rows = [
        {
            "record_id": index,
            "dataset": dataset,
            "arrived_at": at(index),
            "payload": payload,
        }
        for index, payload in enumerate(payloads)
    ]
    return frame(spark, rows, RECORD_SCHEMA)


def test_type_mismatch_nulls_only_affected_field(spark):
    payloads = [
        '{"quantity": 2.5, "sku": "A", "refund_amount": 12.345}',
        '{"event_time": "yesterday", "refund_amount": "a lot", "quantity": 3, "sku": "\\u00e9"}',
        '{"event_time": "2025-03-03T05:30:00+05:30", "SKU": "B", "extra": {"sku": "C"}}',
        '{"quantity": 3000000000, "refund_amount": 9999999999999999.99}',
    ]
    parsed_df = parse_payloads(
        records(spark, "returns", payloads), RETURNS, ["record_id"]
    )
    assert values(
        parsed_df, "record_id", "event_time", "sku", "quantity", "refund_amount"
    ) == [
        (0, None, "A", None, Decimal("12.35")),
        (1, None, "é", 3, None),
        (2, at(), None, None, None),
        (3, None, None, None, Decimal("9999999999999999.99")),
    ]


def test_ambiguous_values_are_nulled_and_reported(spark):
    payloads = [
        to_json_payload(return_("comma", refund_amount="12,50")),
        to_json_payload(return_("millis", event_time=1741000000000)),
        to_json_payload(
            return_("plain", refund_amount="12.50", extra={"event_time": 5})
        ),
    ]
    raw_df = records(spark, "returns", payloads)
    assert values(
        parse_payloads(raw_df, RETURNS), "event_id", "event_time", "refund_amount"
    ) == [
        ("comma", at(hours=8), None),
        ("millis", None, 20),
        ("plain", at(hours=8), Decimal("12.50")),
    ]
    assert values(lost_values(raw_df, [RETURNS]), "field_name") == [
        "event_time",
        "refund_amount",
    ]
    assert values(parse_payloads(raw_df, RETURNS, strict=True), "event_id") == [
        None,
        None,
        "plain",
    ]


def test_malformed_or_non_object_json_parses_to_all_nulls(spark):
    payloads = [
        "not json",
        to_json_payload(return_("cut"))[:-20],
        "42",
        "null",
        "{'sku': 'A'}",
    ]
    parsed_df = parse_payloads(records(spark, "returns", payloads), RETURNS)
    assert values(parsed_df) == [(None,) * len(RETURNS.fields)] * len(payloads)


def test_strict_parsing_rejects_type_mismatch_in_optional_field(spark):
    raw_df = records(
        spark, "returns", [to_json_payload(return_("r", refund_amount="soon"))]
    )
    assert values(parse_payloads(raw_df, RETURNS), "event_id") == ["r"]
    assert values(parse_payloads(raw_df, RETURNS, strict=True), "event_id") == [None]


def test_record_is_parsed_only_with_matching_contract(spark):
    payload = to_json_payload(order("o", sku="undeclared for orders"))
    routed_df, unrouted_df = (
        records(spark, label, [payload]) for label in ("orders", "Orders")
    )
    parsed_df = parse_routed(routed_df.union(unrouted_df), SHOP_CONTRACTS, ["dataset"])
    assert values(parsed_df, "dataset", "event_id", "sku") == [("orders", "o", None)]


def test_read_raw_returns_one_row_per_line(spark, tmp_path):
    lines = [
        order("a"),
        "{broken",
        f"[{to_json_payload(order('b'))}, {to_json_payload(order('c'))}]",
        "  ",
    ]
    input_dir = write_json_lines(tmp_path / "in" / "part.jsonl", lines)
    assert values(read_raw(spark, ORDERS, [input_dir]), "event_id") == [
        None,
        None,
        None,
        "a",
    ]


def test_lost_values_reports_silent_data_loss(spark):
    payloads = [
        to_json_payload(return_("optional", refund_amount="soon")),
        to_json_payload(return_("required", quantity="two", refund_amount="soon")),
        to_json_payload(return_("explicit-null", refund_amount=None)),
        "{cut",
    ]
    assert values(lost_values(records(spark, "returns", payloads), SHOP_CONTRACTS)) == [
        ("returns", "(record)", 1, 0, at(3)),
        ("returns", "quantity", 1, 0, at(1)),
        ("returns", "refund_amount", 2, 1, at(0)),
    ]


def test_schema_drift_counts_top_level_fields_once_per_record(spark):
    raw_df = records(
        spark, "returns", ['{"sku": null}', '{"Sku": {"sku": 1}}', "not json"]
    )
    drift_df = schema_drift(raw_df.union(raw_df), [RETURNS]).filter(
        "lower(field_name) = 'sku'"
    )
    assert values(drift_df) == [
        ("returns", "Sku", False, 1, 1, at(1), at(1)),
        ("returns", "sku", True, 1, 1, at(0), at(0)),
    ]
